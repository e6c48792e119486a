"""Key integrity and grain checks for the star schema.

Given a ``target``, the checks read its stored tables; otherwise they check what a build would produce.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from spokehouse.functions.admission import is_fact_eligible, is_valid_first_occurrence
from spokehouse.functions.aggregates import sum_or_zero
from spokehouse.functions.keys import UNKNOWN, normalize_user_type, user_type_lookup_key
from spokehouse.operators.frames import all_not_null, union_all
from spokehouse.plans.build import create_model_reader

# For each fact table, the (dimension, key column) that each foreign key references.
FOREIGN_KEYS = {
    "fact_trip": {
        "date_key": ("dim_date", "date_key"),
        "start_station_sk": ("dim_station", "station_sk"),
        "end_station_sk": ("dim_station", "station_sk"),
        "user_type_sk": ("dim_user_type", "user_type_sk"),
    },
    "fact_trips_daily": {
        "date_key": ("dim_date", "date_key"),
        "weather_sk": ("dim_weather", "weather_sk"),
    },
}

# The columns expected to uniquely identify a row in each model.
UNIQUE_KEYS = {
    "stg_trips": ("bike_id", "row_num"),
    "stg_trips_daily_weather": ("date_weather_sk",),
    "dim_date": ("date_key",),
    "dim_city": ("city_sk",),
    "dim_station": ("station_sk",),
    "dim_user_type": ("user_type_sk",),
    "dim_weather": ("weather_sk",),
    "fact_trips_daily": ("date_key", "weather_sk"),
}


def find_dangling_keys(
    fact_df: DataFrame, dimension_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign key values, including nulls, that have no matching dimension row.

    ``dimension_keys`` maps each foreign key to a single-column DataFrame of existing keys. The fact
    table is scanned once and aggregated to its distinct keys before the join.
    """
    fact_keys_df = (
        fact_df.select(*(col(name).cast("string") for name in dimension_keys))
        .unpivot([], list(dimension_keys), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("row_count"))
    )
    dim_keys_df = union_all(
        keys_df.select(
            lit(name).alias("column_name"), keys_df[0].cast("string").alias("key_value")
        )
        for name, keys_df in dimension_keys.items()
    )
    # Avoid an anti join: Spark would push it below the aggregation and join every fact row.
    return (
        fact_keys_df.join(
            dim_keys_df.withColumn("is_known", lit(True)),
            ["column_name", "key_value"],
            "left",
        )
        .filter(isnull("is_known"))
        .drop("is_known")
    )


def count_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a single-row summary of a key's not-null and uniqueness violations."""
    rows_per_key = col("copies")
    has_key = all_not_null(*key_cols)
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("copies"))
        .agg(
            sum_or_zero(rows_per_key).alias("row_count"),
            sum_or_zero(when(~has_key, rows_per_key)).alias("null_key_rows"),
            count_if(has_key & (rows_per_key > 1)).alias("repeated_keys"),
            sum_or_zero(when(has_key, rows_per_key - 1)).alias("surplus_rows"),
        )
        .withColumn("passed", (col("null_key_rows") == 0) & (col("repeated_keys") == 0))
    )


def check_daily_fanout(
    staged_trips_df: DataFrame, staged_weather_df: DataFrame, daily_fact_df: DataFrame
) -> DataFrame:
    """Compare each day's actual trip count with the sum over its rows in the daily fact."""
    trip_counts_df = (
        staged_trips_df.filter(is_fact_eligible())
        .groupBy("trip_date")
        .agg(count("*").alias("trips"))
    )
    condition_counts_df = (
        staged_weather_df.filter(is_valid_first_occurrence())
        .groupBy(col("weather_date").alias("trip_date"))
        .agg(count_distinct("weather_condition").alias("conditions"))
    )
    fact_totals_df = daily_fact_df.groupBy(col("trip_date").alias("fact_date")).agg(
        count("*").alias("fact_rows"), F.sum("trip_count").alias("summed_trip_count")
    )
    return (
        trip_counts_df.join(condition_counts_df, "trip_date", "left")
        .join(fact_totals_df, col("trip_date").eqNullSafe(col("fact_date")), "left")
        .drop("fact_date")
        .fillna(0)
        .withColumn("overcount", col("summed_trip_count") - col("trips"))
    )


def check_user_type_lookup(
    staged_trips_df: DataFrame, user_types_df: DataFrame
) -> DataFrame:
    """Return the dimension member that the trip fact's lookup assigns to each raw user type.

    ``is_lost`` flags raw values that name a user type but still resolve to UNKNOWN.
    """
    raw_type = col("raw_user_type")
    assigned_type = coalesce("user_type", lit(UNKNOWN))
    return (
        staged_trips_df.filter(is_fact_eligible())
        .groupBy(col("user_type").alias("raw_user_type"))
        .agg(count("*").alias("trips"))
        .join(
            user_types_df.select("user_type"),
            user_type_lookup_key(raw_type) == col("user_type"),
            "left",
        )
        .select(
            raw_type,
            "trips",
            normalize_user_type(raw_type).alias("member"),
            user_type_lookup_key(raw_type).alias("lookup_value"),
            isnotnull("user_type").alias("matched"),
            assigned_type.alias("assigned"),
            (
                (assigned_type == UNKNOWN) & (normalize_user_type(raw_type) != UNKNOWN)
            ).alias("is_lost"),
        )
    )


def _find_fact_dangling_keys(
    fact_name: str, read_model: Callable[[str], DataFrame]
) -> DataFrame:
    dimension_keys = {
        name: read_model(model).select(key)
        for name, (model, key) in FOREIGN_KEYS[fact_name].items()
    }
    return find_dangling_keys(read_model(fact_name), dimension_keys).select(
        lit(fact_name).alias("fact_name"), "*"
    )


def run_check_dangling_keys(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """List the foreign keys in the fact tables that have no matching dimension row."""
    read_model = create_model_reader(spark, source_dir, target)
    return union_all(
        _find_fact_dangling_keys(fact_name, read_model) for fact_name in FOREIGN_KEYS
    )


def run_check_unique_keys(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Check that each model's key is non-null and unique, and count the violations."""
    read_model = create_model_reader(spark, source_dir, target)
    return union_all(
        count_key_violations(read_model(model), key_cols).select(
            lit(model).alias("model"), "*"
        )
        for model, key_cols in UNIQUE_KEYS.items()
    )


def run_check_daily_fanout(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report the overcount per day that results from summing the daily fact's trip counts."""
    read_model = create_model_reader(spark, source_dir, target)
    return check_daily_fanout(
        read_model("stg_trips"),
        read_model("stg_weather"),
        read_model("fact_trips_daily"),
    )


def run_check_user_type_lookup(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report which raw user types fail the dimension lookup and how many trips are affected."""
    read_model = create_model_reader(spark, source_dir, target)
    return check_user_type_lookup(read_model("stg_trips"), read_model("dim_user_type"))

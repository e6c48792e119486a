"""The city, station, user type and weather dimensions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, lit, row_number

from spokehouse.functions.clock import (
    load_audit_columns,
    run_stamps,
    to_nz,
    utc_literal,
)
from spokehouse.functions.keys import (
    UNKNOWN,
    UNKNOWN_ID,
    surrogate_key,
    normalize_user_type,
)
from spokehouse.functions.weather import weather_condition
from spokehouse.models.staging import (
    STATION_ATTRIBUTES,
    stg_station,
    stg_trips,
    stg_weather,
)
from spokehouse.operators.concurrency import SparkThreadPool
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.inputs import TRIPS, WEATHER
from spokehouse.sources.warehouse import Warehouse

CITY_ATTRIBUTES = (
    "city_name",
    "city_findname",
    "country",
    "city_lat",
    "city_lon",
    "city_zoom",
)
WEATHER_ATTRIBUTES = (
    "weather_main",
    "weather_desc",
    "weather_icon",
    "weather_condition",
)

# Sort columns for deduplicating weather members: descending, nulls first, keeping the first row.
_WEATHER_PRECEDENCE = (
    "src_load_ts_utc",
    "src_load_ts_nz",
    "weather_icon",
    "weather_condition",
    "weather_main",
    "weather_desc",
)


def _max_source_load_timestamps() -> list[Column]:
    # The two maxima may come from different rows, since NZ time repeats an hour when DST ends.
    return [F.max(name).alias(name) for name in ("src_load_ts_utc", "src_load_ts_nz")]


def _with_unknown_member(members: DataFrame, **values: Column | str | int) -> DataFrame:
    """Add the unknown member row to a dimension. Columns not in ``values`` are null."""
    columns = [
        lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in members.schema
    ]
    return (
        members.sparkSession.range(1, numPartitions=1)
        .select(*columns)
        .unionByName(members)
    )


def build_city_members(staged_weather: DataFrame) -> DataFrame:
    """Return one row per city and attribute combination. The key repeats if attributes change."""
    return (
        staged_weather.filter(col("city_id").isNotNull())
        .groupBy("city_id", *CITY_ATTRIBUTES)
        .agg(*_max_source_load_timestamps())
        .select(surrogate_key(col("city_id")).alias("city_sk"), "*")
    )


def dim_city(
    staged_weather: DataFrame, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the city dimension, plus an unknown member whose source load time is ``run_time``."""
    return _with_unknown_member(
        build_city_members(staged_weather),
        city_sk=surrogate_key(UNKNOWN_ID),
        city_id=UNKNOWN_ID,
        city_name="Unknown",
        city_findname="Unknown",
        country="Unknown",
        src_load_ts_utc=utc_literal(run_time),
        src_load_ts_nz=to_nz(utc_literal(run_time)),
    ).select("*", *run_stamps("dim", run_time))


def is_unknown_city() -> Column:
    """Check whether a ``dim_city`` row is the unknown member rather than a real city with id -1."""
    has_unknown_values = (col("city_id") == UNKNOWN_ID) & col("country").eqNullSafe(
        "Unknown"
    )
    return has_unknown_values & col("src_load_ts_utc").eqNullSafe(
        col("dim_load_ts_utc")
    )


def dim_station(
    stations: DataFrame, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the station dimension: staged stations with surrogate keys, plus the unknown member."""
    members = stations.select(
        surrogate_key(col("station_id")).alias("station_sk"),
        "station_id",
        *STATION_ATTRIBUTES,
        *load_audit_columns("src", col("src_load_ts_utc")),
    )
    return _with_unknown_member(
        members,
        station_sk=surrogate_key(UNKNOWN),
        station_id=UNKNOWN_ID,
        station_name=UNKNOWN,
    ).select("*", *run_stamps("dim", run_time))


def exclude_unknown_station(dimension: DataFrame) -> DataFrame:
    """Filter out the unknown member by surrogate key, since a real station may also have id -1."""
    return dimension.filter(col("station_sk") != surrogate_key(UNKNOWN))


def dim_user_type(
    staged_trips: DataFrame, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the user type dimension from all staged trips. UNKNOWN appears only if a trip has it."""
    members = staged_trips.select(
        normalize_user_type(col("user_type")).alias("user_type")
    )
    return members.distinct().select(
        surrogate_key(col("user_type")).alias("user_type_sk"),
        "user_type",
        *run_stamps("dim", run_time),
    )


def dim_weather(
    staged_weather: DataFrame, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the weather dimension, including the unknown member.

    Each combination of code, group and description gets one row, with its latest icon.
    """
    code, group, description = map(col, ("weather_id", "weather_main", "weather_desc"))
    variants = (
        staged_weather.filter(code.isNotNull())
        .groupBy(code, group, description, "weather_icon")
        .agg(*_max_source_load_timestamps())
        .withColumn("weather_sk", surrogate_key(code, group, description))
        .withColumn("weather_condition", weather_condition(group, description))
    )
    dedup_window = Window.partitionBy("weather_sk").orderBy(
        *map(desc_nulls_first, _WEATHER_PRECEDENCE)
    )
    members = (
        variants.withColumn("place", row_number().over(dedup_window))
        .filter(col("place") == 1)
        .select(
            "weather_sk", code, *WEATHER_ATTRIBUTES, "src_load_ts_utc", "src_load_ts_nz"
        )
    )
    return _with_unknown_member(
        members,
        weather_sk=surrogate_key(UNKNOWN_ID),
        weather_id=UNKNOWN_ID,
        weather_main="Unknown",
        weather_desc="Unknown",
        weather_condition="Unknown",
    ).select("*", *run_stamps("dim", run_time))


def write_trip_dimensions(
    warehouse: Warehouse, trips: DataFrame, run_time: datetime = DEFAULT_RUN_TIME
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the station and user type dimensions from cleansed trips and return both tables."""
    stations = dim_station(stg_station(trips, run_time), run_time)
    user_types = dim_user_type(stg_trips(trips, run_time), run_time)
    with SparkThreadPool(warehouse.spark, 2) as pool:
        stations_future = pool.submit(warehouse.table("dim_station").replace, stations)
        user_types_future = pool.submit(
            warehouse.table("dim_user_type").replace, user_types
        )
    return stations_future.result(), user_types_future.result()


def run_dim_city(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the table ``dim_city`` from the weather reports."""
    staged = stg_weather(WEATHER.read(spark, source_dir), run_time)
    return (
        Warehouse(spark, target).table("dim_city").replace(dim_city(staged, run_time))
    )


def run_dim_station(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the table ``dim_station`` from the start and end stations of valid trips."""
    staged = stg_station(TRIPS.read(spark, source_dir), run_time)
    return (
        Warehouse(spark, target)
        .table("dim_station")
        .replace(dim_station(staged, run_time))
    )


def run_dim_user_type(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the table ``dim_user_type`` from the staged trips."""
    staged = stg_trips(TRIPS.read(spark, source_dir), run_time)
    return (
        Warehouse(spark, target)
        .table("dim_user_type")
        .replace(dim_user_type(staged, run_time))
    )


def run_dim_weather(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the table ``dim_weather`` from the weather reports."""
    staged = stg_weather(WEATHER.read(spark, source_dir), run_time)
    return (
        Warehouse(spark, target)
        .table("dim_weather")
        .replace(dim_weather(staged, run_time))
    )

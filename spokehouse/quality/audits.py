"""Data quality audits shared by the cleansed trip and weather sources."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    sha2,
    trim,
    unhex,
    when,
)

from spokehouse.functions.admission import (
    is_fact_eligible,
    is_first_occurrence,
    is_valid_first_occurrence,
)
from spokehouse.functions.aggregates import sum_or_zero
from spokehouse.functions.clock import to_nz
from spokehouse.operators.frames import union_all
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.inputs import TRIPS, WEATHER
from spokehouse.sources.scratch import materialize

_DIGEST_BYTES = 32


def _profile_columns_of_type(rows: DataFrame, dtype: str) -> DataFrame:
    """Compute profile counts for all columns of one data type, keyed by column ``position``."""
    stack_args = [
        f"{i}, `{name}`"
        for i, (name, col_type) in enumerate(rows.dtypes)
        if col_type == dtype
    ]
    value, is_blank = col("value"), lit(False)
    if dtype == "string":
        # Group long strings by SHA-256. A digest is longer than any unhashed value, so the two cannot collide.
        is_long = octet_length(value) >= _DIGEST_BYTES
        is_blank = trim(value) == ""
        value = when(is_long, unhex(sha2(value, 256))).otherwise(value.cast("binary"))
    return (
        rows.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, value)"
        )
        .groupBy("position", value.alias("value"), is_blank.alias("is_blank"))
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("value"), col("count"))).alias("null_count"),
            F.sum(when(col("is_blank"), col("count"))).alias("blank_count"),
            count("value").alias("distinct_count"),
        )
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return the row, null, blank string and exact distinct counts for each column.

    Columns of the same type are unpivoted and aggregated together, so each column is read once
    and no value is cast to a string. Grouping by column and value allows map-side partial
    aggregation and avoids skew, even for a constant column.
    """
    dtypes = sorted({dtype for _, dtype in rows.dtypes})
    counts = union_all(_profile_columns_of_type(rows, dtype) for dtype in dtypes)
    column_names = rows.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(rows.columns)).alias("position", "column_name")
    )
    return column_names.join(counts, "position", "left").drop("position").fillna(0)


def audit_files(rows: DataFrame, date_col: str, fact_filter: Column) -> DataFrame:
    """Count the staged, valid and fact-eligible rows in each source file."""
    return (
        rows.groupBy("file_name")
        .agg(
            count("*").alias("row_count"),
            count_if(is_first_occurrence()).alias("staged_rows"),
            count_if(is_valid_first_occurrence()).alias("valid_rows"),
            count_if(fact_filter).alias("admitted_rows"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.max("load_ts").alias("last_load_ts_utc"),
        )
        .withColumn("last_load_ts_nz", to_nz(col("last_load_ts_utc")))
    )


def compute_load_lag(
    rows: DataFrame, date_col: str, late_threshold_days: int = 1
) -> DataFrame:
    """Compute deduplicated row counts and load lag metrics for each New Zealand load date.

    A row's lag is the number of days from its event date to its UTC load date.
    """
    # Rows from one file share a load timestamp, so pre-aggregating avoids most time zone conversions.
    load_counts = (
        rows.filter(is_first_occurrence() & isnotnull("load_ts"))
        .groupBy("load_ts", date_col)
        .agg(count("*").alias("rows"))
    )
    row_count = col("rows")
    lag_days = datediff(col("load_ts").cast("date"), date_col)
    is_late = lag_days > late_threshold_days
    return load_counts.groupBy(
        to_nz(col("load_ts")).cast("date").alias("load_date_nz")
    ).agg(
        F.sum(row_count).alias("row_count"),
        sum_or_zero(when(is_late, row_count)).alias("late_rows"),
        count_distinct(when(is_late, col(date_col))).alias("late_dates"),
        (
            F.sum(lag_days * row_count) / F.sum(when(lag_days.isNotNull(), row_count))
        ).alias("avg_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
    )


def faulty_duplicate_flags(rows: DataFrame) -> DataFrame:
    """Return each ``row_hash`` whose duplicate flags would drop, duplicate or miscount the record.

    A single aggregation finds the affected hashes. Counting rows with an incorrect ``dup_count``
    requires the actual number of copies, so a second scan does that for those hashes only.
    """
    copies = col("copies")
    flag_matches_rank = col("is_duplicate") == (col("dup_rank") > 1)
    reported_count = coalesce("dup_count", lit(0))
    invalid_groups = materialize(
        rows.filter(isnotnull("row_hash"))
        .groupBy("row_hash")
        .agg(
            count("*").alias("copies"),
            count_if(is_first_occurrence()).alias("first_copies"),
            count_if(~flag_matches_rank.eqNullSafe(True)).alias("wrong_flags"),
            (
                (F.min(reported_count) != count("*"))
                | (F.max(reported_count) != count("*"))
            ).alias("miscounts"),
        )
        .filter(
            (col("first_copies") != 1) | (col("wrong_flags") > 0) | col("miscounts")
        )
    )
    correct_counts = (
        Lookup(invalid_groups.select("row_hash", copies), ["row_hash", "copies"])
        .join(rows, "left_semi", on=[col("row_hash"), col("dup_count")])
        .groupBy("row_hash")
        .agg(count("*").alias("right_counts"))
    )
    return invalid_groups.join(correct_counts, "row_hash", "left").select(
        "row_hash",
        copies,
        "first_copies",
        (copies - coalesce("right_counts", lit(0))).alias("wrong_counts"),
        "wrong_flags",
    )


def _audit_both_sources(
    spark: SparkSession,
    source_dir: str,
    audit_trips: Callable[[DataFrame], DataFrame],
    audit_weather: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        audit(source.read(spark, source_dir)).select(
            lit(source.name).alias("source_name"), "*"
        )
        for source, audit in ((TRIPS, audit_trips), (WEATHER, audit_weather))
    )


def run_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of both sources: nulls, blanks and distinct values."""
    return _audit_both_sources(spark, source_dir, profile_columns, profile_columns)


def run_load_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the staged, valid and fact-eligible row counts for each source file."""
    return _audit_both_sources(
        spark,
        source_dir,
        lambda trips: audit_files(trips, "trip_date", is_fact_eligible()),
        lambda weather: audit_files(
            weather, "weather_date", is_valid_first_occurrence()
        ),
    )


def run_load_lag_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the freshness of both sources by New Zealand load date."""
    return _audit_both_sources(
        spark,
        source_dir,
        lambda trips: compute_load_lag(trips, "trip_date"),
        lambda weather: compute_load_lag(weather, "weather_date"),
    )


def run_check_duplicate_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find records that the upstream duplicate flags would drop, duplicate or miscount."""
    return _audit_both_sources(
        spark, source_dir, faulty_duplicate_flags, faulty_duplicate_flags
    )

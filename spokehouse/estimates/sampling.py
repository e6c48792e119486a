"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    trunc,
    xxhash64,
)

from spokehouse.functions.keys import normalize_user_type
from spokehouse.models.staging import read_admitted_trips
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.scratch import materialize

DEFAULT_SAMPLING_INTERVAL = 20

# Sampling keys are bucketed by their leading bits, so a stratum sorts as 2 ** 14 separate buckets.
_RANGE_BITS = 14
_COPIES_PER_BLOCK = 10_000


def _with_sampling_key(df: DataFrame, seed: int) -> DataFrame:
    """Add a pseudo-random sampling key, ``_ticket``, based on row values rather than position.

    Duplicate rows are counted and exploded again with a copy index so that each gets its own
    key. Large duplicate groups are split into blocks and expanded across tasks to avoid skew.
    """
    start, copies = col("_first"), col("_copies")
    blocks = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_first", explode(sequence(lit(1), copies, lit(_COPIES_PER_BLOCK))))
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    balanced = blocks.filter(start == 1).unionByName(
        blocks.filter(start > 1).repartition(num_partitions, start)
    )
    end = least(copies, start + _COPIES_PER_BLOCK - 1)
    return balanced.withColumn("_copy", explode(sequence(start, end))).select(
        *df.columns, xxhash64(lit(seed), "_copy", *df.columns).alias("_ticket")
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    interval: int = DEFAULT_SAMPLING_INTERVAL,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample exactly ``ceil(n / interval)`` rows from each stratum of n rows.

    The same input and seed produce the same sample regardless of row order. ``stratum_rows`` is
    n, and ``weight`` scales the sample up to the stratum size.

    Rows with the lowest sampling keys are selected. A histogram of key buckets locates each
    stratum's cutoff, so rows beyond it are filtered map-side and sorting is done per bucket.
    """
    key_bucket = shiftrightunsigned("_ticket", 64 - _RANGE_BITS)
    keyed_df = materialize(_with_sampling_key(df, seed)).withColumn(
        "_range", key_bucket
    )

    stratum_window = Window.partitionBy(*strata)
    sample_size = ceil(col("stratum_rows") / interval)
    preceding_count = F.sum("_rows").over(stratum_window.orderBy("_range")) - col(
        "_rows"
    )
    cutoffs = (
        keyed_df.groupBy(*strata, "_range")
        .agg(count("*").alias("_rows"))
        .withColumn("stratum_rows", F.sum("_rows").over(stratum_window))
        .withColumn("_room", sample_size - preceding_count)
        .filter(col("_room").between(1, col("_rows")))
        .select(*strata, "stratum_rows", col("_range").alias("_last_range"), "_room")
    )

    bucket_window = Window.partitionBy(*strata, "_range").orderBy(
        "_ticket", *df.columns
    )
    return (
        Lookup(materialize(cutoffs), strata, match_nulls=True)
        .join(keyed_df, "inner")
        .filter(col("_range") <= col("_last_range"))
        .withColumn("_place", row_number().over(bucket_window))
        .filter((col("_range") < col("_last_range")) | (col("_place") <= col("_room")))
        .select(
            *df.columns,
            "stratum_rows",
            (col("stratum_rows") / sample_size).alias("weight"),
        )
    )


def sample_trips(
    trips: DataFrame, interval: int = DEFAULT_SAMPLING_INTERVAL, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of trips, stratified by month and user type."""
    candidates = trips.select(
        trunc("trip_date", "month").alias("month_start"),
        normalize_user_type(col("user_type")).alias("user_type"),
        "bike_id",
        "row_num",
        "start_time",
        col("tripduration_sec").alias("tripduration_seconds"),
    )
    sample = stratified_sample(candidates, ["month_start", "user_type"], interval, seed)
    return sample.withColumnRenamed("stratum_rows", "stratum_trips")


def run_trip_sample_stratified(
    spark: SparkSession, source_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a deterministic 5% stratified sample of trips, with sampling weights."""
    return sample_trips(read_admitted_trips(spark, source_dir), seed=seed)

"""Recompute duplicate flags across batches, since upstream only sets them within a batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    spark_partition_id,
    xxhash64,
)

from spokehouse.operators.lookup import Lookup
from spokehouse.operators.ordered import with_running_totals
from spokehouse.sources.inputs import TRIPS, TRIPS_DELTA, WEATHER, WEATHER_DELTA
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Warehouse

_REPORT_COLUMNS = (
    "row_hash",
    "file_name",
    "load_ts",
    "dup_count",
    "dup_rank",
    "is_duplicate",
)


def _count_rows_per_hash(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Count the incoming (``_delivered``) and existing (``_stored``) rows per hash in the batch."""
    hashed = batch.filter(isnotnull("row_hash"))
    batch_counts = materialize(
        hashed.groupBy("row_hash").agg(F.count("*").alias("_delivered"))
    )
    stored_counts = (
        Lookup(batch_counts.select("row_hash"), ["row_hash"])
        .join(stored.select("row_hash"), "left_semi")
        .groupBy("row_hash")
        .agg(F.count("*").alias("_stored"))
    )
    return batch_counts.join(stored_counts, "row_hash", "left").fillna({"_stored": 0})


def rank_duplicates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Recompute the batch's ``dup_count``, ``dup_rank`` and ``is_duplicate`` across both tables.

    Rows with the same ``row_hash`` are duplicates; rows with a null hash are treated as unique.
    Stored rows rank first, then batch rows by load time and file name. The count and rank are
    BIGINT, since the number of duplicates of one record can overflow an INT.

    Only rows whose hash repeats within the batch are sorted. Ties may be ranked in any order, so
    they are numbered per input partition. This avoids skew even if a third of the batch consists
    of duplicates of a single row.
    """
    hash_counts = Lookup(materialize(_count_rows_per_hash(stored, batch)), ["row_hash"])
    with_counts = hash_counts.join(batch)
    is_repeated = coalesce(col("_delivered") > 1, lit(False))
    duplicates = with_counts.filter(is_repeated).withColumns(
        {
            "_partition": spark_partition_id(),
            "_content": xxhash64(*batch.columns),
            "_one": lit(1),
        }
    )
    ranked_duplicates = with_running_totals(
        duplicates,
        {"_place": "_one"},
        group_by=["row_hash"],
        slice_by=["load_ts", "file_name", "_partition"],
        order_by=["_content"],
    )
    unique_in_batch = with_counts.filter(~is_repeated).withColumn("_place", lit(1))
    count = coalesce(col("_stored") + col("_delivered"), lit(1))
    rank = coalesce(col("_stored") + col("_place"), lit(1))
    return (
        unique_in_batch.unionByName(ranked_duplicates.select(*unique_in_batch.columns))
        .withColumns({"dup_count": count, "dup_rank": rank, "is_duplicate": rank > 1})
        .select(*batch.columns)
    )


def run_trips_rank_duplicates(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Flag duplicates in the next trip batch against stored trips and write ``trips_ranked``."""
    ranked = rank_duplicates(
        TRIPS.read(spark, source_dir), TRIPS_DELTA.read(spark, source_dir)
    )
    return (
        Warehouse(spark, target)
        .table("trips_ranked")
        .replace(ranked)
        .select(*_REPORT_COLUMNS)
    )


def run_weather_rank_duplicates(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Flag duplicates in the next weather batch against stored rows; write ``weather_ranked``."""
    ranked = rank_duplicates(
        WEATHER.read(spark, source_dir), WEATHER_DELTA.read(spark, source_dir)
    )
    return (
        Warehouse(spark, target)
        .table("weather_ranked")
        .replace(ranked)
        .select(*_REPORT_COLUMNS)
    )

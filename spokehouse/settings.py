"""Library defaults and the Spark config keys that override them."""

from datetime import datetime

from pyspark.sql import SparkSession

# Written to rows when the caller passes no run time, so that results are deterministic.
# The CLI passes the current time instead.
DEFAULT_RUN_TIME = datetime(2024, 1, 1)

BROADCAST_BYTES_KEY = "spark.spokehouse.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.spokehouse.rowsPerTask"
PARTITION_PERIOD_KEY = "spark.spokehouse.partitionPeriod"
BUCKETS_PER_DAY_KEY = "spark.spokehouse.bucketsPerDay"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast.

    Defaults to 128 MB, capped at 1/16 of the driver heap, where the broadcast is built.
    """
    configured_bytes = spark.conf.get(BROADCAST_BYTES_KEY, None)
    if configured_bytes is not None:
        return int(configured_bytes)
    return min(128 * 1024 * 1024, spark._jvm.Runtime.getRuntime().maxMemory() // 16)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the per-key row count above which a skewed key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "1000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_partition_period(spark: SparkSession) -> str:
    """Return the granularity, ``month`` or ``day``, of new date-partitioned tables."""
    period = spark.conf.get(PARTITION_PERIOD_KEY, "month")
    if period not in ("month", "day"):
        raise ValueError(
            f"{PARTITION_PERIOD_KEY} must be 'month' or 'day', not {period!r}"
        )
    return period


def get_buckets_per_day(spark: SparkSession) -> int:
    """Return the number of buckets per day into which new live tables hash-partition their keys."""
    return int(spark.conf.get(BUCKETS_PER_DAY_KEY, "1"))

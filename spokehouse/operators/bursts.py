"""Aggregation of each bike's trips into bursts, one per time bucket, to bound its row count."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from spokehouse.functions.clock import epoch_seconds


def start_time_bucket(bucket_size: timedelta) -> Column:
    """Return the index of the time bucket that contains a trip's ``start_time``."""
    return floor(epoch_seconds(col("start_time")) / int(bucket_size.total_seconds()))


def bike_timeline_window() -> WindowSpec:
    """Return a window over each bike's bursts in chronological order."""
    return Window.partitionBy("bike_id").orderBy("period")


def aggregate_bursts(trips: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Compute the trip count, earliest start and latest stop per bike and start-time ``period``.

    ``busy_until`` is the latest stop time of all earlier bursts. Even if a faulty bike id becomes
    a hot key, its trips are aggregated map-side and produce at most one row per period.
    """
    preceding_window = bike_timeline_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        trips.groupBy("bike_id", start_time_bucket(bucket_size).alias("period"))
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("stop_time").alias("stop_time"),
            count("*").alias("trips"),
        )
        .withColumn("busy_until", F.max("stop_time").over(preceding_window))
    )

"""Route reports. A route is an ordered pair of start and end stations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from spokehouse.functions.aggregates import merged_mean, partial_mean
from spokehouse.models.staging import ROUTE_KEY, read_admitted_trips
from spokehouse.operators.frames import all_not_null
from spokehouse.operators.lookup import Lookup
from spokehouse.operators.quantiles import quantile, with_positions
from spokehouse.sources.scratch import materialize

MIN_TRIPS_PER_ROUTE = 10
OUTLIER_DEVIATIONS = 5


def route_matrix(trips: DataFrame) -> DataFrame:
    """Compute trip count, exact median duration, mean distance and reverse trips per route."""
    start, end = map(col, ROUTE_KEY)
    histogram = (
        trips.filter(all_not_null(*ROUTE_KEY))
        .groupBy(*ROUTE_KEY, "tripduration_sec")
        .agg(F.count("*").alias("trips"), *partial_mean("distance_km"))
    )
    route_stats = (
        with_positions(histogram, ROUTE_KEY, "tripduration_sec", "trips")
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("trips").alias("trip_count"),
            quantile(0.5).alias("median_duration_sec"),
            merged_mean("distance_km").alias("avg_distance_km"),
        )
    )
    count = col("trip_count")
    pair_total = F.sum(count).over(
        Window.partitionBy(least(start, end), greatest(start, end))
    )
    return route_stats.select(
        *ROUTE_KEY,
        count,
        (count / F.sum(count).over(Window.partitionBy(start))).alias("origin_share"),
        when(start == end, count).otherwise(pair_total - count).alias("reverse_trips"),
        "median_duration_sec",
        "avg_distance_km",
    )


def compute_route_duration_stats(
    trips: DataFrame, min_trips: int = MIN_TRIPS_PER_ROUTE
) -> DataFrame:
    """Compute the exact median duration and median absolute deviation (MAD) per route.

    Routes with fewer than ``min_trips`` trips are excluded. Both statistics use the same duration
    histogram, which is shuffled by route only once.
    """
    route_window = Window.partitionBy(*ROUTE_KEY)
    histogram = trips.groupBy(*ROUTE_KEY, "tripduration_sec").agg(
        F.count("*").alias("trips")
    )
    deviations = (
        with_positions(histogram, ROUTE_KEY, "tripduration_sec", "trips")
        .withColumn("median_sec", quantile(0.5, route_window))
        .withColumn("deviation", F.abs(col("tripduration_sec") - col("median_sec")))
    )
    return (
        with_positions(deviations, ROUTE_KEY, "deviation", "trips")
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("trips").alias("trips"),
            F.max("median_sec").alias("median_sec"),
            quantile(0.5).alias("mad_sec"),
        )
        .filter(col("trips") >= min_trips)
        .drop("trips")
    )


def find_route_duration_outliers(
    trips: DataFrame, mad_threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return trips whose duration is more than ``mad_threshold`` MADs from the route median.

    Routes with fewer than ten trips or a median absolute deviation (MAD) of 0 are skipped.
    """
    trip_durations = trips.filter(all_not_null(*ROUTE_KEY, "tripduration_sec")).select(
        "bike_id", "row_num", "start_time", *ROUTE_KEY, "tripduration_sec"
    )
    route_stats = materialize(
        compute_route_duration_stats(trip_durations).filter(col("mad_sec") > 0)
    )
    abs_deviation = F.abs(col("tripduration_sec") - col("median_sec"))
    return (
        Lookup(route_stats, ROUTE_KEY)
        .join(trip_durations, "inner")
        .filter(abs_deviation > mad_threshold * col("mad_sec"))
        .withColumnRenamed("tripduration_sec", "tripduration_seconds")
    )


def run_route_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the origin-destination matrix, with median durations and reverse trip counts."""
    return route_matrix(read_admitted_trips(spark, source_dir))


def run_route_duration_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report trips whose duration is an outlier for their route."""
    return find_route_duration_outliers(read_admitted_trips(spark, source_dir))

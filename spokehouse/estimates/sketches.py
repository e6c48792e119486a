"""Distinct counts, quantiles and heavy hitters from summaries that allow map-side aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from spokehouse.functions.dates import fiscal_year_start
from spokehouse.functions.geo import is_valid_coordinate
from spokehouse.models.staging import read_admitted_trips
from spokehouse.operators.frames import all_not_null
from spokehouse.operators.quantiles import discrete_quantile, with_positions
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Warehouse

# Each Theta sketch keeps the 2 ** 13 smallest bike id hashes: at most 64 kB, exact up to that many
# bikes and with a standard error of 1.1% beyond. Unlike HyperLogLog, the estimate depends only
# on the set of bikes and not on insertion order.
BIKE_SKETCH_BITS = 13

DURATION_QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}

CELLS_PER_DEGREE = 32
HEAVY_HITTER_MIN_SHARE = 0.0015


def monthly_bike_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a Theta sketch of bike ids per start station and month."""
    return (
        trips.filter(all_not_null("bike_id", "start_station_id", "trip_date"))
        .groupBy(
            col("start_station_id").alias("station_id"),
            trunc("trip_date", "month").alias("month_start"),
        )
        .agg(
            count("*").alias("trip_count"),
            theta_sketch_agg("bike_id", BIKE_SKETCH_BITS).alias("bike_sketch"),
        )
    )


def distinct_bikes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bikes per station by month, fiscal year and overall from the sketches."""
    month = col("month_start")
    rollup_grains = {
        "fiscal_year": fiscal_year_start(month),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in rollup_grains.items()
    ]
    rollups = (
        sketches.select("*", inline(array(*periods)))
        .groupBy("station_id", "grain", "period_start")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            theta_union_agg("bike_sketch", BIKE_SKETCH_BITS).alias("bike_sketch"),
        )
    )
    monthly = sketches.withColumnRenamed("month_start", "period_start")
    return (
        rollups.unionByName(monthly.withColumn("grain", lit("month")))
        .withColumn("bikes", theta_sketch_estimate("bike_sketch"))
        .drop("bike_sketch")
    )


def duration_quantiles(trips: DataFrame) -> DataFrame:
    """Compute median and tail duration quantiles per start station and overall (null station id).

    Both grains come from one histogram by station and duration, whose size is bounded by the
    number of distinct durations in seconds. The quantiles are exact and always observed values.
    """
    histogram = (
        trips.filter(all_not_null("start_station_id", "tripduration_sec"))
        .groupBy("start_station_id", "tripduration_sec")
        .agg(count("*").alias("trips"))
        .withColumn("station_id", explode(array("start_station_id", lit(None))))
        .groupBy("station_id", "tripduration_sec")
        .agg(F.sum("trips").alias("trips"))
    )
    return (
        with_positions(histogram, ["station_id"], "tripduration_sec", "trips")
        .groupBy("station_id")
        .agg(
            F.sum("trips").alias("trip_count"),
            *(
                discrete_quantile(q).alias(name)
                for name, q in DURATION_QUANTILES.items()
            ),
        )
    )


def corridor_trips(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per corridor, an origin-destination pair of grid cells."""
    coordinates = ("start_lat", "start_lng", "end_lat", "end_lng")
    start_lat, start_lng, end_lat, end_lng = map(col, coordinates)
    cells = [
        floor(col(name) * CELLS_PER_DEGREE).cast("int").alias(f"{name}_cell")
        for name in coordinates
    ]
    valid_trips = trips.filter(
        is_valid_coordinate(start_lat, start_lng)
        & is_valid_coordinate(end_lat, end_lng)
    )
    return valid_trips.groupBy(*cells).agg(count("*").alias("trips"))


def heavy_corridors(
    trips: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the corridors that account for more than ``min_share`` of all trips.

    Counts are pre-aggregated map-side and summed per corridor in parallel, so only the grand
    total is reduced in a single task. The counts are exact.
    """
    corridors = materialize(corridor_trips(trips))
    total = corridors.agg(F.sum("trips")).first()[0] or 0
    heavy_hitters = corridors.filter(col("trips") > int(min_share * total))
    return heavy_hitters.withColumn("total_trips", lit(total).cast("long"))


def run_approx_distinct_bikes(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write ``station_bike_sketches`` and use it to estimate distinct bikes per start station."""
    sketches = monthly_bike_sketches(read_admitted_trips(spark, source_dir))
    return distinct_bikes(
        Warehouse(spark, target).table("station_bike_sketches").replace(sketches)
    )


def run_approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of trip duration per start station and overall."""
    return duration_quantiles(read_admitted_trips(spark, source_dir))


def run_approx_heavy_corridors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the origin-destination grid cell pairs with a significant share of all trips."""
    return heavy_corridors(read_admitted_trips(spark, source_dir))

"""Shortest travel times between stations over observed routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when

from spokehouse.models.staging import ROUTE_KEY, read_admitted_trips
from spokehouse.network.edges import get_distinct_nodes
from spokehouse.operators.quantiles import lower_median, with_positions
from spokehouse.sources.scratch import materialize

STEPS_PER_CHECKPOINT = 5


def compute_median_leg_times(trips: DataFrame) -> DataFrame:
    """Compute the trip count and lower median duration of each route between distinct stations."""
    start_station, end_station = map(col, ROUTE_KEY)
    histogram = (
        trips.filter((start_station != end_station) & (col("tripduration_sec") > 0))
        .groupBy(
            start_station.alias("source"),
            end_station.alias("target"),
            "tripduration_sec",
        )
        .agg(count("*").alias("trips"))
    )
    return (
        with_positions(histogram, ["source", "target"], "tripduration_sec", "trips")
        .groupBy("source", "target")
        .agg(
            F.sum("trips").alias("trips"), lower_median().cast("long").alias("seconds")
        )
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the minimum ``travel_sec`` to each reachable ``node``, breaking ties by fewest ``legs``.

    Uses Bellman-Ford from ``origins``: each iteration relaxes the outgoing edges of the nodes that
    improved in the previous one, until none improves. Edge weights (``seconds``) must be positive.
    """
    # Zero-cost, zero-hop self-loops carry the best path so far through each iteration.
    self_loops = get_distinct_nodes(edges).withColumns(
        {"target": col("node"), "seconds": lit(0), "hops": lit(0)}
    )
    route_edges = edges.select(
        col("source").alias("node"), "target", "seconds", lit(1).alias("hops")
    )
    all_edges = materialize(route_edges.unionByName(self_loops))

    is_self_loop = col("hops") == 0
    extended_path = struct(
        (col("path.travel_sec") + col("seconds")).alias("travel_sec"),
        (col("path.legs") + col("hops")).alias("legs"),
    )
    agg_exprs = [
        F.min(extended_path).alias("path"),
        (
            ~F.min(extended_path).eqNullSafe(F.min(when(is_self_loop, extended_path)))
        ).alias("improved"),
    ]
    empty_path = struct(lit(0).cast("long").alias("travel_sec"), lit(0).alias("legs"))
    best_paths = origins.select(
        "node", empty_path.alias("path"), lit(True).alias("improved")
    )
    while not best_paths.filter("improved").isEmpty():
        for _ in range(STEPS_PER_CHECKPOINT):
            best_paths = (
                all_edges.join(best_paths, "node")
                .filter(col("improved") | is_self_loop)
                .groupBy(col("target").alias("node"))
                .agg(*agg_exprs)
            )
        best_paths = materialize(best_paths)
    return best_paths.select("node", "path.*")


def compute_station_travel_times(trips: DataFrame) -> DataFrame:
    """Compute each station's shortest travel time from the busiest one, or null if unreachable."""
    edges = materialize(compute_median_leg_times(trips))
    origin = materialize(
        edges.groupBy(col("source").alias("node"))
        .agg(F.sum("trips").alias("departures"))
        .orderBy(desc("departures"), "node")
        .limit(1)
        .select("node")
    )
    return (
        get_distinct_nodes(edges)
        .join(shortest_paths(edges, origin), "node", "left")
        .select(
            col("node").alias("station_id"),
            origin.scalar().alias("origin_id"),
            "travel_sec",
            "legs",
        )
    )


def run_station_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the shortest travel time from the busiest station to every other station."""
    return compute_station_travel_times(read_admitted_trips(spark, source_dir))

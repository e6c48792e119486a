"""Weighted PageRank over the trip graph, estimating where bikes tend to end up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spokehouse.models.staging import read_admitted_trips
from spokehouse.network.edges import get_distinct_nodes, build_trip_edges
from spokehouse.sources.scratch import materialize

DAMPING = 0.85
RELATIVE_ERROR = 0.001
STEPS_PER_CHECKPOINT = 9


def pagerank(
    edges: DataFrame, damping: float = DAMPING, relative_error: float = RELATIVE_ERROR
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` to within ``relative_error``.

    Dangling nodes distribute their score evenly across all nodes. This only scales the solution,
    so the iteration omits it and normalizes once at the end. Convergence uses a proven bound: once
    no rank changes by more than e times the base rank, the relative error is at most e for each
    rank and 2e / (1 - e) for each score.
    """
    base_rank = 1 - damping
    tolerance = base_rank * relative_error / (2 + relative_error)

    nodes = materialize(get_distinct_nodes(edges))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    normalized_edges = edges.join(out_weights, "source").select(
        col("source").alias("node"),
        "target",
        (col("weight") / col("total")).alias("share"),
    )
    # Zero-weight self-loops carry every node and its previous rank through each iteration.
    transitions = materialize(
        normalized_edges.unionByName(
            nodes.withColumns({"target": col("node"), "share": lit(0.0)})
        )
    )

    rank, share = col("rank"), col("share")
    agg_exprs = [
        (base_rank + damping * F.sum(rank * share)).alias("rank"),
        F.max(when(share == 0, rank)).alias("last_rank"),
    ]
    ranks = nodes.withColumn("rank", lit(1.0))
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            ranks = (
                transitions.join(ranks, "node")
                .groupBy(col("target").alias("node"))
                .agg(*agg_exprs)
            )
        ranks = materialize(ranks)
        max_delta, total_rank = ranks.agg(
            F.max(F.abs(rank - col("last_rank"))), F.sum(rank)
        ).collect()[0]
        if max_delta is None or max_delta <= tolerance:
            return ranks.select("node", (rank / total_rank).alias("score"))


def compute_station_pagerank(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and PageRank per station from trips between distinct stations."""
    edges = build_trip_edges(
        trips.filter(col("start_station_id") != col("end_station_id"))
    )
    departures, arrivals = (
        edges.groupBy(col(endpoint).alias("node")).agg(F.sum("weight").alias(name))
        for endpoint, name in (("source", "departures"), ("target", "arrivals"))
    )
    return (
        pagerank(edges)
        .join(departures, "node", "left")
        .join(arrivals, "node", "left")
        .select(col("node").alias("station_id"), "departures", "arrivals", "score")
        .fillna(0, ["departures", "arrivals"])
    )


def run_station_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the stations with PageRank to show where bikes tend to end up."""
    return compute_station_pagerank(read_admitted_trips(spark, source_dir))

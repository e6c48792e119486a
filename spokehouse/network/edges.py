"""Helpers for representing trips as weighted edges between stations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, inline, struct

from spokehouse.sources.scratch import materialize


def build_trip_edges(trips: DataFrame) -> DataFrame:
    """Count trips per ``source`` and ``target`` as the edge ``weight``, including null ids."""
    return materialize(
        trips.groupBy(
            col("start_station_id").alias("source"),
            col("end_station_id").alias("target"),
        ).agg(count("*").alias("weight"))
    )


def get_distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null edge endpoints as a ``node`` column."""
    return (
        edges.select(explode(array("source", "target")).alias("node"))
        .dropna()
        .distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(
        inline(array(struct("source", "target"), reversed_edge)), *other_cols
    )


def with_endpoint_labels(edges: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Add ``source_<label>`` and ``target_<label>`` from a DataFrame with one row per ``node``."""
    for endpoint in ("source", "target"):
        endpoint_labels = labels.select(
            col("node").alias(endpoint), col(label).alias(f"{endpoint}_{label}")
        )
        edges = edges.join(endpoint_labels, endpoint)
    return edges

"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from spokehouse.llm.joins import join_aggregate
from spokehouse.sources.scratch import materialize


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    nodes = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return nodes.filter((col("is_child") == 1) & (col("edges") > 1)).count() == 0


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("node").alias("of")).agg(F.min("parent").alias("lowest"))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum ID in its component.

    That ID is returned as ``parent``; root nodes have no output row. Edges that already form stars
    need no iterations, and the longest chains need O(log^2 n) iterations for n nodes.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")
    pairs = edge_list.toDF("one", "other")
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("parent")
    )
    edges = materialize(edges.filter(node != parent).distinct())
    while not _is_star_forest(edges):
        large_star = join_aggregate(
            edges, _min_parent_per_node(edges), parent == col("of"), "left"
        ).select(node, coalesce(min_parent, parent).alias("parent"))
        small_star = large_star.join(
            _min_parent_per_node(large_star), node == col("of")
        ).select(
            when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
        )
        edges = materialize(small_star.distinct())
    return edges

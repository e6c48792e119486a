"""Connected components of the station graph: groups of stations with no trips between groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from spokehouse.models.staging import read_admitted_trips
from spokehouse.network.edges import (
    symmetrize_edges,
    get_distinct_nodes,
    build_trip_edges,
    with_endpoint_labels,
)
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node
    to the lowest-hash node among itself and its neighbours, then keeps only edges between different
    groups. The expected number of iterations is logarithmic, even for a long chain of stations.
    """
    endpoints = source, target = col("source"), col("target")
    labels = get_distinct_nodes(edges).withColumn("label", col("node"))
    remaining_edges = edges.select(source, target).filter(source != target)
    iteration = 0
    while not remaining_edges.isEmpty():
        iteration += 1
        hashed_endpoints = [
            struct(xxhash64(lit(iteration), endpoint), endpoint.alias("id"))
            for endpoint in endpoints
        ]
        representatives = materialize(
            symmetrize_edges(remaining_edges)
            .groupBy(source.alias("node"))
            .agg(F.min(least(*hashed_endpoints))["id"].alias("group"))
        )
        group_cols = ("source_group", "target_group")
        remaining_edges = materialize(
            with_endpoint_labels(remaining_edges, representatives, "group")
            .select(
                least(*group_cols).alias("source"),
                greatest(*group_cols).alias("target"),
            )
            .filter(source != target)
            .distinct()
        )
        labels = labels.join(
            representatives.withColumnRenamed("node", "label"), "label", "left"
        ).select("node", coalesce("group", "label").alias("label"))
    return materialize(labels)


def find_station_components(trips: DataFrame) -> DataFrame:
    """Return each station with its component's smallest id and size, ignoring trip direction."""
    labels = connected_components(build_trip_edges(trips))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return (
        Lookup(materialize(components), ["label"])
        .join(labels, "inner")
        .select(col("node").alias("station_id"), "component_id", "component_size")
    )


def run_station_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the connected components of the station graph."""
    return find_station_components(read_admitted_trips(spark, source_dir))

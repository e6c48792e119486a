"""Community detection that groups stations into service districts with mostly internal trips.

Districts are chosen to increase modularity: the fraction of trips within a district, minus the
fraction expected if riders chose destinations by popularity alone. This prevents a hub that is
connected to every district from collapsing the whole network into one community.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from spokehouse.functions.aggregates import sum_or_zero
from spokehouse.models.staging import read_admitted_trips
from spokehouse.network.edges import (
    symmetrize_edges,
    get_distinct_nodes,
    build_trip_edges,
    with_endpoint_labels,
)
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.scratch import materialize

# Move only a sample of nodes per iteration; otherwise neighbours could keep swapping districts.
NODE_MOVE_PERCENT = 70


def _district_volumes(assignments: DataFrame, endpoint: str) -> DataFrame:
    """Sum the node degrees per district, prefixing columns with ``endpoint`` to join to edges."""
    return assignments.groupBy(col("district").alias(f"{endpoint}_district")).agg(
        F.sum("degree").alias(f"{endpoint}_volume")
    )


def _merge_districts(
    edges: DataFrame, assignments: DataFrame, total_weight: int
) -> DataFrame:
    """Merge each district into its highest-gain neighbour, if that one is larger and not moving."""
    source_volume = col("source_volume")
    target_volume = col("target_volume")
    is_larger = (target_volume > source_volume) | (
        (target_volume == source_volume) & (col("target_district") < col("district"))
    )
    candidate = struct(
        (col("weight") - source_volume * (target_volume / total_weight)).alias("gain"),
        col("target_district").alias("host"),
        is_larger.alias("is_larger"),
    )
    proposed_merges = materialize(
        with_endpoint_labels(edges, assignments, "district")
        .filter(col("source_district") != col("target_district"))
        .groupBy("source_district", "target_district")
        .agg(F.sum("weight").alias("weight"))
        .join(_district_volumes(assignments, "source"), "source_district")
        .join(_district_volumes(assignments, "target"), "target_district")
        .withColumnRenamed("source_district", "district")
        .groupBy("district")
        .agg(F.max(candidate).alias("best"))
        .filter((col("best.gain") > 0) & col("best.is_larger"))
        .select("district", "best.host")
    )
    accepted_merges = proposed_merges.join(
        proposed_merges.select(col("district").alias("host")), "host", "left_anti"
    )
    return assignments.join(accepted_merges, "district", "left").select(
        "node", "degree", coalesce("host", "district").alias("district")
    )


def _move_nodes(
    edges: DataFrame, assignments: DataFrame, total_weight: int, seed: int
) -> DataFrame:
    """Move each node in a hash-based sample to its highest-gain neighbouring district."""
    is_own_district = col("target_district") == col("district")
    volume_without_node = col("target_volume") - when(
        is_own_district, col("degree")
    ).otherwise(0)
    gain = col("weight") - col("degree") * (volume_without_node / total_weight)
    is_sampled = pmod(xxhash64(lit(seed), "source"), lit(100)) < NODE_MOVE_PERCENT
    target_districts = assignments.selectExpr(
        "node AS target", "district AS target_district"
    )
    best_moves = (
        edges.filter(is_sampled & (col("source") != col("target")))
        .join(target_districts, "target")
        .groupBy(col("source").alias("node"), "target_district")
        .agg(F.sum("weight").alias("weight"))
        .join(assignments, "node")
        .join(_district_volumes(assignments, "target"), "target_district")
        .groupBy("node")
        .agg(F.max(struct(gain, is_own_district, "target_district")).alias("best"))
    )
    return assignments.join(best_moves, "node", "left").select(
        "node", "degree", coalesce("best.target_district", "district").alias("district")
    )


def _with_internal_weights(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each edge with its source ``district`` and its intra-district weight, ``inside``."""
    is_internal = col("source_district") == col("target_district")
    return with_endpoint_labels(edges, assignments, "district").select(
        col("source").alias("node"),
        col("source_district").alias("district"),
        "weight",
        when(is_internal, col("weight")).otherwise(0).alias("inside"),
    )


def _to_exact_numeric(value: Column) -> Column:
    """Cast a trip count to decimal so that products neither overflow nor lose precision."""
    return value.cast("decimal(18)")


def _scaled_modularity(
    edges: DataFrame, assignments: DataFrame, total_weight: int
) -> int:
    """Return modularity multiplied by ``total_weight`` squared, which is an exact integer."""
    internal_weight = _to_exact_numeric(F.sum("inside"))
    volume = _to_exact_numeric(F.sum("weight"))
    term = internal_weight * _to_exact_numeric(lit(total_weight)) - volume * volume
    district_terms = (
        _with_internal_weights(edges, assignments)
        .groupBy("district")
        .agg(term.alias("term"))
    )
    return int(district_terms.agg(F.sum("term")).collect()[0][0])


def _find_improving_moves(
    edges: DataFrame, assignments: DataFrame, total_weight: int
) -> DataFrame:
    """Return every individual move that increases modularity, with its exact ``gain``.

    Each row moves a ``node`` from ``district`` to ``host``, or to a new singleton district if
    ``host`` is null. A null ``node`` means that the whole district merges into ``host``.
    """

    def scaled_gain(
        weight: Column, source_volume: Column, target_volume: Column
    ) -> Column:
        return _to_exact_numeric(weight) * _to_exact_numeric(
            lit(total_weight)
        ) - _to_exact_numeric(source_volume) * _to_exact_numeric(target_volume)

    weight = col("weight")
    degree = col("degree")
    target_district = col("target_district")
    node_district_weights = materialize(
        with_endpoint_labels(
            edges.filter(col("source") != col("target")), assignments, "district"
        )
        .groupBy(col("source").alias("node"), "source_district", "target_district")
        .agg(F.sum(weight).alias("weight"))
    )
    is_own_district = col("source_district") == target_district
    removal_cost = scaled_gain(
        coalesce(weight, lit(0)), degree, col("source_volume") - degree
    )
    nodes = (
        assignments.withColumnRenamed("district", "source_district")
        .join(_district_volumes(assignments, "source"), "source_district")
        .join(
            node_district_weights.filter(is_own_district).select("node", weight),
            "node",
            "left",
        )
        .select("node", "source_district", degree, removal_cost.alias("at_home"))
    )
    external_weights = node_district_weights.filter(~is_own_district).join(
        _district_volumes(assignments, "target"), "target_district"
    )
    moves = external_weights.join(nodes.drop("source_district"), "node").withColumn(
        "gain", scaled_gain(weight, degree, col("target_volume")) - col("at_home")
    )
    merges = (
        external_weights.groupBy("source_district", target_district, "target_volume")
        .agg(F.sum(weight).alias("weight"))
        .join(_district_volumes(assignments, "source"), "source_district")
        .withColumn(
            "gain", scaled_gain(weight, col("source_volume"), col("target_volume"))
        )
    )
    return (
        moves.unionByName(merges, allowMissingColumns=True)
        .unionByName(
            nodes.withColumn("gain", -col("at_home")), allowMissingColumns=True
        )
        .filter(col("gain") > 0)
        .select(
            "gain",
            col("source_district").alias("district"),
            target_district.alias("host"),
            "node",
        )
    )


def _apply_independent_moves(moves: DataFrame, assignments: DataFrame) -> DataFrame:
    """Apply each move that is the best for every district it affects, so gains are additive."""
    move = struct(*moves.columns).alias("change")
    affected_districts = array_compact(array("change.district", "change.host"))
    selected_moves = (
        moves.select(move)
        .withColumn("touched", explode(affected_districts))
        .groupBy("touched")
        .agg(F.max("change").alias("change"))
        .groupBy("change")
        .count()
        .filter(col("count") == size(affected_districts))
        .select(
            "change.district", "change.host", col("change.node").alias("mover"), "count"
        )
    )
    should_move = isnotnull("count") & (isnull("mover") | (col("mover") == col("node")))
    group_key = struct(
        coalesce(when(should_move, col("host")), "district").alias("district"),
        (should_move & isnull("host")).alias("is_alone"),
    )
    reassigned = materialize(
        assignments.join(selected_moves, "district", "left").select(
            "node", "degree", group_key.alias("group")
        )
    )
    district_labels = reassigned.groupBy("group").agg(F.min("node").alias("district"))
    return reassigned.join(district_labels, "group").drop("group")


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign a ``district`` to each ``node``, given weighted edges listed in both directions.

    Each node starts in its own district. As in the Louvain method, district merges and node moves
    alternate while modularity increases. Here each step updates districts or nodes in parallel,
    so the updates can cancel out. Once that stops improving modularity, only moves that share no
    district are applied, which guarantees a gain. The algorithm terminates when no node move or
    pairwise district merge increases modularity.
    """
    assignments = materialize(
        edges.groupBy(col("source").alias("node"))
        .agg(F.sum("weight").alias("degree"))
        .withColumn("district", col("node"))
    )
    total_weight = assignments.agg(sum_or_zero("degree")).collect()[0][0]
    if total_weight == 0:
        return assignments
    best_modularity = _scaled_modularity(edges, assignments, total_weight)
    for iteration in count():
        merged = materialize(_merge_districts(edges, assignments, total_weight))
        candidate = materialize(_move_nodes(edges, merged, total_weight, iteration))
        if (
            modularity := _scaled_modularity(edges, candidate, total_weight)
        ) <= best_modularity:
            break
        assignments = candidate
        best_modularity = modularity
    while not (
        moves := materialize(_find_improving_moves(edges, assignments, total_weight))
    ).isEmpty():
        assignments = materialize(_apply_independent_moves(moves, assignments))
    return assignments


def detect_station_communities(trips: DataFrame) -> DataFrame:
    """Assign each station to a district, identified by the district's smallest station id.

    ``station_inside_share`` and ``district_inside_share`` are the fractions of the station's and
    the district's trip endpoints that belong to intra-district trips. A station that is only ever
    paired with null ids forms a singleton district with null shares.
    """
    edges = build_trip_edges(trips)
    symmetric_edges = symmetrize_edges(edges.dropna())
    node_weights = (
        _with_internal_weights(symmetric_edges, detect_communities(symmetric_edges))
        .groupBy("node", "district")
        .agg(F.sum("weight").alias("weight"), F.sum("inside").alias("inside"))
    )
    stations = materialize(
        get_distinct_nodes(edges)
        .join(node_weights, "node", "left")
        .withColumn("district", coalesce("district", "node"))
    )
    districts = stations.groupBy("district").agg(
        F.min("node").alias("district_id"),
        F.count("*").alias("district_size"),
        (F.sum("inside") / F.sum("weight")).alias("district_inside_share"),
    )
    return (
        Lookup(materialize(districts), ["district"])
        .join(stations, "inner")
        .select(
            col("node").alias("station_id"),
            "district_id",
            "district_size",
            (col("inside") / col("weight")).alias("station_inside_share"),
            "district_inside_share",
        )
    )


def run_station_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the stations into service districts with mostly internal trips."""
    return detect_station_communities(read_admitted_trips(spark, source_dir))

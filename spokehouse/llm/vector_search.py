"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned by id into trees of bounded size, so duplicate vectors cause no skew.
Each tree is stored as one row per page. Queries are hash-partitioned into blocks. Every block
searches every tree, and the per-tree top-k results are merged. No vectors are collected to the
driver.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from spokehouse.llm.metric_tree import (
    LEAF_ENTRIES,
    TreeNode,
    BestFirstSearch,
    build_tree,
)
from spokehouse.sources.scratch import materialize

# Target upper limit on the total number of vector components per tree and per query block.
TREE_COMPONENTS = 2_000_000
BLOCK_COMPONENTS = 1_000_000
_QUERY_BATCH_SIZE = 1024
_MAX_TASKS = 200_000

_PAGE_SCHEMA = (
    "tree int, page int, is_leaf boolean, refs array<long>, points array<double>,"
    " radii array<double>, parent_distances array<double>"
)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and only finite components."""
    values = col(vector_column).cast("array<double>")
    all_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.filter(col(id_column).isNotNull() & all_finite).select(
        col(id_column).cast("long").alias("id"), values.alias("vector")
    )


def _parts(vectors: DataFrame, max_components: int) -> tuple[int, int]:
    """Return the vector count and the number of partitions needed at ``max_components`` each."""
    num_rows, dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return num_rows, max(-(-num_rows * ((dim or 0) + 1) // max_components), 1)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _to_matrix(vectors: pa.ChunkedArray, dim: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``dim``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), dim or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]


def build_forest(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tree_components: int = TREE_COMPONENTS,
    leaf_entries: int = LEAF_ENTRIES,
) -> DataFrame:
    """Index all vectors. The result has one row per page and can be saved as Parquet.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Rows with
    duplicate ids are indexed separately.
    """

    def build_pages(group: pa.Table) -> pa.Table:
        pages = build_tree(
            group["id"].to_numpy(), _to_matrix(group["vector"]), leaf_entries
        )
        columns = {
            "tree": pa.repeat(group["tree"][0], len(pages)),
            "page": np.arange(len(pages), dtype=np.int32),
            "is_leaf": [page.is_leaf for page in pages],
        }
        for name in TreeNode._fields[1:]:
            columns[name] = pa.array([getattr(page, name).ravel() for page in pages])
        return pa.table(columns)

    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    num_rows, num_trees = _parts(valid_vectors, tree_components)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_trees = max(num_trees, min(parallelism, num_rows // (4 * leaf_entries)))
    by_tree = (
        valid_vectors.withColumn("tree", _hash_partition_id(num_trees))
        .repartition(num_trees, "tree")
        .groupBy("tree")
    )
    return materialize(by_tree.applyInArrow(build_pages, _PAGE_SCHEMA))


def _read_pages(table: pa.Table) -> list[TreeNode]:
    table = table.sort_by("page")
    pages = []
    for is_leaf, *list_fields in zip(*(table[name] for name in TreeNode._fields)):
        refs, points, radii, parent_distances = (
            field.values.to_numpy() for field in list_fields
        )
        pages.append(
            TreeNode(
                is_leaf.as_py(),
                refs,
                points.reshape(len(refs), -1),
                radii,
                parent_distances,
            )
        )
    return pages


def _search_tree(
    tree: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not tree.num_rows or not block.num_rows:
        return schema.empty_table()
    pages = _read_pages(tree)
    ids = block["id"].to_numpy()
    queries = _to_matrix(block["vector"], pages[0].points.shape[1] - 1)
    results = []
    for start in range(0, len(ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        search = BestFirstSearch(
            pages, ids[batch] if skip_own_id else None, queries[batch], k
        )
        query, rank = np.nonzero(np.isfinite(search.scores))
        columns = [
            ids[batch][query],
            search.ids[query, rank],
            search.scores[query, rank],
        ]
        results.append(pa.record_batch(columns, schema=schema))
    return pa.Table.from_batches(results)


def top_k(
    forest: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns fewer
    rows. ``skip_own_id`` excludes vectors with the same id as the query. Invalid queries (see
    :func:`build_forest`) return no rows. Queries are deduplicated by id, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded. Scores of integer-valued
    vectors are exact below 2**53.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
    _, num_blocks = _parts(valid_queries, block_components)
    num_trees = (forest.agg(F.max("tree")).first()[0] or 0) + 1

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def group_by_tree_and_block(df: DataFrame) -> GroupedData:
        # Each group is small but compute-heavy, so partitions must not be coalesced by data size.
        num_partitions = min(num_trees * num_blocks, _MAX_TASKS)
        return df.repartition(num_partitions, "tree", "block").groupBy("tree", "block")

    deduped_queries = valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))
    replicated_queries = deduped_queries.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("tree", explode_range(num_trees))
    candidates = (
        group_by_tree_and_block(forest.withColumn("block", explode_range(num_blocks)))
        .cogroup(group_by_tree_and_block(replicated_queries))
        .applyInArrow(
            lambda tree, block: _search_tree(tree, block, k, skip_own_id),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)

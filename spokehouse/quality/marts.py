"""Row-level comparison of two stored mart builds, ignoring load timestamps."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_union,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    raise_error,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from spokehouse.functions.aggregates import sum_or_zero
from spokehouse.functions.numbers import is_finite
from spokehouse.operators.frames import union_all
from spokehouse.plans.build import build_star, resolve_source_locations
from spokehouse.plans.lineage import MART_MODELS, SOURCES
from spokehouse.plans.star import NEXT_RUN_TIME, with_delta_locations
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.warehouse import Warehouse

# Floating-point sums vary by about this much depending on summation order.
RELATIVE_TOLERANCE = 1e-9
# A day has at most four rows per weather key, one per condition.
_MAX_ROWS_TO_MATCH = 16


def _fingerprint(columns: list[str]) -> list[Column]:
    """Return a 128-bit row hash, which avoids shuffling a fact table's wide keys."""
    hash_inputs = [part for name in columns for part in (isnull(name), col(name))]
    return [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]


def _is_close(old: Column, new: Column) -> Column:
    scale = greatest(F.abs(old), F.abs(new))
    within_tolerance = is_finite(scale) & (
        F.abs(old - new) <= RELATIVE_TOLERANCE * scale
    )
    return old.eqNullSafe(new) | within_tolerance.eqNullSafe(True)


def _max_matching_size(
    old_rows: Column, new_rows: Column, measure_cols: list[str]
) -> Column:
    """Return the maximum number of one-to-one matches within tolerance between two small row arrays.

    Approximate equality is not transitive, so this is a bipartite matching. By König's theorem its
    size is the minimum, over all subsets of old rows, of the number of excluded old rows plus the
    number of new rows that match a row in the subset.
    """

    def find_neighbors(old_row: Column) -> Column:
        def index_if_close(new_row: Column, index: Column) -> Column:
            return when(
                reduce(and_, (_is_close(old_row[m], new_row[m]) for m in measure_cols)),
                index,
            )

        return array_compact(transform(new_rows, index_if_close))

    def make_subset(excluded_count: Column, neighbors: Column) -> Column:
        return struct(excluded_count.alias("left_out"), neighbors.alias("reached"))

    def expand_subsets(acc: Column, neighbors: Column) -> Column:
        return concat(
            transform(acc, lambda s: make_subset(s.left_out + 1, s.reached)),
            transform(
                acc,
                lambda s: make_subset(s.left_out, array_union(s.reached, neighbors)),
            ),
        )

    initial_subsets = array(make_subset(lit(0), array())).cast(
        "array<struct<left_out:int,reached:array<int>>>"
    )
    subsets = aggregate(
        transform(old_rows, find_neighbors), initial_subsets, expand_subsets
    )
    matching_size = array_min(
        transform(subsets, lambda s: s.left_out + size(s.reached))
    )
    row_limit_error = raise_error(
        lit("a day of the daily fact has more rows than a build gives")
    )
    return when(size(old_rows) <= _MAX_ROWS_TO_MATCH, matching_size).otherwise(
        row_limit_error
    )


def diff_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count ``rows_old``, ``rows_new``, ``removed`` and ``added``, per ``trip_date`` if present.

    Rows match if all columns except load timestamps are equal; averages and totals only need to be
    within tolerance. As many rows as possible are matched one to one, and duplicates are counted.
    """
    compared_cols = [name for name in old_df.columns if "load_ts" not in name]
    measure_cols = [
        name for name in compared_cols if name.startswith(("avg_", "total_"))
    ]
    exact_cols = [name for name in compared_cols if name not in measure_cols]
    date_cols = [name for name in compared_cols if name == "trip_date"]
    combined_df = old_df.withColumn("is_old", lit(True)).unionByName(
        new_df.withColumn("is_old", lit(False))
    )

    side_filters = col("is_old"), ~col("is_old")
    old_count, new_count = map(count_if, side_filters)
    matched_count = least(old_count, new_count)
    if measure_cols:
        measure_arrays = (
            collect_list(when(side, struct(*measure_cols))) for side in side_filters
        )
        matched_count = _max_matching_size(*measure_arrays, measure_cols)
    group_counts_df = combined_df.groupBy(*date_cols, *_fingerprint(exact_cols)).agg(
        old_count.alias("rows_old"),
        new_count.alias("rows_new"),
        matched_count.alias("paired"),
    )
    counts = {
        "rows_old": col("rows_old"),
        "rows_new": col("rows_new"),
        "removed": col("rows_old") - col("paired"),
        "added": col("rows_new") - col("paired"),
    }
    totals_df = group_counts_df.groupBy(*date_cols).agg(
        *(sum_or_zero(n).alias(name) for name, n in counts.items())
    )
    return totals_df.select(
        *(date_cols or [lit(None).cast("date").alias("trip_date")]), *counts
    )


def diff_marts(old_mart: Warehouse, new_mart: Warehouse) -> DataFrame:
    """Run :func:`diff_tables` on each ``model`` of two stored marts without modifying either."""

    def diff_model(name: str) -> DataFrame:
        counts_df = diff_tables(
            old_mart.table(name).read(), new_mart.table(name).read()
        )
        return counts_df.select(lit(name).alias("model"), "*")

    return union_all(map(diff_model, MART_MODELS))


def run_mart_diff(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    old_target: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
    first_run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Report which dimensions and fact dates differ between an old mart and a new one.

    If the old target is empty, it is first built from the sources. If the new target is empty, it
    is built from the sources plus their next deliveries.
    """
    old_mart = Warehouse(spark, old_target)
    new_mart = Warehouse(spark, target)
    locations = resolve_source_locations(source_dir)
    if not old_mart.table_names():
        build_star(old_mart, locations, first_run_time)
    if not new_mart.table_names():
        build_star(
            new_mart, with_delta_locations(locations, source_dir, [*SOURCES]), run_time
        )
    return diff_marts(old_mart, new_mart)

"""Running totals and lag over groups that are too large for one task.

A standard window sorts a whole group in one task. These operators split each group into ordered
slices, such as days, process the slices in parallel, and exchange only one or two rows per slice
across the group. ``slice_by`` lists the leading sort columns: rows are ordered by ``slice_by``
and then ``order_by``, all ascending with nulls last.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lag,
    lead,
    lit,
    struct,
    when,
)

from spokehouse.sources.scratch import materialize


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in columns]


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, str],
    *,
    group_by: Sequence[str],
    slice_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each ``name: column`` in ``totals``.

    The summed columns must not contain nulls.
    """
    df = materialize(df)
    slice_key = [*group_by, *slice_by]

    preceding_slices_window = (
        Window.partitionBy(*group_by)
        .orderBy(*_ascending(slice_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        df.groupBy(*slice_key)
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .select(
            *(col(name).alias(f"_of_{name}") for name in slice_key),
            *(
                F.sum(name).over(preceding_slices_window).alias(f"_carried_{name}")
                for name in totals
            ),
        )
        .dropna(subset=[f"_carried_{name}" for name in totals])
    )

    slice_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*_ascending(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(column).over(slice_window) + coalesce(f"_carried_{name}", lit(0))
        for name, column in totals.items()
    }
    join_conditions = [col(name).eqNullSafe(col(f"_of_{name}")) for name in slice_key]
    return (
        df.join(slice_offsets, join_conditions, "left")
        .withColumns(running_totals)
        .drop(*slice_offsets.columns)
    )


def with_previous_row(
    df: DataFrame,
    columns: Sequence[str],
    *,
    group_by: Sequence[str],
    slice_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns``; null for a group's first row.

    The sort key must be unique within each group.
    """
    values = struct(*columns)
    slice_window = Window.partitionBy(*group_by, *slice_by).orderBy(
        *_ascending(order_by)
    )
    lagged_df = df.withColumn("previous", lag(values).over(slice_window)).withColumn(
        "_is_inner",
        col("previous").isNotNull() & lead(lit(1)).over(slice_window).isNotNull(),
    )
    # The first and last rows of a group's slices share one window partition, so each first row
    # follows the last row of the previous slice. Interior rows stay partitioned by slice.
    boundary_window = Window.partitionBy(
        *group_by, when(col("_is_inner"), struct(*slice_by))
    ).orderBy(*_ascending([*slice_by, *order_by]))
    return lagged_df.withColumn(
        "previous", coalesce("previous", lag(values).over(boundary_window))
    ).drop("_is_inner")

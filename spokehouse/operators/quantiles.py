"""Exact quantiles computed from a histogram.

Spark's ``percentile`` buffers all values of a group in a single task's memory. Here rows are first
counted per group and value, which allows map-side aggregation and distributes a skewed group
across its values. The per-group sort then handles only one row per distinct value. For durations
in whole seconds, that cardinality levels off as the number of trips grows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, ceil, col, floor, when


def with_positions(
    histogram: DataFrame, group_by: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the cumulative and total counts required by :func:`quantile` and :func:`lower_median`.

    ``weight_col`` holds the frequency of ``value_col`` within its group. Nulls are not counted.
    """
    non_null_count = F.sum(when(col(value_col).isNotNull(), col(weight_col)))
    ordered_window = Window.partitionBy(*group_by).orderBy(asc_nulls_first(value_col))
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_value": col(value_col),
            "_values_so_far": non_null_count.over(cumulative_window),
            "_values": non_null_count.over(full_window),
        }
    )


def _value_at(position: Column, over: WindowSpec | None = None) -> Column:
    """Return the value at a zero-based position in the group's sorted values."""
    value = F.min(when(col("_values_so_far") > position, col("_value")))
    return value if over is None else value.over(over)


def quantile(fraction: float, over: WindowSpec | None = None) -> Column:
    """Return the linearly interpolated quantile, as an aggregate or over the window ``over``."""
    position = fraction * (col("_values") - 1)
    lower = _value_at(floor(position), over).cast("double")
    upper = _value_at(ceil(position), over).cast("double")
    upper_weight = F.max(position - floor(position))
    return lower + (upper - lower) * (
        upper_weight if over is None else upper_weight.over(over)
    )


def discrete_quantile(fraction: float) -> Column:
    """Aggregate to the smallest value whose cumulative distribution is at least ``fraction``."""
    return _value_at(ceil(fraction * col("_values")) - 1)


def lower_median() -> Column:
    """Aggregate to the median, taking the lower of the two middle values for an even count."""
    return _value_at(floor((col("_values") - 1) / 2))

"""Aggregate expressions that are independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide, when


def latest_value(value_col: str, order_col: str) -> Column:
    """Return the maximum non-null ``value_col`` among the rows with the maximum ``order_col``.

    Unlike ``max_by``, this breaks ties deterministically. It never falls back to older rows for
    a null value, and ignores rows with a null ``order_col``.
    """
    candidate = struct(col(order_col).alias("at"), col(value_col).alias("value"))
    return F.max(when(col(order_col).isNotNull(), candidate))["value"]


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def partial_mean(measure: str) -> list[Column]:
    """Return a measure's sum and count as partial aggregates for :func:`merged_mean`."""
    return [
        F.sum(measure).alias(f"{measure}_sum"),
        count(measure).alias(f"{measure}_count"),
    ]


def merged_mean(measure: str) -> Column:
    """Compute a measure's mean from the partial aggregates produced by :func:`partial_mean`."""
    return try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))

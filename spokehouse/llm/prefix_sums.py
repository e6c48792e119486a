"""Distributed prefix sums in hash order, for groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, shiftright

from spokehouse import settings
from spokehouse.operators.lookup import Lookup
from spokehouse.operators.ordered import with_running_totals
from spokehouse.sources.scratch import materialize

# Ranges are hash-partitioned across tasks, so each task needs many to balance the load.
_RANGES_PER_TASK = 64


class HashOrderedPrefixSum:
    """Computes prefix sums of ``weight`` per ``group``, ordered by the 64-bit hash ``key``.

    Hashes are uniformly distributed, so equal-width ranges have similar row counts and no sampling
    is needed. Each group gets ranges in proportion to its row count. Ranges are sorted in parallel
    and their totals are accumulated in blocks, so even the totals never end up in a single task.

    ``df`` only needs those three columns. It is scanned several times, so materialize it first.
    """

    def __init__(self, df: DataFrame):
        num_ranges = _RANGES_PER_TASK * settings.get_shuffle_partitions(df.sparkSession)
        rows_per_range = max(df.count() / num_ranges, 1)
        range_counts = df.groupBy("group").agg(
            ceil(count("*") / rows_per_range).alias("ranges")
        )
        self._shares = Lookup(materialize(range_counts), ["group"], match_nulls=True)

        totals = (
            self._with_range(df)
            .groupBy("group", "range")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("block", floor(col("range") / math.isqrt(num_ranges)))
        )
        running_totals = with_running_totals(
            totals,
            {"so_far": "weight"},
            group_by=["group"],
            slice_by=["block"],
            order_by=["range"],
        )
        range_offsets = materialize(
            running_totals.selectExpr("group", "range", "so_far - weight AS carried")
        )
        self._carried = Lookup(range_offsets, ["group", "range"], match_nulls=True)

    def with_offsets(self, df: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
        """Add an ``offset`` column with the total weight of the preceding rows in the group.

        ``df`` must contain the same rows passed to the constructor and may have extra columns.
        ``ties`` lists the tiebreaker columns for rows with the same key.
        """
        range_window = Window.partitionBy("group", "range").orderBy("key", *ties)
        running_total = F.sum("weight").over(
            range_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        offset = (col("carried") + running_total - col("weight")).alias("offset")
        return self._carried.join(self._with_range(df), "inner").select(
            *df.columns, offset
        )

    def _with_range(self, df: DataFrame) -> DataFrame:
        normalized_key = (shiftright("key", 32) + 2**31) / 2**32
        joined_df = self._shares.join(df, "inner")
        return joined_df.withColumn("range", floor(normalized_key * col("ranges")))

"""Corpus sharding that minimizes the size of the largest shard.

Groups that must stay together are sorted by hash, and each shard is a contiguous hash range. A
binary search finds the smallest capacity at which greedy packing fits into the available shards.
Boundaries are then spaced as evenly as the groups and that capacity allow, because greedy packing
alone would leave the last shards small, or empty if one group is very large.

There are too many groups to collect, so the search runs on a histogram of the hashes. It assumes
that a bucket (cell) with multiple groups can be split anywhere, which gives a lower bound. Spark
then refines only the buckets near the shard boundaries and the search repeats. Once every boundary
falls between buckets, the lower bound is feasible and therefore optimal. Each pass reads only
hashes and sizes, and the number of buckets it adds depends only on the number of shards.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    count,
    floor,
    from_json,
    get,
    greatest,
    lit,
    try_element_at,
    when,
    xxhash64,
)

from spokehouse.llm.columns import pack_rows, unpack_rows
from spokehouse.llm.prefix_sums import HashOrderedPrefixSum
from spokehouse.sources.scratch import materialize

# Each pass adds about BUCKETS_PER_PASS buckets to the histogram, or a small multiple of
# BUCKETS_PER_CUT per shard boundary, whichever is larger.
BUCKETS_PER_PASS = 8192
BUCKETS_PER_CUT = 64


class HashBucket(NamedTuple):
    """Histogram bucket for the groups with hashes from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    size: int
    rows: int

    @property
    def is_one_group(self) -> bool:
        """Whether the bucket holds a single group and so cannot be split."""
        return self.first == self.last


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal, sent as one JSON string rather than element by element."""
    return from_json(lit(str(list(values))), "array<long>")


def _bisect_right(bounds: Sequence[int], value: Column) -> Column:
    """Count the sorted ``bounds`` that are at most ``value``, using binary search."""
    if not bounds:
        return lit(0)
    bounds_array = _array_literal(bounds)
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(idx: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds_array, idx + step) <= value, idx + step
        ).otherwise(idx)

    return aggregate(steps, lit(0), advance)


def _split(
    sizes: DataFrame, cells: Sequence[HashBucket], parts: int
) -> list[HashBucket]:
    """Split each sorted bucket about ``parts`` ways, or by group if it has <= ``parts`` rows."""
    widths = (
        (bucket.last - bucket.first) // parts if bucket.rows > parts else 0
        for bucket in cells
    )
    shifts = [width.bit_length() for width in widths]
    group_hash = col("unit")
    bucket_idx = _bisect_right([bucket.first for bucket in cells], group_hash) - 1
    upper_bounds = _array_literal([bucket.last for bucket in cells])
    shift = get(_array_literal(shifts), "cell").cast("int")
    refined_df = (
        sizes.withColumn("cell", bucket_idx)
        .filter(group_hash <= get(upper_bounds, "cell"))
        .groupBy("cell", call_function("shiftright", group_hash, shift))
        .agg(
            F.min(group_hash).alias("first"),
            F.max(group_hash).alias("last"),
            F.sum("size").alias("size"),
            count("*").alias("rows"),
        )
    )
    return [
        HashBucket(*row) for row in refined_df.select(*HashBucket._fields).collect()
    ]


class _Histogram:
    """Cumulative histogram of bucket sizes. A shard may end anywhere except inside a group."""

    def __init__(self, cells: list[HashBucket]):
        self.cells = cells
        self.bounds = [0, *accumulate(bucket.size for bucket in cells)]
        self.total = self.bounds[-1]

    def cell_at(self, offset: int) -> int:
        """Return the index of the bucket containing ``offset``."""
        return bisect_right(self.bounds, offset) - 1

    def coarse_around(self, bucket_idx: int, max_rows: int) -> Iterator[HashBucket]:
        """Yield the multi-group buckets within ``max_rows`` rows of bucket ``bucket_idx``.

        Moving a shard boundary to the edge of a group shifts all later boundaries. Splitting the
        neighbouring buckets as well avoids an extra pass for each shift.
        """
        for indices in range(bucket_idx, len(self.cells)), range(bucket_idx, -1, -1):
            rows_seen = 0
            for bucket in (self.cells[idx] for idx in indices):
                if not bucket.is_one_group:
                    yield bucket
                if (rows_seen := rows_seen + bucket.rows) >= max_rows:
                    break

    def ends_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest valid shard boundaries at or before, and at or after, ``offset``."""
        offset = min(max(offset, 0), self.total)
        idx = self.cell_at(offset)
        if offset > self.bounds[idx] and self.cells[idx].is_one_group:
            return self.bounds[idx], self.bounds[idx + 1]
        return offset, offset

    def fits(self, capacity: int, num_shards: int) -> bool:
        """Return whether greedy packing fits all data in ``num_shards`` shards of ``capacity``."""
        end = 0
        for _ in range(num_shards):
            end = self.ends_around(end + capacity)[0]
        return end == self.total

    def even_ends(self, capacity: int, num_shards: int) -> list[int]:
        """Return balanced end offsets for all but the last shard, given a feasible ``capacity``."""
        min_ends = [self.total]
        for _ in range(num_shards - 1):
            min_ends.append(self.ends_around(min_ends[-1] - capacity)[1])
        ends = [0]
        for target, min_end in zip(self._even_offsets(num_shards), reversed(min_ends)):
            nearest = min(self.ends_around(target), key=lambda end: abs(end - target))
            max_end = self.ends_around(ends[-1] + capacity)[0]
            ends.append(
                min(max(nearest, min_end, self.ends_around(ends[-1] + 1)[1]), max_end)
            )
        return ends[1:]

    def _even_offsets(self, num_shards: int) -> Iterator[int]:
        """Yield offsets for equal-sized shards, giving each oversized group its own shard."""
        size_left = self.total
        shards_left = num_shards
        oversized = []
        single_group_indices = [
            idx for idx, bucket in enumerate(self.cells) if bucket.is_one_group
        ]
        for idx in sorted(single_group_indices, key=lambda idx: -self.cells[idx].size):
            if self.cells[idx].size * shards_left > size_left:
                size_left = size_left - self.cells[idx].size
                shards_left = shards_left - 1
                oversized = [*oversized, idx]

        # Each anchor is a shard count and the offset at which that many shards should end.
        anchors, skipped_size = [(0, 0)], 0
        for num_skipped, idx in enumerate(sorted(oversized)):
            shard = num_skipped + round(
                (self.bounds[idx] - skipped_size) * shards_left / max(size_left, 1)
            )
            anchors += [(shard, self.bounds[idx]), (shard + 1, self.bounds[idx + 1])]
            skipped_size += self.cells[idx].size
        for (first, start), (last, end) in pairwise(
            [*anchors, (num_shards, self.total)]
        ):
            for shard in range(first + 1, min(last + 1, num_shards)):
                yield start + (end - start) * (shard - first) // (last - first)


def minimax_cuts(
    sizes: DataFrame,
    num_shards: int,
    buckets_per_pass: int = BUCKETS_PER_PASS,
    buckets_per_cut: int = BUCKETS_PER_CUT,
) -> list[int]:
    """Return the first ``unit`` of each shard after shard 0.

    ``sizes`` must have ``unit`` (long) and ``size`` columns.
    """
    buckets = _split(
        sizes, [HashBucket(-(2**63), 2**63 - 1, 0, 2**63)], buckets_per_pass
    )
    while True:
        histogram = _Histogram(buckets)
        capacity = bisect_left(
            range(histogram.total),
            True,
            key=lambda size: histogram.fits(size, num_shards),
        )
        ends = [
            end
            for end in histogram.even_ends(capacity, num_shards)
            if end < histogram.total
        ]
        cut_indices = [histogram.cell_at(end) for end in ends]
        unresolved = {
            idx for end, idx in zip(ends, cut_indices) if end > histogram.bounds[idx]
        }
        if not unresolved:
            return [buckets[idx].first for idx in cut_indices]
        to_split = {
            bucket
            for idx in unresolved
            for bucket in histogram.coarse_around(idx, buckets_per_cut)
        }
        parts = max(buckets_per_pass // len(to_split), buckets_per_cut, 4)
        unchanged = [bucket for bucket in buckets if bucket not in to_split]
        buckets = sorted(unchanged + _split(sizes, sorted(to_split), parts))


def assign_shards(
    df: DataFrame, num_shards: int, *, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, overwriting any existing columns with those names.

    Rows with the same ``group``, including null, go to the same shard. The largest total ``size``
    of any shard is minimized over all contiguous partitionings of the hash-ordered groups. Null and
    negative sizes are treated as 0.

    Slots are numbered consecutively from 0 and ordered by a hash of ``order``, which spreads a
    large group across its shard and across tasks. Rows that tie on ``order`` get consecutive slots.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    keyed_df = pack_rows(
        df,
        xxhash64(group).alias("unit"),
        greatest(size, lit(0)).cast("long").alias("size"),
        xxhash64(order).alias("key"),
    )
    sizes = materialize(keyed_df.drop("row"))
    shard = _bisect_right(minimax_cuts(sizes, num_shards), col("unit"))
    prefix_sum_cols = {"group": shard, "weight": lit(1)}
    prefix_sum = HashOrderedPrefixSum(sizes.withColumns(prefix_sum_cols))
    assigned_df = prefix_sum.with_offsets(
        keyed_df.withColumns(prefix_sum_cols), ties=["unit", "size"]
    )
    return unpack_rows(assigned_df, shard=col("group"), slot=col("offset"))


def write_shards(
    assigned_df: DataFrame, location: str, rows_per_file: int = 100_000
) -> None:
    """Write rows to a new Parquet directory partitioned by shard, with each file sorted by slot."""
    file_index = floor(col("slot") / rows_per_file)
    sorted_df = assigned_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(location)

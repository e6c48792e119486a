"""Tests for sharding: optimal boundaries, group co-location and contiguous slots."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, pmod, xxhash64

from spokehouse.llm import sharding
from spokehouse.llm.jobs import stored_size
from spokehouse.llm.sharding import assign_shards, minimax_cuts, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    generate_text,
)


def find_min_shard_capacity(sizes, num_shards):
    @cache
    def min_capacity(start, shards_left):
        if shards_left == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, shards_left - 1))
            for end in ends
        )

    return min_capacity(0, num_shards)


def assigned(documents_df, num_shards):
    return assign_shards(
        documents_df,
        num_shards,
        size=stored_size(),
        group=col("text"),
        order=col("doc_id"),
    )


@pytest.mark.parametrize("shards, heaviest", [(1, 9), (5, 9), (7, 900), (200, 9)])
def test_cuts_minimize_max_shard_size_with_coarse_histogram(spark, shards, heaviest):
    rng = random.Random(shards)
    units = sorted(
        {
            -(2**63),
            2**63 - 1,
            5,
            6,
            *(rng.randrange(-(2**63), 2**63) for _ in range(70)),
        }
    )
    sizes = [rng.randrange(30) for _ in units]
    sizes[20] = heaviest
    cuts = minimax_cuts(
        spark.createDataFrame(zip(units, sizes), "unit long, size long"), shards, 16, 4
    )
    shard_sizes = Counter()
    for unit, size in zip(units, sizes):
        shard_sizes[sum(cut <= unit for cut in cuts)] += size
    assert max(shard_sizes) < shards
    assert max(shard_sizes.values()) == find_min_shard_capacity(
        sizes, min(shards, len(sizes))
    )


@pytest.mark.parametrize("hot_at", [0, 100, 333, 700])
def test_skewed_group_is_isolated_and_other_shards_are_balanced(spark, hot_at):
    sizes = [5000 if unit == hot_at else 10 for unit in range(701)]
    cuts = minimax_cuts(
        spark.createDataFrame(enumerate(sizes), "unit long, size long"), 8, 16, 4
    )
    *others, largest = sorted(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, 701]))
    assert (
        largest == 5000 and len(others) == 7 and 600 <= others[0] and others[-1] <= 1400
    )


def test_large_shard_count_needs_few_passes_and_collects_few_groups(spark, monkeypatch):
    split_results = []
    original_split = sharding._split

    def split_spy(*args):
        split_results.append(original_split(*args))
        return split_results[-1]

    monkeypatch.setattr(sharding, "_split", split_spy)
    groups_df = spark.range(400_000).select(
        xxhash64("id").alias("unit"),
        floor(exp(pmod(F.hash("id"), 90) / 10)).alias("size"),
    )
    cuts = minimax_cuts(groups_df, 300)
    assert len(split_results) <= 8 and sum(map(len, split_results)) < 100_000

    sorted_groups = sorted(groups_df.collect())
    shard_sizes = Counter()
    for unit, size in sorted_groups:
        shard_sizes[bisect_right(cuts, unit)] += size
    capacity = max(shard_sizes.values()) - 1
    num_shards = 0
    free = 0
    for _, size in sorted_groups:
        num_shards, free = (
            (num_shards, free - size)
            if size <= free
            else (num_shards + 1, capacity - size)
        )
    assert len(shard_sizes) == 300 < num_shards


def test_duplicate_texts_share_a_shard_and_slots_are_contiguous(
    spark, as_if_large, tmp_path
):
    rng = random.Random(2)
    texts = (
        [generate_text(rng, rng.randrange(50)) for _ in range(200)]
        + ["hot"] * 100
        + EDGE_CASE_TEXTS * 2
    )
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "no id"),
        (999, generate_text(rng, 20_000)),
    ]
    write_shards(
        assigned(frame(spark, rows), 6), str(tmp_path / "shards"), rows_per_file=40
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()

    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert_extra_columns_preserved(written_rows)
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in written_rows:
        shards_by_text[row.text].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_text.values()) and set(
        slots_by_shard
    ) <= set(range(6))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assigned(frame(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        assigned(frame(spark, []), 0)

"""Test that the skew-resistant operators match the equivalent plain joins and window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lag,
    percentile,
    spark_partition_id,
    struct,
)

from spokehouse import settings
from spokehouse.operators.lookup import Lookup
from spokehouse.operators.merge import filter_new_rows, upsert
from spokehouse.operators.ordered import with_previous_row, with_running_totals
from spokehouse.operators.quantiles import lower_median, quantile, with_positions
from spokehouse.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.rows import create_df_from_columns

SLICE_OPTIONS = {"slice_by": ["slice"], "order_by": ["position"]}


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(1)
    return create_df_from_columns(
        spark,
        key=[rng.choice([1, None, rng.randrange(200)]) for _ in range(600)],
        slice=[rng.choice([None, *range(12)]) for _ in range(600)],
        position=rng.sample(range(600), 600),
        value=[rng.randrange(-5, 20) for _ in range(600)],
    ).repartition(8, "position")


def build_unsliced_window(*group_by):
    return Window.partitionBy(*group_by).orderBy(asc_nulls_last("slice"), "position")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how, match_nulls):
    lookup_df = create_df_from_columns(
        spark, id=[1, 1, None, 7, 999], name=["a", "b", "none", "c", "unused"]
    )
    lookup = Lookup(lookup_df, ["id"], match_nulls=match_nulls)
    join_condition = expr("key <=> id" if match_nulls else "key = id")
    assert not lookup.is_broadcast
    assert_same_rows(
        lookup.join(skewed, how, on=[col("key").cast("int")]),
        skewed.join(lookup_df, join_condition, how).drop("id"),
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    joined_df = Lookup(
        create_df_from_columns(spark, key=[1], name=["hub"]), ["key"]
    ).join(skewed, "inner")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 2 and max(partition_sizes) < 0.7 * sum(
        partition_sizes
    )


def test_lookup_broadcast_threshold_uses_bytes_not_row_count(spark, configure):
    configure({settings.BROADCAST_BYTES_KEY: 1000})
    assert Lookup(
        create_df_from_columns(spark, key=[1], name=["x"]), ["key"]
    ).is_broadcast
    assert not Lookup(
        create_df_from_columns(spark, key=[1], name=["x" * 1000]), ["key"]
    ).is_broadcast


@pytest.mark.parametrize("group_by", [["key"], []])
def test_sliced_running_total_matches_window_sum(skewed, group_by):
    assert_same_rows(
        with_running_totals(
            skewed, {"total": "value"}, group_by=group_by, **SLICE_OPTIONS
        ),
        skewed.withColumn(
            "total", F.sum("value").over(build_unsliced_window(*group_by))
        ),
    )


def test_sliced_previous_row_matches_lag(skewed):
    lag_col = lag(struct("position", "slice")).over(build_unsliced_window("key"))
    assert_same_rows(
        with_previous_row(
            skewed, ["position", "slice"], group_by=["key"], **SLICE_OPTIONS
        ),
        skewed.withColumn("previous", lag_col),
    )


def test_histogram_quantiles_match_exact_percentiles(skewed):
    histogram_df = with_positions(
        skewed.groupBy("key", "slice").count(), ["key"], "slice", "count"
    )
    probabilities = (0.0, 0.5, 0.9, 1.0)
    assert_same_rows(
        histogram_df.groupBy("key").agg(*map(quantile, probabilities), lower_median()),
        skewed.groupBy("key").agg(
            *(percentile("slice", probability) for probability in probabilities),
            expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY slice)").cast("long"),
        ),
    )


def test_upsert_and_filter_new_rows_match_null_keys(spark, target):
    table = Warehouse(spark, target).table("things", hashed_by="id")
    upsert(
        table,
        create_df_from_columns(spark, id=[1, 2, None], name=["a", "b", "c"]),
        ["id"],
    )
    updates_df = create_df_from_columns(spark, id=[2, None, 3], name=["B", "C", "D"])
    assert_same_rows(filter_new_rows(table, updates_df, ["id"]), [(3, "D")])
    upsert(table, updates_df, ["id"])
    assert_same_rows(table.read(), [(1, "a"), (2, "B"), (None, "C"), (3, "D")])

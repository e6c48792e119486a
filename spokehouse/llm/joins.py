"""A join helper that lets Spark split skewed partitions."""

from pyspark.sql import Column, DataFrame


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | Column, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per join key.

    By default Spark reuses the aggregation's partitioning, which prevents it from splitting skewed
    partitions. Rebalancing the small side gives the join its own exchanges, which Spark can split.
    """
    return df.join(aggregate_df.hint("rebalance"), on, how)

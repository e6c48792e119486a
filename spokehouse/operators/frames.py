"""Helpers for creating, combining, filtering and caching DataFrames."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame``, an empty scan needs no Python worker."""
    return spark.read.schema(schema).parquet()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def all_not_null(*columns: str) -> Column:
    """Build a filter for all columns being non-null. Unlike ``dropna``, it is pushed down."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def null_safe_equal(
    left_alias: str, right_alias: str, columns: Iterable[str]
) -> Column:
    """Build a null-safe equality condition on ``columns`` between two aliased DataFrames."""
    return reduce(
        and_,
        (
            col(f"{left_alias}.{c}").eqNullSafe(col(f"{right_alias}.{c}"))
            for c in columns
        ),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

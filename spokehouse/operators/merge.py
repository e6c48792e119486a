"""Key-based merge operations on stored tables. All key comparisons are null-safe."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from spokehouse.operators.frames import cached
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Marks, Table

_NUM_KEY_RANGES = 64


def build_range_filter(df: DataFrame, col_name: str) -> Column:
    """Build a filter that matches every value in a numeric column of ``df``, including null.

    The filter consists of a few literal ranges, so a Parquet scan skips row groups outside them.
    """
    column = col(col_name)
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    bucket_width = max(((max_value or 0) - (min_value or 0)) / _NUM_KEY_RANGES, 1)
    ranges = (
        df.groupBy(floor(column / bucket_width))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    predicates = (
        column.isNull() if low is None else column.between(low, high)
        for _, low, high in ranges
    )
    return reduce(or_, predicates, lit(False))


def _read_excluding_keys(
    table: Table, partitions: set[str], keys_df: DataFrame
) -> DataFrame:
    """Read the given partitions, excluding rows whose key is in ``keys_df``."""
    return Lookup(keys_df, keys_df.columns, match_nulls=True).join(
        table.read(partitions), "left_anti"
    )


def delete_and_insert(
    table: Table, deletes: DataFrame, inserts: DataFrame, key_cols: Sequence[str]
) -> None:
    """Delete the rows whose key is in ``deletes`` and add ``inserts`` in a single rewrite.

    ``deletes`` must contain the key columns and the table's partition column, and is scanned
    several times. Only the partitions it references are read and rewritten.
    """
    affected_partitions = table.partitions_of(deletes)
    retained_df = _read_excluding_keys(
        table, affected_partitions, deletes.select(*key_cols)
    )
    table.rewrite(
        affected_partitions, retained_df.unionByName(table.clustered(inserts))
    )


def upsert(
    table: Table,
    updates: DataFrame,
    key_cols: Sequence[str],
    marks: Marks | None = None,
) -> None:
    """Insert ``updates``, replacing existing rows with the same key.

    The key must determine the partition. Only the affected partitions are rewritten.
    """
    if not table.exists():
        table.append(table.clustered(updates), marks)
        return
    with cached(updates):
        affected_partitions = table.partitions_of(updates)
        retained_df = _read_excluding_keys(
            table, affected_partitions, updates.select(*key_cols)
        )
        table.rewrite(
            affected_partitions,
            table.clustered(retained_df.unionByName(updates)),
            marks,
        )


def filter_new_rows(table: Table, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not already in the table."""
    if not table.exists():
        return df
    existing_keys = materialize(table.read().select(*key_cols).distinct())
    return Lookup(existing_keys, key_cols, match_nulls=True).join(df, "left_anti")


def append_new_rows(table: Table, df: DataFrame, key_cols: Sequence[str]) -> None:
    """Idempotently append rows with new keys, clustered to limit the number of output files."""
    table.append(table.clustered(filter_new_rows(table, df, key_cols)))

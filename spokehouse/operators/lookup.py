"""Joins between a large, possibly skewed DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from spokehouse import settings

# A hot key must also account for more than 1 / MAX_SALTED_KEYS of all rows. This caps the number
# of hot keys, so their list is a few megabytes at most.
MAX_SALTED_KEYS = 100_000
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return base_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            base_bytes,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
        return coalesce(array_bytes, base_bytes)
    return base_bytes


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame as the build side of a hash join."""
    field_bytes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return df.agg(F.sum(sum(field_bytes, lit(_BYTES_PER_ROW)))).collect()[0][0] or 0


class Lookup:
    """A lookup table that uses a broadcast join if it is small enough, or a salted join otherwise.

    The table is scanned once to estimate its size and again by each join, so pass a stored, cached
    or materialized DataFrame. Set ``match_nulls`` to compare join keys with null-safe equality.
    """

    def __init__(
        self, table: DataFrame, key: Sequence[str], *, match_nulls: bool = False
    ):
        self._table = table
        self._key = list(key)
        self._match_nulls = match_nulls
        self.is_broadcast = estimate_table_bytes(table) <= settings.get_broadcast_bytes(
            table.sparkSession
        )

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        *,
        on: Sequence[Column] | None = None,
        where: Column | None = None,
        prefix: str = "",
        skew_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table: ``left``, ``inner``, ``left_semi`` or ``left_anti``.

        ``on`` gives the join keys of ``df`` and defaults to the lookup's key column names.
        ``where`` is an extra join condition. Non-key lookup columns are added with ``prefix``.
        ``skew_from`` is a DataFrame with the same join key values that is cheaper to scan than
        ``df``, used to detect hot keys for a salted join.
        """
        schema = self._table.schema
        key_exprs = on or [col(name) for name in self._key]
        left_keys = [
            expr.cast(schema[name].dataType) for expr, name in zip(key_exprs, self._key)
        ]
        key_aliases = {name: f"_key_{name}" for name in self._key}
        lookup_df = self._table.toDF(
            *(key_aliases.get(name, prefix + name) for name in schema.names)
        )
        right_keys = [col(alias) for alias in key_aliases.values()]
        join_conditions = [
            (
                left_key.eqNullSafe(right_key)
                if self._match_nulls
                else left_key == right_key
            )
            for left_key, right_key in zip(left_keys, right_keys, strict=True)
        ]
        if where is not None:
            join_conditions.append(where)
        if self.is_broadcast:
            return df.join(broadcast(lookup_df), join_conditions, how).drop(
                *key_aliases.values()
            )

        hot_keys = _find_hot_keys(df if skew_from is None else skew_from, left_keys)
        # Salting by input partition also spreads identical rows and is stable across task retries.
        salted_df = _with_salt_counts(df, left_keys, hot_keys).withColumn(
            "_salt", pmod(spark_partition_id(), col("_parts"))
        )
        replicated_lookup = _with_salt_counts(
            lookup_df, right_keys, hot_keys
        ).withColumn("_copy", explode(sequence(lit(0), col("_parts") - 1)))
        joined = salted_df.drop("_parts").join(
            replicated_lookup.drop("_parts").hint("merge"),
            [*join_conditions, col("_salt") == col("_copy")],
            how,
        )
        return joined.drop("_salt", "_copy", *key_aliases.values())


def _find_hot_keys(df: DataFrame, key: Sequence[Column]) -> DataFrame:
    """Return the hash and salt bucket count of each key with too many rows for one task."""
    rows_per_bucket = max(
        settings.get_rows_per_task(df.sparkSession), df.count() // MAX_SALTED_KEYS
    )
    return (
        df.groupBy(xxhash64(*key).alias("_fingerprint"))
        .agg(ceil(count("*") / rows_per_bucket).cast("int").alias("_parts"))
        .filter(col("_parts") > 1)
    )


def _with_salt_counts(
    df: DataFrame, key: Sequence[Column], hot_keys: DataFrame
) -> DataFrame:
    joined = df.join(broadcast(hot_keys), xxhash64(*key) == col("_fingerprint"), "left")
    return joined.drop("_fingerprint").fillna({"_parts": 1})

"""Filter to rows with duplicate keys using a single shuffle that hot keys cannot skew.

Counting and joining back would shuffle all keys twice, even though nearly all of them are unique.
Instead, the task that generates the keys classifies each occurrence within its own batch. A key
that repeats in a batch is a known duplicate, so only its first row must be co-located with rows
from other batches. A retried task must produce the same labels, so its input order has to be
deterministic, as it is after a scan or a sort.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, when, xxhash64

from spokehouse.llm import arrays

_ALONE, _FIRST, _LATER = 0, 1, 2


def classify_key_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return each key's ``standing`` in its batch: unique, first occurrence or later occurrence."""
    occurrence_types = np.full(len(keys), _ALONE, np.int8)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(arrays.differs_from_previous(keys[order]))
    counts = np.diff(group_starts, append=len(keys))
    if len(group_starts) < len(keys):
        occurrence_types[order[np.repeat(counts > 1, counts)]] = _LATER
        occurrence_types[np.minimum.reduceat(order, group_starts)[counts > 1]] = _FIRST
    return occurrence_types


def keep_duplicate_keys(df: DataFrame, salt: Column) -> DataFrame:
    """Return the rows whose key is not unique. Requires ``key`` and ``standing`` columns.

    ``salt`` is a value, such as the document id, that spreads a hot key's rows across partitions.
    """
    occurrence_type = col("standing")
    shuffle_key = when(occurrence_type == _LATER, xxhash64("key", salt)).otherwise(
        col("key")
    )
    key_count = count("*").over(Window.partitionBy("meeting"))
    return (
        df.withColumn("meeting", shuffle_key)
        .withColumn("key", when(occurrence_type == _LATER, col("key")))
        .withColumn("met", key_count)
        .filter((occurrence_type != _ALONE) | (col("met") > 1))
        .withColumn("key", coalesce("key", "meeting"))
        .drop("standing", "meeting", "met")
    )

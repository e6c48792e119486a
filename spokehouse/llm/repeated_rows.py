"""Deduplication of identical rows, so that each is processed only once.

Rows with the same ID and text match on every value that could be used to salt a hot key, so they
would all end up in the same task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.llm.columns import IDENTITY_COLUMNS
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.scratch import materialize


class DuplicateRows:
    """Tracks documents with duplicate ``IDENTITY_COLUMNS`` values in a materialized DataFrame."""

    def __init__(self, identities: DataFrame):
        counts = identities.groupBy(*IDENTITY_COLUMNS).count()
        duplicate_ids = counts.filter(col("count") > 1).select("doc_id").distinct()
        self._ids = None
        if not duplicate_ids.isEmpty():
            self._ids = Lookup(materialize(duplicate_ids), ["doc_id"], match_nulls=True)

    def once_each(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the tracked documents deduplicated, in a deterministic order.

        Only rows of those documents are compared, and each task deduplicates before the shuffle.
        """
        if self._ids is None:
            return df
        deduplicated = (
            self._ids.join(df, "left_semi").distinct().sortWithinPartitions(*df.columns)
        )
        return self._ids.join(df, "left_anti").unionByName(deduplicated)

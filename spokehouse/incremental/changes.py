"""Change detection for batches merged into a fact table by business key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from spokehouse.functions.admission import is_first_occurrence
from spokehouse.models.staging import BUSINESS_KEY
from spokehouse.operators.frames import all_not_null
from spokehouse.operators.lookup import Lookup
from spokehouse.operators.merge import build_range_filter
from spokehouse.sources.scratch import materialize


def has_key_and_load_time() -> Column:
    """Check whether an incoming row has the required business key and load timestamp."""
    return all_not_null(*BUSINESS_KEY, "load_ts")


def get_changed_keys(
    batch: DataFrame, existing: DataFrame, existing_ts_col: str, *existing_aggs: Column
) -> DataFrame:
    """Return one materialized row per business key among the batch's first occurrences.

    ``effective_ts`` is the key's latest incoming load time, or null if it is no newer than
    ``stored_ts``, the maximum ``existing_ts_col`` of its existing rows. ``existing_aggs`` are
    additional aggregates over those rows. Existing rows are matched across all dates, but the scan
    skips files and row groups outside the batch's ``row_num`` range.
    """
    latest = materialize(
        batch.filter(has_key_and_load_time() & is_first_occurrence())
        .groupBy(*BUSINESS_KEY)
        .agg(F.max("load_ts").alias("effective_ts"))
    )
    existing_keys = (
        Lookup(latest.select(*BUSINESS_KEY), BUSINESS_KEY)
        .join(existing.filter(build_range_filter(latest, "row_num")), "left_semi")
        .groupBy(*BUSINESS_KEY)
        .agg(F.max(existing_ts_col).alias("stored_ts"), *existing_aggs)
    )
    is_newer = isnull("stored_ts") | (col("effective_ts") > col("stored_ts"))
    keys = latest.join(existing_keys, list(BUSINESS_KEY), "left")
    return materialize(
        keys.withColumn("effective_ts", when(is_newer, col("effective_ts")))
    )


def is_effective_change() -> Column:
    """Check whether an incoming row, joined to :func:`get_changed_keys`, should be applied."""
    return (is_first_occurrence() & (col("load_ts") == col("effective_ts"))).eqNullSafe(
        True
    )

"""Preview the changes that a trip delivery would make before loading it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from spokehouse.functions.admission import is_fact_eligible, is_first_occurrence
from spokehouse.incremental.changes import (
    get_changed_keys,
    has_key_and_load_time,
    is_effective_change,
)
from spokehouse.models.staging import BUSINESS_KEY, ROUTE_KEY
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.inputs import TRIPS, TRIPS_DELTA

# Source columns of the trip fact, excluding the trip date.
_RIDE_COLUMNS = (
    "start_time",
    "stop_time",
    *ROUTE_KEY,
    "tripduration_seconds",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "user_type",
)


def classify_delivery_changes(
    stored_df: DataFrame, delivery_df: DataFrame
) -> DataFrame:
    """Classify each first occurrence in a delivery by how a merge on the business key would treat it.

    ``change`` is the first of these categories that applies:

    - ``unkeyed``: skipped because the key or load time is missing.
    - ``stale``: skipped because a stored row is at least as recent, or a delivered row is newer.
    - ``rejected``: skipped because it is not fact-eligible and there is no stored trip.
    - ``cancelled``: not fact-eligible, and deletes the stored trip.
    - ``new``: loaded, with no stored trip for its key.
    - ``moved``: loaded, with a different date than the latest stored trip for its key.
    - ``corrected``: loaded, and differs from that trip in another source column of the fact.
    - ``resent``: loaded, with the same values as that trip.
    """
    latest_stored = F.max(
        struct("load_ts", "trip_date", struct(*_RIDE_COLUMNS).alias("ride"))
    ).alias("known")
    changed_keys_df = get_changed_keys(
        delivery_df, stored_df.filter(is_fact_eligible()), "load_ts", latest_stored
    )
    is_new = isnull("known")
    is_ineligible = ~is_fact_eligible().eqNullSafe(True)
    change_type = (
        when(~has_key_and_load_time(), "unkeyed")
        .when(~is_effective_change(), "stale")
        .when(is_ineligible & is_new, "rejected")
        .when(is_ineligible, "cancelled")
        .when(is_new, "new")
        .when(~col("trip_date").eqNullSafe(col("known.trip_date")), "moved")
        .when(struct(*_RIDE_COLUMNS) != col("known.ride"), "corrected")
        .otherwise("resent")
    )
    return (
        Lookup(changed_keys_df, BUSINESS_KEY)
        .join(delivery_df.filter(is_first_occurrence()), where=has_key_and_load_time())
        .select(
            *BUSINESS_KEY,
            "trip_date",
            "file_name",
            "load_ts",
            col("known.trip_date").alias("stored_trip_date"),
            col("known.load_ts").alias("stored_load_ts"),
            change_type.alias("change"),
        )
    )


def run_trips_delivery_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which trips in the next delivery are new, corrected, moved, cancelled or stale."""
    return classify_delivery_changes(
        TRIPS.read(spark, source_dir), TRIPS_DELTA.read(spark, source_dir)
    )

"""Data quality checks for dropped, inconsistent and overlapping trips."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from spokehouse.functions.admission import is_fact_eligible
from spokehouse.functions.clock import epoch_seconds, epoch_hour
from spokehouse.models.staging import read_admitted_trips
from spokehouse.operators.bursts import (
    bike_timeline_window,
    aggregate_bursts,
    start_time_bucket,
)
from spokehouse.operators.frames import all_not_null
from spokehouse.operators.lookup import Lookup
from spokehouse.operators.ordered import with_running_totals
from spokehouse.sources.inputs import TRIPS
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Warehouse

_INTERVAL_KEY = ("bike_id", "start_time", "stop_time")
_BURST_LENGTH = timedelta(minutes=5)


class RowCountMismatchError(RuntimeError):
    """Raised when the admitted and quarantined trip counts don't add up to the source row count."""


def get_quarantined_trips(trips_df: DataFrame) -> DataFrame:
    """Return the cleansed trips excluded from the fact tables, each with the first rule it fails."""
    drop_reason = (
        when(isnull("dup_rank"), "RANK_UNKNOWN")
        .when(col("dup_rank") != 1, "LATER_COPY")
        .when(isnull("is_valid"), "VALIDITY_UNKNOWN")
        .when(~col("is_valid"), "INVALID")
        .when(isnull("is_duplicate"), "DUPLICATE_UNKNOWN")
        .when(col("is_duplicate"), "FLAGGED_DUPLICATE")
    )
    return trips_df.select(
        "bike_id",
        "row_num",
        "trip_date",
        "file_name",
        "load_ts",
        "row_hash",
        "error_reason",
        "raw_record",
        drop_reason.alias("drop_reason"),
    ).filter(isnotnull("drop_reason"))


def reconcile_row_counts(trips_df: DataFrame, quarantine_df: DataFrame) -> None:
    """Raise :class:`RowCountMismatchError` unless every cleansed trip is admitted or quarantined."""
    total_count, admitted_count = trips_df.agg(
        count("*"), count_if(is_fact_eligible())
    ).collect()[0]
    dropped_count = quarantine_df.count()
    if admitted_count + dropped_count != total_count:
        raise RowCountMismatchError(
            f"{admitted_count} trips admitted and {dropped_count} dropped, but {total_count} read"
        )


def find_inconsistent_trips(trips_df: DataFrame) -> DataFrame:
    """Return the trips with missing or inconsistent dates, times or durations.

    Durations have a one-second tolerance because timestamps are truncated to whole seconds.
    """
    elapsed_sec = col("elapsed_sec")
    reported_sec = col("tripduration_sec")

    def differs_from_elapsed(duration: Column) -> Column:
        return F.abs(duration - elapsed_sec) > 1

    required_cols = (
        "bike_id",
        "trip_date",
        "start_time",
        "stop_time",
        "tripduration_sec",
    )
    checks = {
        "is_incomplete": ~all_not_null(*required_cols),
        "date_mismatch": col("trip_date") != col("start_time").cast("date"),
        "duration_mismatch": differs_from_elapsed(reported_sec)
        | differs_from_elapsed(col("duration_seconds_calc")),
        "not_positive": (reported_sec <= 0) | (elapsed_sec <= 0),
    }
    return (
        trips_df.withColumn(
            "elapsed_sec",
            epoch_seconds(col("stop_time")) - epoch_seconds(col("start_time")),
        )
        .select(
            "bike_id",
            "row_num",
            "trip_date",
            "start_time",
            reported_sec.alias("tripduration_seconds"),
            elapsed_sec,
            *(
                condition.eqNullSafe(True).alias(name)
                for name, condition in checks.items()
            ),
        )
        .filter(greatest(*checks))
    )


def _find_overlap_candidates(intervals_df: DataFrame) -> DataFrame:
    """Filter out trips that cannot overlap another, which is nearly all of them in a clean feed."""
    may_overlap = (
        (col("trips") > 1)
        | (col("busy_until") > col("start_time"))
        | (lead("start_time").over(bike_timeline_window()) < col("stop_time"))
    )
    join_keys = ["bike_id", "period"]
    candidate_bursts_df = (
        aggregate_bursts(intervals_df, _BURST_LENGTH)
        .withColumn("is_crowded", may_overlap)
        .filter("is_crowded")
    )
    return Lookup(materialize(candidate_bursts_df.select(*join_keys)), join_keys).join(
        intervals_df, "left_semi", on=[col("bike_id"), start_time_bucket(_BURST_LENGTH)]
    )


def _count_overlaps(intervals_df: DataFrame) -> DataFrame:
    """Count the other trips that a trip overlaps, for each distinct bike and interval.

    Uses a sweep line instead of a self-join. A trip overlaps all trips that start before it stops,
    minus those that have stopped by the time it starts; both are running totals per bike.
    """
    trip_count = col("copies")
    zero = lit(0).cast("long")
    start_event = struct(
        col("start_time").alias("at"), trip_count.alias("starts"), zero.alias("stops")
    )
    stop_event = struct(
        col("stop_time").alias("at"), zero.alias("starts"), trip_count.alias("stops")
    )
    events_df = (
        intervals_df.groupBy(*_INTERVAL_KEY)
        .agg(count("*").alias("copies"))
        .select(*_INTERVAL_KEY, inline(array(start_event, stop_event)))
        .withColumn("hour", epoch_hour(col("at")))
    )
    # Stops sort before starts at the same timestamp, so back-to-back trips don't overlap.
    timeline_df = with_running_totals(
        events_df,
        {"started": "starts", "stopped": "stops"},
        group_by=["bike_id"],
        slice_by=["hour"],
        order_by=["at", "starts"],
    )
    overlaps_including_self = F.sum(
        when(col("stops") > 0, col("started")).otherwise(-col("stopped"))
    )
    return timeline_df.groupBy(*_INTERVAL_KEY).agg(
        (overlaps_including_self - 1).alias("overlap_count")
    )


def find_overlapping_trips(trips_df: DataFrame) -> DataFrame:
    """Return the trips that overlap other trips on the same bike, with their overlap counts."""
    intervals_df = trips_df.filter(
        isnotnull("bike_id") & (col("stop_time") > col("start_time"))
    )
    candidates_df = materialize(
        _find_overlap_candidates(
            intervals_df.select("bike_id", "row_num", "start_time", "stop_time")
        )
    )
    overlaps_df = materialize(
        _count_overlaps(candidates_df).filter(col("overlap_count") > 0)
    )
    return Lookup(overlaps_df, _INTERVAL_KEY).join(candidates_df, "inner")


def run_trips_quarantine(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write the trips excluded from the fact tables to ``trips_quarantine``, with the drop reason."""
    trips_df = TRIPS.read(spark, source_dir)
    table = Warehouse(spark, target).table("trips_quarantine")
    quarantine_df = table.replace(get_quarantined_trips(trips_df))
    reconcile_row_counts(trips_df, quarantine_df)
    return quarantine_df


def run_check_trip_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """List admitted trips with missing or inconsistent dates, times or durations."""
    return find_inconsistent_trips(read_admitted_trips(spark, source_dir))


def run_check_bike_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find trips that overlap another trip on the same bike."""
    return find_overlapping_trips(read_admitted_trips(spark, source_dir))

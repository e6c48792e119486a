"""Reports on bike usage over time.

These reports process trips in time order, and a faulty bike ID can skew the data heavily. To keep
a bike's trips out of a single window partition, each window is time-bounded or partitioned by hour.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from spokehouse.functions.clock import SECONDS_PER_DAY, epoch_seconds, epoch_hour
from spokehouse.models.staging import ROUTE_KEY, read_admitted_trips
from spokehouse.operators.bursts import bike_timeline_window, aggregate_bursts
from spokehouse.operators.frames import all_not_null
from spokehouse.operators.ordered import with_previous_row, with_running_totals

MAX_CHAIN_GAP = timedelta(minutes=15)


def _day_start_epoch_seconds(day: Column) -> Column:
    return unix_date(day).cast("long") * SECONDS_PER_DAY


def bike_utilization(trips_df: DataFrame) -> DataFrame:
    """Compute the fraction of each month that each bike was in use, measured in whole seconds.

    Trips are split at month boundaries, and overlapping time counts once. A bike's trips that start
    in the same second are merged first, so a window holds at most one row per second of the month.
    """
    start = col("start")
    stop = col("stop")
    month = col("month_start")
    month_start_sec = _day_start_epoch_seconds(month)
    month_end_sec = _day_start_epoch_seconds(add_months(month, 1))

    first_day = col("start_time").cast("date")
    last_day = date_from_unix_date(floor((stop - 1) / SECONDS_PER_DAY).cast("int"))
    year_diff = year(last_day) - year(first_day)
    month_diff = F.month(last_day) - F.month(first_day)
    intervals_df = (
        trips_df.filter(isnotnull("bike_id"))
        .withColumn("start", epoch_seconds(col("start_time")))
        .withColumn("stop", epoch_seconds(col("stop_time")))
        .filter(stop > start)
        .withColumn("months_on", explode(sequence(lit(0), year_diff * 12 + month_diff)))
        .withColumn("month_start", add_months(trunc(first_day, "month"), "months_on"))
        .groupBy("bike_id", month, greatest(start, month_start_sec).alias("start"))
        .agg(F.max(least(stop, month_end_sec)).alias("stop"), count("*").alias("trips"))
    )

    preceding_window = (
        Window.partitionBy("bike_id", month)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_seconds = greatest(
        stop - greatest(start, F.max(stop).over(preceding_window)), lit(0)
    )
    return (
        intervals_df.withColumn("added_seconds", added_seconds)
        .groupBy("bike_id", month)
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("added_seconds").alias("busy_seconds"),
        )
        .withColumn(
            "utilization", col("busy_seconds") / (month_end_sec - month_start_sec)
        )
    )


def bike_relocations(trips_df: DataFrame) -> DataFrame:
    """Count how often bikes stopped at one station and next started at another, with mean idle time."""
    order_cols = ["start_time", "stop_time", *ROUTE_KEY]
    arrival_cols = ["stop_time", "end_station_id"]
    distinct_trips_df = (
        trips_df.filter(all_not_null("bike_id", "start_time", "stop_time"))
        .groupBy("bike_id", *order_cols)
        .agg(count("*").alias("copies"))
        .withColumn("hour", epoch_hour(col("start_time")))
    )
    lagged_df = with_previous_row(
        distinct_trips_df,
        arrival_cols,
        group_by=["bike_id"],
        slice_by=["hour"],
        order_by=order_cols,
    )
    # A trip's first occurrence follows the previous trip; each duplicate follows a copy of itself.
    predecessors = array(
        col("previous").withField("times", lit(1).cast("long")),
        struct(*arrival_cols, (col("copies") - 1).alias("times")),
    )
    occurrences = col("times")
    idle_sec = epoch_seconds(col("start_time")) - epoch_seconds(col("stop_time"))
    return (
        lagged_df.select(
            "bike_id", "start_time", "start_station_id", inline(predecessors)
        )
        .filter(
            (occurrences > 0)
            & (col("end_station_id") != col("start_station_id"))
            & (col("stop_time") <= col("start_time"))
        )
        .groupBy(
            col("end_station_id").alias("from_station_id"),
            col("start_station_id").alias("to_station_id"),
        )
        .agg(
            F.sum(occurrences).alias("relocations"),
            count_distinct("bike_id").alias("bikes"),
            (F.sum(idle_sec.cast("double") * occurrences) / F.sum(occurrences)).alias(
                "avg_idle_sec"
            ),
        )
    )


def bike_trip_chains(
    trips_df: DataFrame, max_gap: timedelta = MAX_CHAIN_GAP
) -> DataFrame:
    """Sessionize each bike's trips into numbered chains with no gap longer than ``max_gap``.

    Trips that start in the same time bucket of that length always belong to the same chain, so they
    are pre-aggregated into bursts before chaining.
    """
    intervals_df = trips_df.filter(
        isnotnull("bike_id") & (col("stop_time") >= col("start_time"))
    )
    continues_chain = col("start_time") <= col("busy_until") + lit(max_gap)
    return (
        aggregate_bursts(intervals_df, max_gap)
        .withColumn("opens_chain", when(continues_chain, 0).otherwise(1))
        .withColumn(
            "chain_num", F.sum("opens_chain").over(bike_timeline_window()).cast("int")
        )
        .groupBy("bike_id", "chain_num")
        .agg(
            F.min("start_time").alias("chain_start"),
            F.max("stop_time").alias("chain_end"),
            F.sum("trips").alias("trip_count"),
        )
    )


def compute_peak_concurrent_trips(trips_df: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count and its earliest time for each day on which trips start.

    A trip that stops exactly when another starts is not concurrent with it. All trips share one
    global timeline, so only the hourly subtotals are shuffled to a single partition.
    """
    start = col("start_time")
    stop = col("stop_time")
    # Add a zero-delta event at midnight, since trips from the previous day can put the peak there.
    midnight = start.cast("date").cast("timestamp_ntz")
    events = [
        struct(event_time.alias("at"), lit(delta).alias("change"))
        for event_time, delta in ((midnight, 0), (start, 1), (stop, -1))
    ]
    net_changes_df = (
        trips_df.filter(stop > start)
        .select(inline(array(*events)))
        .groupBy("at")
        .agg(count_if(col("change") > 0).alias("started"), F.sum("change").alias("net"))
        .withColumn("hour", epoch_hour(col("at")))
    )
    timeline_df = with_running_totals(
        net_changes_df,
        {"under_way": "net"},
        group_by=[],
        slice_by=["hour"],
        order_by=["at"],
    )
    return (
        timeline_df.groupBy(col("at").cast("date").alias("ride_date"))
        .agg(
            F.sum("started").alias("started"),
            F.max("under_way").alias("peak_trips"),
            F.min(struct(-col("under_way"), "at"))["at"].alias("peak_time"),
        )
        .filter(col("started") > 0)
    )


def run_bike_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each bike's monthly utilization."""
    return bike_utilization(read_admitted_trips(spark, source_dir))


def run_bike_relocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer staff relocations of bikes between stations."""
    return bike_relocations(read_admitted_trips(spark, source_dir))


def run_bike_trip_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize each bike's trips into chains of nearly continuous use."""
    return bike_trip_chains(read_admitted_trips(spark, source_dir))


def run_peak_concurrent_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the peak number of concurrent trips per day, for fleet sizing."""
    return compute_peak_concurrent_trips(read_admitted_trips(spark, source_dir))

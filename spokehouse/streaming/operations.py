"""Operational streaming tables: trip records, station demand, hourly weather and bike state."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    when,
    window,
)

from spokehouse.functions.admission import is_fact_eligible, is_valid_first_occurrence
from spokehouse.functions.aggregates import latest_value, sum_or_zero
from spokehouse.functions.clock import epoch_hour_from_seconds, epoch_hour, hour_start
from spokehouse.functions.weather import is_wet
from spokehouse.models.staging import ROUTE_KEY, stg_trips, stg_weather
from spokehouse.operators.frames import all_not_null, cached
from spokehouse.operators.lookup import Lookup
from spokehouse.operators.merge import build_range_filter
from spokehouse.sources.inputs import TRIPS, TRIPS_DELTA, WEATHER
from spokehouse.sources.warehouse import Marks, Table, Warehouse, register_temp_view
from spokehouse.streaming.feed import (
    CATCH_UP,
    COMPACT_AFTER_BATCHES,
    TriggerConfig,
    feed,
    append_aggregate_changelog,
    upsert_aggregate_stream,
    get_latest_changes,
    read_stream,
)

RECORD_KEY = ("bike_id", "row_num", "start_time", "stop_time", *ROUTE_KEY, "row_hash")

WINDOW_KEY = ("station_id", "window_start", "window_end")
WINDOW_LENGTH = timedelta(minutes=60)
WINDOW_SLIDE = timedelta(minutes=15)
QUARTERS_PER_WINDOW = WINDOW_LENGTH // WINDOW_SLIDE
BUSY_DEPARTURES_THRESHOLD = 2

BIKE_CHANGES_TABLE = "live_bike_changes"


def append_new_records(table: Table, arrivals: DataFrame, marks: Marks) -> None:
    """Deduplicate a batch and append the records that are not already in the table.

    The lookup scans only the batch's partitions, filtered to its ``row_num`` ranges.
    """
    deduplicated_df = arrivals.distinct()
    if not table.exists():
        table.append(table.clustered(deduplicated_df), marks)
        return
    with cached(deduplicated_df):
        candidates_df = table.read(table.partitions_of(deduplicated_df))
        candidates_df = candidates_df.filter(
            build_range_filter(deduplicated_df, "row_num")
        )
        existing_df = Lookup(deduplicated_df, RECORD_KEY, match_nulls=True).join(
            candidates_df, "left_semi"
        )
        table.append(table.clustered(deduplicated_df.subtract(existing_df)), marks)


def _window_aggregates() -> list[Column]:
    return [
        F.sum("departures").alias("departures"),
        F.min("first_departure").alias("first_departure"),
        F.max("last_departure").alias("last_departure"),
    ]


def _quarter_start(time_column: str) -> Column:
    return window(time_column, f"{WINDOW_SLIDE.seconds} seconds")["start"]


def _get_quarters_with_neighbours(departures: DataFrame) -> DataFrame:
    """Aggregate departures by station and quarter-hour, adding lag and lead columns.

    A quarter-hour appears once for each ``day`` on which one of its windows starts, so twice just
    after midnight. Each row has the ``previous_departure`` and the aggregates of the following
    non-empty quarter-hours, suffixed ``_1`` and up. A station has at most 99 rows per day,
    regardless of skew.
    """
    start = col("start_time")
    initial_values = {
        "departures": lit(1),
        "first_departure": start,
        "last_departure": start,
    }
    quarters_df = (
        departures.withColumns(initial_values)
        .groupBy("station_id", _quarter_start("start_time"))
        .agg(*_window_aggregates())
    )
    first_departure = col("first_departure")
    lookback = WINDOW_LENGTH - WINDOW_SLIDE
    days = array_distinct(
        array((first_departure - lookback).cast("date"), first_departure.cast("date"))
    )
    window_spec = Window.partitionBy("day", "station_id").orderBy(first_departure)
    lead_columns = {
        f"{name}_{offset}": lead(name, offset).over(window_spec)
        for name in ("departures", "last_departure")
        for offset in range(1, QUARTERS_PER_WINDOW)
    }
    return quarters_df.withColumn("day", explode(days)).withColumns(
        {"previous_departure": lag("last_departure").over(window_spec), **lead_columns}
    )


def count_departures_by_window(
    departures: DataFrame, clustered_for: Table | None = None
) -> DataFrame:
    """Count departures per ``station_id`` in sliding windows over ``start_time``.

    Each window is computed from its first non-empty quarter-hour, so only quarter-hours are
    shuffled, rather than up to four times as many windows. This also applies to the rebalance
    that avoids small files when writing to the ``clustered_for`` table.
    """
    quarters_df = _get_quarters_with_neighbours(departures)
    if clustered_for is not None:
        quarters_df = clustered_for.clustered(
            quarters_df.withColumn("window_start", col("day"))
        )

    starts = [
        col("quarter") - offset * WINDOW_SLIDE for offset in range(QUARTERS_PER_WINDOW)
    ]
    start = col("window_start")
    end = col("window_end")
    is_first_quarter = isnull("previous_departure") | (
        col("previous_departure") < start
    )
    total = col("departures")
    last_departure = col("last_departure")
    for offset in range(1, QUARTERS_PER_WINDOW):
        lead_departure = col(f"last_departure_{offset}")
        total += when(lead_departure < end, col(f"departures_{offset}")).otherwise(0)
        last_departure = when(lead_departure < end, lead_departure).otherwise(
            last_departure
        )
    return (
        quarters_df.withColumn("quarter", _quarter_start("first_departure"))
        .withColumn("window_start", explode(array(*starts)))
        .withColumn("window_end", start + WINDOW_LENGTH)
        .filter(is_first_quarter & (start.cast("date") == col("day")))
        .withColumns({"departures": total, "last_departure": last_departure})
        .select(*WINDOW_KEY, "departures", "first_departure", "last_departure")
    )


def add_departures(table: Table, departures: DataFrame, marks: Marks) -> None:
    """Merge a batch's departures into the stored window aggregates, inserting new windows.

    Only the affected partitions are read, once each, and rewritten.
    """
    if not table.exists():
        table.append(count_departures_by_window(departures, clustered_for=table), marks)
        return
    with cached(count_departures_by_window(departures)) as windows_df:
        affected_partitions = table.partitions_of(windows_df)
        combined_df = windows_df.unionByName(table.read(affected_partitions))
        totals_df = combined_df.groupBy(*WINDOW_KEY).agg(*_window_aggregates())
        table.rewrite(affected_partitions, table.clustered(totals_df), marks)


def aggregate_trips_and_weather_by_hour(
    staged_trips: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Aggregate fact-eligible trips and valid weather reports for each hour that has either.

    The inputs are unioned and aggregated together. A stream-stream join would keep every row of
    both sides in state; this keeps one row per hour, whichever side arrives first.
    """
    trips_df = staged_trips.filter(is_fact_eligible() & isnotnull("start_time")).select(
        epoch_hour(col("start_time")).alias("hour"), lit(True).alias("is_trip")
    )
    weather_df = staged_weather.filter(
        is_valid_first_occurrence() & isnotnull("time_num")
    ).select(
        epoch_hour_from_seconds(col("time_num")).alias("hour"),
        is_wet(col("weather_condition")).alias("is_wet"),
        "temp_k",
    )
    return (
        trips_df.unionByName(weather_df, allowMissingColumns=True)
        .groupBy(hour_start(col("hour")).alias("hour_start"))
        .agg(
            count("is_trip").alias("trip_count"),
            count("is_wet").alias("report_count"),
            count_if("is_wet").alias("wet_reports"),
            avg("temp_k").alias("avg_temp_k"),
        )
    )


def aggregate_bike_states(staged_trips: DataFrame) -> DataFrame:
    """Compute each bike's trip count, total distance and latest stop.

    A late-arriving trip adds to the totals but does not overwrite a newer location. Unlike a custom
    state function, a built-in aggregation combines on the map side, which helps with hot keys.
    """
    return (
        staged_trips.filter(is_fact_eligible() & all_not_null("bike_id", "stop_time"))
        .groupBy("bike_id")
        .agg(
            count("*").alias("trip_count"),
            sum_or_zero("distance_km").alias("odometer_km"),
            F.max("stop_time").alias("last_stop_time"),
            latest_value("end_station_id", "stop_time").alias("last_station_id"),
        )
    )


def create_live_bikes_view(changelog_df: DataFrame) -> DataFrame:
    """Register and return the ``live_bikes`` view, with the latest row for each bike."""
    return register_temp_view(
        "live_bikes", get_latest_changes(changelog_df, ["bike_id"]).drop("batch")
    )


def run_stream_trip_dedup(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append valid trips to ``live_trip_records``, deduplicating across base and delta sources."""
    table = Warehouse(spark, target).live_table(
        "live_trip_records", timed_by="start_time", hashed_by="row_num"
    )
    base_df, delta_df = (
        read_stream(spark, s, source_dir, pace) for s in (TRIPS, TRIPS_DELTA)
    )
    valid_df = base_df.unionByName(delta_df).filter(col("is_valid")).select(*RECORD_KEY)
    return feed(valid_df, table, partial(append_new_records, table), pace)


def run_stream_station_windows(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Count departures per sliding hour in ``live_station_windows``; return the busy windows."""
    table = Warehouse(spark, target).live_table(
        "live_station_windows", timed_by="window_start", hashed_by="station_id"
    )
    departures = (
        read_stream(spark, TRIPS, source_dir, pace)
        .filter(is_fact_eligible() & all_not_null("start_station_id", "start_time"))
        .select(col("start_station_id").alias("station_id"), "start_time")
    )
    windows_df = feed(departures, table, partial(add_departures, table), pace)
    return windows_df.filter(col("departures") >= BUSY_DEPARTURES_THRESHOLD)


def run_stream_trips_weather_join(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Join the trip and weather streams by hour in ``live_hours``; return the hours with trips."""
    table = Warehouse(spark, target).table("live_hours")
    trips_df = stg_trips(read_stream(spark, TRIPS, source_dir, pace))
    weather_df = stg_weather(read_stream(spark, WEATHER, source_dir, pace))
    hourly_df = upsert_aggregate_stream(
        aggregate_trips_and_weather_by_hour(trips_df, weather_df),
        table,
        ["hour_start"],
        pace,
    )
    return hourly_df.filter(col("trip_count") > 0)


def run_stream_bike_state(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    fold_after: int = COMPACT_AFTER_BATCHES,
) -> DataFrame:
    """Track each bike's last station and cumulative usage in ``live_bikes``."""
    table = Warehouse(spark, target).table(BIKE_CHANGES_TABLE)
    states_df = aggregate_bike_states(
        stg_trips(read_stream(spark, TRIPS, source_dir, pace))
    )
    return create_live_bikes_view(
        append_aggregate_changelog(states_df, table, ["bike_id"], pace, fold_after)
    )

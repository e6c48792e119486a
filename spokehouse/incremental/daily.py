"""Incremental refresh of the daily summary, recomputing only the days affected by a batch."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from spokehouse.functions.admission import is_fact_eligible, is_valid_first_occurrence
from spokehouse.models.daily import TRIP_MEASURES, WEATHER_AVG_COLUMNS, stg_trips_daily
from spokehouse.models.staging import stg_trips, stg_weather
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.inputs import TRIPS, TRIPS_DELTA, WEATHER, WEATHER_DELTA
from spokehouse.sources.warehouse import Marks, Table, Warehouse

Days = Collection[date | None]


def get_affected_days(new_trips: DataFrame, new_weather: DataFrame) -> set[date | None]:
    """Return the summary days affected by a batch; ``None`` represents trips with a null date.

    The result size is bounded by the calendar. Days are collected to the driver because literal
    filters can be pushed down to Parquet, skipping the files and row groups of other days.
    """
    trip_days = new_trips.filter(is_fact_eligible()).select("trip_date")
    weather_days = (
        new_weather.filter(is_valid_first_occurrence()).select("weather_date").dropna()
    )
    return {day for (day,) in trip_days.union(weather_days).distinct().collect()}


def is_in_days(date_col: str, days: Days) -> Column:
    """Check whether ``date_col`` is in ``days``. The result is never null."""
    is_match = col(date_col).isin(sorted(day for day in days if day is not None))
    return (
        is_match | isnull(date_col) if None in days else is_match & isnotnull(date_col)
    )


def _build_daily_summary(
    trips: DataFrame, weather: DataFrame, run_time: datetime
) -> DataFrame:
    return stg_trips_daily(
        stg_trips(trips, run_time), stg_weather(weather, run_time), run_time
    )


def summarize_days(
    trips: DataFrame, weather: DataFrame, days: Days, run_time: datetime
) -> DataFrame:
    """Compute ``stg_trips_daily`` for the given days, using only their cleansed rows."""
    trips = trips.filter(is_in_days("trip_date", days))
    return _build_daily_summary(
        trips, weather.filter(is_in_days("weather_date", days)), run_time
    )


def overwrite_days(
    table: Table, updates: DataFrame, days: Days, marks: Marks | None = None
) -> None:
    """Replace the table's rows whose ``trip_date`` is in ``days``."""
    is_affected = is_in_days("trip_date", days)
    affected_partitions = table.partitions_of(table.read().filter(is_affected))
    unchanged = table.read(affected_partitions).filter(~is_affected)
    table.rewrite(
        affected_partitions, table.clustered(unchanged.unionByName(updates)), marks
    )


def run_trips_daily_refresh(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Refresh the days in ``trips_daily_summary`` affected by new trips and weather."""
    summary = Warehouse(spark, target).table(
        "trips_daily_summary", dated_by="trip_date"
    )
    trips = TRIPS.read(spark, source_dir)
    weather = WEATHER.read(spark, source_dir)
    if not summary.exists():
        summary.replace(_build_daily_summary(trips, weather, run_time))

    new_trips = TRIPS_DELTA.read(spark, source_dir)
    new_weather = WEATHER_DELTA.read(spark, source_dir)
    days = get_affected_days(new_trips, new_weather)
    combined_inputs = trips.unionByName(new_trips), weather.unionByName(new_weather)
    overwrite_days(summary, summarize_days(*combined_inputs, days, run_time), days)
    return summary.read().select(
        "trip_date",
        "weather_condition",
        *TRIP_MEASURES,
        *WEATHER_AVG_COLUMNS,
        is_in_days("trip_date", days).alias("refreshed"),
    )

"""Staging views at daily grain.

Both sources are aggregated to a few rows per day before joining, so the joins stay small
regardless of trip volume. Both views repeat a day's trip measures across several rows, so those
measures must not be summed. Use ``daily_dominant_weather`` for additive daily measures.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, upper

from spokehouse.functions.admission import is_fact_eligible, is_valid_first_occurrence
from spokehouse.functions.aggregates import latest_value, merged_mean, partial_mean
from spokehouse.functions.clock import run_stamps
from spokehouse.functions.dates import date_key
from spokehouse.functions.keys import surrogate_key
from spokehouse.functions.weather import DAILY_MEASURES
from spokehouse.models.calendar import generate_calendar
from spokehouse.models.staging import stg_trips, stg_weather
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.inputs import TRIPS, WEATHER
from spokehouse.sources.warehouse import register_temp_view

TRIP_MEASURES = (
    "trip_count",
    "avg_duration_sec",
    "avg_distance_km",
    "total_distance_km",
)
WEATHER_AVG_COLUMNS = tuple(f"avg_{measure}" for measure in DAILY_MEASURES)


def aggregate_daily_trips(staged_trips: DataFrame) -> DataFrame:
    """Aggregate fact-eligible trips by ``trip_date``, including null dates. Supports streaming."""
    return (
        staged_trips.filter(is_fact_eligible())
        .groupBy("trip_date")
        .agg(
            count("*").alias("trip_count"),
            avg("tripduration_sec").alias("avg_duration_sec"),
            avg("distance_km").alias("avg_distance_km"),
            F.sum("distance_km").alias("total_distance_km"),
        )
        .select(
            date_key(col("trip_date")).alias("date_key"), "trip_date", *TRIP_MEASURES
        )
    )


def _aggregate_daily_weather_by_condition(staged_weather: DataFrame) -> DataFrame:
    max_aggs = [
        F.max(name).alias(name)
        for name in ("city_id", "src_load_ts_utc", "src_load_ts_nz")
    ]
    # Reduce the reports with a hash aggregation first, because `latest_value` forces a sort.
    partial_aggs = (
        staged_weather.filter(is_valid_first_occurrence())
        .groupBy(
            col("weather_date").alias("trip_date"), "weather_condition", "weather_id"
        )
        .agg(
            *max_aggs,
            *(expr for measure in DAILY_MEASURES for expr in partial_mean(measure)),
        )
    )
    return partial_aggs.groupBy("trip_date", "weather_condition").agg(
        latest_value("weather_id", "src_load_ts_utc").alias("weather_id"),
        *max_aggs,
        *(merged_mean(measure).alias(f"avg_{measure}") for measure in DAILY_MEASURES),
    )


def stg_trips_daily(
    staged_trips: DataFrame,
    staged_weather: DataFrame,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return one row per trip date and valid weather condition, or one row if the date has none."""
    daily_weather = _aggregate_daily_weather_by_condition(staged_weather)
    return (
        aggregate_daily_trips(staged_trips)
        .join(daily_weather, "trip_date", "left")
        .select(
            "date_key",
            "trip_date",
            upper("weather_condition").alias("weather_condition"),
            "city_id",
            "weather_id",
            *TRIP_MEASURES,
            *WEATHER_AVG_COLUMNS,
            "src_load_ts_utc",
            "src_load_ts_nz",
            *run_stamps("stg", run_time),
        )
    )


def stg_trips_daily_weather(
    daily: DataFrame,
    staged_weather: DataFrame,
    calendar: DataFrame,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Join ``stg_trips_daily`` to each day's weather conditions, for dates in the calendar only.

    The weather averages include invalid reports. For a day with k valid conditions, each
    ``date_weather_sk`` appears k times.
    """
    daily_weather = staged_weather.groupBy(
        col("weather_date").alias("trip_date"), "weather_condition"
    ).agg(*(avg(measure).alias(f"avg_{measure}") for measure in DAILY_MEASURES))
    return (
        daily.select("trip_date", *TRIP_MEASURES)
        .join(daily_weather, "trip_date")
        .join(
            calendar.select(col("date_day").alias("trip_date"), "date_key"), "trip_date"
        )
        .select(
            surrogate_key(col("trip_date"), col("weather_condition")).alias(
                "date_weather_sk"
            ),
            "date_key",
            "trip_date",
            "weather_condition",
            "trip_count",
            "avg_duration_sec",
            "total_distance_km",
            "avg_distance_km",
            *WEATHER_AVG_COLUMNS,
            *run_stamps("stg", run_time),
        )
    )


def run_stg_trips_daily(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Register daily trips joined to valid weather as the view ``stg_trips_daily``."""
    trips = stg_trips(TRIPS.read(spark, source_dir), run_time)
    weather = stg_weather(WEATHER.read(spark, source_dir), run_time)
    return register_temp_view(
        "stg_trips_daily", stg_trips_daily(trips, weather, run_time)
    )


def run_stg_trips_daily_weather(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Register daily trips by weather condition as the view ``stg_trips_daily_weather``."""
    trips = stg_trips(TRIPS.read(spark, source_dir), run_time)
    weather = stg_weather(WEATHER.read(spark, source_dir), run_time)
    daily = stg_trips_daily(trips, weather, run_time)
    result = stg_trips_daily_weather(
        daily, weather, generate_calendar(spark, run_time), run_time
    )
    return register_temp_view("stg_trips_daily_weather", result)

"""Staging views at trip, weather report and station grain."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from spokehouse.functions.admission import (
    is_fact_eligible,
    is_first_occurrence,
    is_valid_first_occurrence,
)
from spokehouse.functions.aggregates import latest_value
from spokehouse.functions.clock import load_audit_columns, run_stamps
from spokehouse.functions.geo import distance_km
from spokehouse.functions.weather import weather_condition
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.inputs import TRIPS, WEATHER
from spokehouse.sources.warehouse import register_temp_view

STATION_ATTRIBUTES = ("station_name", "lat", "lon")
# Identifies a trip record; duplicates and corrections share the same key.
BUSINESS_KEY = ("bike_id", "row_num")
ROUTE_KEY = ("start_station_id", "end_station_id")


def _stage_source(
    df: DataFrame, run_time: datetime, replacements: Mapping[str, list[Column]]
) -> DataFrame:
    """Keep the first occurrence of each record and apply ``replacements`` in column order."""
    audit_columns = [
        *load_audit_columns("src", col("load_ts")),
        *run_stamps("stg", run_time),
    ]
    replacements = {**replacements, "load_ts": audit_columns}
    columns = [
        column for name in df.columns for column in replacements.get(name, [name])
    ]
    return df.filter(is_first_occurrence()).select(*columns)


def stg_trips(trips: DataFrame, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Deduplicate cleansed trips and add distance and audit columns. Invalid rows are kept."""
    distance = distance_km(*map(col, ("start_lat", "start_lng", "end_lat", "end_lng")))
    replacements = {
        "tripduration_seconds": [col("tripduration_seconds").alias("tripduration_sec")],
        "duration_seconds_calc": [
            col("duration_seconds_calc"),
            distance.alias("distance_km"),
        ],
    }
    return _stage_source(trips, run_time, replacements)


def stg_weather(weather: DataFrame, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Deduplicate cleansed weather and add condition and audit columns. Invalid rows are kept."""
    condition = weather_condition(col("weather_main"), col("weather_desc"))
    replacements = {
        "weather_icon": [col("weather_icon"), condition.alias("weather_condition")]
    }
    return _stage_source(weather, run_time, replacements)


def extract_station_observations(trips: DataFrame) -> DataFrame:
    """Extract the start and end station attributes of each valid cleansed trip in a single scan."""
    station_structs = [
        struct(
            col(f"{endpoint}_station_id").alias("station_id"),
            col(f"{endpoint}_station_name").alias("station_name"),
            col(f"{endpoint}_lat").alias("lat"),
            col(f"{endpoint}_lng").alias("lon"),
        )
        for endpoint in ("start", "end")
    ]
    return (
        trips.filter(is_valid_first_occurrence())
        .select(
            inline(array(*station_structs)), col("load_ts").alias("src_load_ts_utc")
        )
        .filter(col("station_id").isNotNull())
    )


def get_latest_stations(observations: DataFrame) -> DataFrame:
    """Return one row per station from its latest load, breaking ties by the greatest value.

    The result is itself a valid set of observations, so it can be merged with later ones.
    """
    max_load_ts = F.max("src_load_ts_utc").alias("src_load_ts_utc")
    # Reduce the observations with a hash aggregation first, because `latest_value` forces a sort.
    variants = observations.groupBy("station_id", *STATION_ATTRIBUTES).agg(max_load_ts)
    return variants.groupBy("station_id").agg(
        *(
            latest_value(name, "src_load_ts_utc").alias(name)
            for name in STATION_ATTRIBUTES
        ),
        max_load_ts,
    )


def stg_station(trips: DataFrame, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Return the start and end stations of valid cleansed trips, with their latest attributes."""
    return get_latest_stations(extract_station_observations(trips)).select(
        "station_id",
        *STATION_ATTRIBUTES,
        *load_audit_columns("src", col("src_load_ts_utc")),
        *run_stamps("stg", run_time),
    )


def read_admitted_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the fact-eligible staged trips, referred to as "trips" in reporting and analysis."""
    return stg_trips(TRIPS.read(spark, source_dir)).filter(is_fact_eligible())


def read_valid_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the valid staged weather records, referred to as "reports" in reporting and analysis."""
    return stg_weather(WEATHER.read(spark, source_dir)).filter(
        is_valid_first_occurrence()
    )


def run_stg_trips(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Register the staged trips as the view ``stg_trips``."""
    return register_temp_view(
        "stg_trips", stg_trips(TRIPS.read(spark, source_dir), run_time)
    )


def run_stg_weather(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Register the staged weather as the view ``stg_weather``."""
    return register_temp_view(
        "stg_weather", stg_weather(WEATHER.read(spark, source_dir), run_time)
    )


def run_stg_station(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Register the staged stations as the view ``stg_station``."""
    return register_temp_view(
        "stg_station", stg_station(TRIPS.read(spark, source_dir), run_time)
    )

"""Daily departures per station, joined to the weather of the nearest reporting city."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct

from spokehouse.functions.geo import is_valid_coordinate
from spokehouse.functions.keys import UNKNOWN_ID, surrogate_key
from spokehouse.functions.weather import DAILY_MEASURES
from spokehouse.incremental.dimensions import merge_cities
from spokehouse.models.daily import WEATHER_AVG_COLUMNS
from spokehouse.models.staging import (
    read_admitted_trips,
    read_valid_reports,
    stg_station,
)
from spokehouse.operators.frames import all_not_null
from spokehouse.operators.lookup import Lookup
from spokehouse.operators.nearest import COORDINATE_COLUMNS, find_nearest_points
from spokehouse.reports.weather_effects import dominant_condition
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.inputs import TRIPS, WEATHER
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Warehouse


def find_nearest_cities(stations_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Return the ``city_id``, ``city_sk`` and ``distance_km`` of each station's nearest city.

    Stations without valid coordinates are excluded. ``cities_df`` holds city dimension rows; if a
    city's coordinates have changed, the latest ones are used.
    """
    latest_location = F.max(struct("src_load_ts_utc", "city_lat", "city_lon"))
    city_points_df = materialize(
        cities_df.filter(is_valid_coordinate(col("city_lat"), col("city_lon")))
        .groupBy(col("city_id").alias("point_id"), "city_sk")
        .agg(
            latest_location["city_lat"].alias("lat"),
            latest_location["city_lon"].alias("lon"),
        )
    )
    station_points_df = materialize(
        stations_df.filter(is_valid_coordinate(*map(col, COORDINATE_COLUMNS))).select(
            "station_id", *COORDINATE_COLUMNS
        )
    )
    return (
        station_points_df.join(
            find_nearest_points(station_points_df, city_points_df), COORDINATE_COLUMNS
        )
        .join(city_points_df.drop(*COORDINATE_COLUMNS), "point_id")
        .select(
            "station_id", col("point_id").alias("city_id"), "city_sk", "distance_km"
        )
    )


def station_local_weather(
    trips_df: DataFrame,
    reports_df: DataFrame,
    stations_df: DataFrame,
    cities_df: DataFrame,
) -> DataFrame:
    """Return departures and local weather, with one row per start station and day.

    Both sides are aggregated to daily grain before the join. Only cities with a weather report are
    considered. A station with no coordinates or no such city is assigned the unknown city. Days on
    which the assigned city did not report have no weather; there is no fallback to another city.
    """
    daily_weather_df = materialize(
        reports_df.groupBy("city_id", col("weather_date").alias("trip_date")).agg(
            count("*").alias("report_count"),
            dominant_condition().alias("weather_condition"),
            *(avg(measure).alias(f"avg_{measure}") for measure in DAILY_MEASURES),
        )
    )
    reporting_cities_df = cities_df.join(
        daily_weather_df.select("city_id").distinct(), "city_id", "left_semi"
    )
    city_lookup = Lookup(
        materialize(find_nearest_cities(stations_df, reporting_cities_df)),
        ["station_id"],
    )
    daily_departures_df = (
        trips_df.filter(all_not_null("start_station_id", "trip_date"))
        .groupBy(col("start_station_id").alias("station_id"), "trip_date")
        .agg(count("*").alias("departures"))
    )
    return (
        city_lookup.join(daily_departures_df)
        .join(daily_weather_df, ["city_id", "trip_date"], "left")
        .select(
            *daily_departures_df.columns,
            coalesce("city_id", lit(UNKNOWN_ID)).alias("city_id"),
            coalesce("city_sk", surrogate_key(UNKNOWN_ID)).alias("city_sk"),
            "distance_km",
            coalesce("report_count", lit(0)).alias("report_count"),
            coalesce("weather_condition", lit("Unknown")).alias("weather_condition"),
            *WEATHER_AVG_COLUMNS,
        )
    )


def run_station_local_weather(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild ``station_local_weather``, a daily station fact keyed to the city dimension."""
    warehouse = Warehouse(spark, target)
    cities_df = merge_cities(
        warehouse.table("dim_city"), WEATHER.read(spark, source_dir), run_time
    )
    trips_df = read_admitted_trips(spark, source_dir)
    reports_df = read_valid_reports(spark, source_dir)
    station_weather_df = station_local_weather(
        trips_df, reports_df, stg_station(TRIPS.read(spark, source_dir)), cities_df
    )
    return warehouse.table("station_local_weather").replace(station_weather_df)

"""Fact tables: trips, conformed trips and daily trips."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from spokehouse.functions.admission import is_fact_eligible
from spokehouse.functions.clock import run_stamps
from spokehouse.functions.dates import DEFAULT_BOUNDS, CalendarBounds, date_key
from spokehouse.functions.keys import (
    UNKNOWN,
    UNKNOWN_ID,
    surrogate_key,
    normalize_user_type,
    user_type_lookup_key,
)
from spokehouse.incremental.dimensions import merge_trip_dimensions
from spokehouse.models.calendar import generate_calendar, with_unknown_day
from spokehouse.models.daily import TRIP_MEASURES, WEATHER_AVG_COLUMNS, stg_trips_daily
from spokehouse.models.dimensions import dim_weather, write_trip_dimensions
from spokehouse.models.staging import stg_trips, stg_weather
from spokehouse.operators.lookup import Lookup
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.inputs import TRIPS, WEATHER
from spokehouse.sources.warehouse import Table, Warehouse

# Columns passed through from the staged trips to the trip facts.
TRIP_DETAIL_COLUMNS = (
    "trip_date",
    "start_time",
    "stop_time",
    "tripduration_sec",
    "distance_km",
    "src_load_ts_utc",
    "src_load_ts_nz",
)


def trip_fact_table(warehouse: Warehouse, name: str = "fact_trip") -> Table:
    """Return a trip fact table partitioned by trip date."""
    return warehouse.table(name, dated_by="trip_date", loaded_at="src_load_ts_utc")


def fact_trip(
    staged_trips: DataFrame,
    stations: DataFrame,
    user_types: DataFrame,
    run_time: datetime = DEFAULT_RUN_TIME,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the trip fact from eligible trips, looking up station and user type surrogate keys.

    Trips are not shuffled as long as the dimensions are small enough to broadcast. Unmatched
    lookups get a default key, so no key is null. Station id -1 also matches the unknown member,
    which duplicates the trip. ``keep`` lists additional staged columns to pass through.
    """
    trips = staged_trips.filter(is_fact_eligible())
    station_lookup = Lookup(stations.select("station_id", "station_sk"), ["station_id"])
    user_type_lookup = Lookup(
        user_types.select("user_type", "user_type_sk"), ["user_type"]
    )

    joined = trips
    for endpoint in ("start", "end"):
        station_id = col(f"{endpoint}_station_id")
        joined = station_lookup.join(
            joined, on=[station_id], prefix=f"{endpoint}_", skew_from=trips
        )
    joined = user_type_lookup.join(
        joined, on=[user_type_lookup_key(col("user_type"))], skew_from=trips
    )

    return joined.select(
        *keep,
        date_key(col("trip_date")).alias("date_key"),
        coalesce("start_station_sk", surrogate_key(UNKNOWN_ID)).alias(
            "start_station_sk"
        ),
        coalesce("end_station_sk", surrogate_key(UNKNOWN_ID)).alias("end_station_sk"),
        coalesce("user_type_sk", surrogate_key(UNKNOWN)).alias("user_type_sk"),
        *TRIP_DETAIL_COLUMNS,
        *run_stamps("fact", run_time),
    )


def fact_trip_conformed(
    staged_trips: DataFrame,
    run_time: datetime = DEFAULT_RUN_TIME,
    bounds: CalendarBounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Build a fact with the ``fact_trip`` schema, exactly one row per trip and no orphaned keys.

    Keys are derived with the same rules as in the dimensions, so no join is needed. User types
    resolve regardless of case. A null station id maps to the unknown station, and a date that is
    null or outside the calendar maps to the unknown day.
    """

    def station_key(endpoint: str) -> Column:
        business_key = coalesce(
            col(f"{endpoint}_station_id").cast("string"), lit(UNKNOWN)
        )
        return surrogate_key(business_key).alias(f"{endpoint}_station_sk")

    day = col("trip_date")
    return staged_trips.filter(is_fact_eligible()).select(
        when(bounds.covers(day), date_key(day)).otherwise(UNKNOWN_ID).alias("date_key"),
        station_key("start"),
        station_key("end"),
        surrogate_key(normalize_user_type(col("user_type"))).alias("user_type_sk"),
        *TRIP_DETAIL_COLUMNS,
        *run_stamps("fact", run_time),
    )


def fact_trips_daily(
    daily: DataFrame, weather_members: DataFrame, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the daily fact by left-joining ``stg_trips_daily`` to the weather dimension.

    The join key is the weather code alone, so a code with two descriptions yields two rows. Each
    row repeats the full day's trip measures; ``check_daily_fanout`` shows the overcount if summed.
    """
    weather_keys = weather_members.select("weather_id", "weather_sk")
    return daily.join(weather_keys, "weather_id", "left").select(
        "date_key",
        coalesce("weather_sk", surrogate_key(UNKNOWN_ID)).alias("weather_sk"),
        "trip_date",
        *TRIP_MEASURES,
        *WEATHER_AVG_COLUMNS,
        "src_load_ts_utc",
        "src_load_ts_nz",
        *run_stamps("fact", run_time),
    )


def run_fact_trip(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the station and user type dimensions, then the table ``fact_trip``."""
    warehouse = Warehouse(spark, target)
    trips = TRIPS.read(spark, source_dir)
    stations, user_types = write_trip_dimensions(warehouse, trips, run_time)
    fact = fact_trip(stg_trips(trips, run_time), stations, user_types, run_time)
    return trip_fact_table(warehouse).replace(fact)


def run_fact_trip_conformed(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    bounds: CalendarBounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Rebuild ``fact_trip_conformed``, preserving all user types and referential integrity.

    Stations and user types are first merged into the stored dimensions. The calendar, including
    its unknown day, is written to ``dim_date_conformed``.
    """
    warehouse = Warehouse(spark, target)
    trips = TRIPS.read(spark, source_dir)
    merge_trip_dimensions(warehouse, trips, run_time)
    days = generate_calendar(spark, run_time, bounds.first_day, bounds.last_day)
    warehouse.table("dim_date_conformed").replace(with_unknown_day(days, run_time))
    fact = fact_trip_conformed(stg_trips(trips, run_time), run_time, bounds)
    return trip_fact_table(warehouse, "fact_trip_conformed").replace(fact)


def run_fact_trips_daily(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the weather dimension, then the table ``fact_trips_daily``."""
    warehouse = Warehouse(spark, target)
    trips = stg_trips(TRIPS.read(spark, source_dir), run_time)
    weather = stg_weather(WEATHER.read(spark, source_dir), run_time)
    members = warehouse.table("dim_weather").replace(dim_weather(weather, run_time))
    fact = fact_trips_daily(
        stg_trips_daily(trips, weather, run_time), members, run_time
    )
    return warehouse.table("fact_trips_daily").replace(fact)

"""Nearest-station search for stations, and for trip endpoints with coordinates but no station id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from spokehouse.functions.geo import is_valid_coordinate
from spokehouse.functions.keys import surrogate_key
from spokehouse.models.staging import BUSINESS_KEY, read_admitted_trips, stg_station
from spokehouse.operators.lookup import Lookup
from spokehouse.operators.nearest import (
    COORDINATE_COLUMNS,
    top_n_per_group,
    distance_sort_order,
    find_nearest_points,
)
from spokehouse.sources.inputs import TRIPS
from spokehouse.sources.scratch import materialize

NUM_NEIGHBOURS = 3
RECOVERY_RADIUS_KM = 0.2


def find_nearest_neighbours(stations: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Find the ``k`` nearest neighbours, at any distance, of each station with valid coordinates."""
    valid_stations = materialize(
        stations.filter(is_valid_coordinate(*map(col, COORDINATE_COLUMNS))).select(
            "station_id", *COORDINATE_COLUMNS
        )
    )
    # Request one extra neighbour because each station matches itself.
    nearest = find_nearest_points(
        valid_stations,
        valid_stations.withColumnRenamed("station_id", "point_id"),
        k + 1,
    )
    neighbours = valid_stations.join(nearest, COORDINATE_COLUMNS).filter(
        col("point_id") != col("station_id")
    )
    return top_n_per_group(
        neighbours, k, ["station_id"], distance_sort_order(), "neighbour_rank"
    ).select(
        "station_id",
        "neighbour_rank",
        col("point_id").alias("neighbour_id"),
        "distance_km",
    )


def _has_valid_coordinates() -> Column:
    lat, lon = map(col, COORDINATE_COLUMNS)
    return (is_valid_coordinate(lat, lon) & ((lat != 0) | (lon != 0))).eqNullSafe(True)


def recover_stations(
    trips: DataFrame, stations: DataFrame, within_km: float = RECOVERY_RADIUS_KM
) -> DataFrame:
    """Match each trip endpoint that has no station id to the nearest station within ``within_km``.

    ``status`` is NO_POSITION if the coordinates are invalid or (0, 0), otherwise MATCHED or
    NO_STATION. Each distinct position is searched once, however many trips share it.
    """
    endpoint_structs = [
        struct(
            lit(endpoint).alias("trip_end"),
            isnull(f"{endpoint}_station_id").alias("is_lost"),
            col(f"{endpoint}_lat").alias("lat"),
            col(f"{endpoint}_lng").alias("lon"),
        )
        for endpoint in ("start", "end")
    ]
    unmatched_endpoints = materialize(
        trips.filter(isnull("start_station_id") | isnull("end_station_id"))
        .select(*BUSINESS_KEY, "start_time", inline(array(*endpoint_structs)))
        .filter("is_lost")
    )
    candidates = stations.filter(_has_valid_coordinates()).select(
        col("station_id").alias("point_id"), *COORDINATE_COLUMNS
    )
    nearest = find_nearest_points(
        unmatched_endpoints.filter(_has_valid_coordinates()),
        candidates,
        within_km=within_km,
    )
    station_id = col("point_id")
    status = when(~_has_valid_coordinates(), "NO_POSITION").when(
        station_id.isNull(), "NO_STATION"
    )
    return (
        Lookup(materialize(nearest), COORDINATE_COLUMNS)
        .join(unmatched_endpoints)
        .select(
            *BUSINESS_KEY,
            "start_time",
            "trip_end",
            status.otherwise("MATCHED").alias("status"),
            station_id.alias("station_id"),
            when(station_id.isNotNull(), surrogate_key(station_id)).alias("station_sk"),
            "distance_km",
        )
    )


def run_station_nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours, as fallbacks when it is full or empty."""
    return find_nearest_neighbours(stg_station(TRIPS.read(spark, source_dir)))


def run_trips_station_recovery(
    spark: SparkSession, source_dir: str, within_km: float = RECOVERY_RADIUS_KM
) -> DataFrame:
    """Recover the station for trip endpoints that have coordinates but no station id."""
    stations = stg_station(TRIPS.read(spark, source_dir))
    return recover_stations(read_admitted_trips(spark, source_dir), stations, within_km)

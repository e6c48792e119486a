"""Upsert a batch into the dimension tables without rereading historical source rows.

Unchanged members keep their existing rows, including audit timestamps. No data is written if the
batch changes no members.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    isnull,
    lit,
    row_number,
    when,
)

from spokehouse.functions.clock import run_stamps
from spokehouse.functions.keys import UNKNOWN_ID, surrogate_key
from spokehouse.models.dimensions import (
    CITY_ATTRIBUTES,
    WEATHER_ATTRIBUTES,
    build_city_members,
    dim_city,
    dim_station,
    dim_user_type,
    dim_weather,
    is_unknown_city,
    exclude_unknown_station,
)
from spokehouse.models.staging import (
    STATION_ATTRIBUTES,
    get_latest_stations,
    extract_station_observations,
    stg_trips,
    stg_weather,
)
from spokehouse.operators.concurrency import SparkThreadPool
from spokehouse.operators.frames import cached, null_safe_equal
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.inputs import TRIPS, TRIPS_DELTA, WEATHER, WEATHER_DELTA
from spokehouse.sources.warehouse import Marks, Table, Warehouse

STATION_COLUMNS = ("station_sk", "station_id", *STATION_ATTRIBUTES, "src_load_ts_utc")
_AUDIT_COLUMNS = ("dim_load_ts_utc", "dim_load_ts_nz")


def _preserve_audit_columns(members: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``members``, keeping the existing audit timestamps on unchanged rows."""
    value_cols = [name for name in members.columns if name not in _AUDIT_COLUMNS]
    return (
        members.alias("new")
        .join(existing.alias("old"), null_safe_equal("new", "old", value_cols), "left")
        .select(
            *(f"new.{name}" for name in value_cols),
            *(
                coalesce(f"old.{name}", f"new.{name}").alias(name)
                for name in _AUDIT_COLUMNS
            ),
        )
    )


def _merge_by_key(
    existing: DataFrame, incoming: DataFrame, key: str, *order_by: Column
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, preferring the existing row on ties."""
    combined = existing.withColumn("is_incoming", lit(False)).unionByName(
        incoming.withColumn("is_incoming", lit(True))
    )
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by, "is_incoming"))
    return (
        combined.withColumn("place", rank)
        .filter(col("place") == 1)
        .select(*existing.columns)
    )


def _write_if_changed(
    table: Table, members: DataFrame, marks: Marks | None = None
) -> DataFrame:
    """Write the merged members unless the table already contains all of them."""
    if not table.exists():
        return table.replace(members, marks)
    with cached(members):
        if not members.subtract(table.read().select(*members.columns)).isEmpty():
            return table.replace(table.clustered(members), marks)
    if marks:
        table.mark(marks)
    return table.read()


def merge_stations(
    table: Table, sightings: DataFrame, run_time: datetime, marks: Marks | None = None
) -> DataFrame:
    """Upsert station observations into the station dimension, matching a full rebuild.

    An existing member represents all earlier observations of its station, so batches can be
    merged in any order and stale observations have no effect.
    """
    if not table.exists():
        return table.replace(
            dim_station(get_latest_stations(sightings), run_time), marks
        )
    existing = table.read()
    sightings = sightings.unionByName(
        exclude_unknown_station(existing).select(*sightings.columns)
    )
    members = dim_station(get_latest_stations(sightings), run_time)
    return _write_if_changed(table, _preserve_audit_columns(members, existing), marks)


def merge_user_types(table: Table, trips: DataFrame, run_time: datetime) -> DataFrame:
    """Insert new user types from cleansed trips into the user type dimension."""
    members = dim_user_type(stg_trips(trips, run_time), run_time)
    if table.exists():
        members = _merge_by_key(table.read(), members, "user_type_sk")
    return _write_if_changed(table, members)


def merge_weather(table: Table, weather: DataFrame, run_time: datetime) -> DataFrame:
    """Upsert cleansed weather into its dimension, keeping the latest row by source load time."""
    members = dim_weather(stg_weather(weather, run_time), run_time)
    if table.exists():
        latest_first = desc_nulls_last("src_load_ts_utc")
        members = _merge_by_key(table.read(), members, "weather_sk", latest_first)
    return _write_if_changed(table, members)


def merge_cities(table: Table, weather: DataFrame, run_time: datetime) -> DataFrame:
    """Upsert cleansed weather into the city dimension, so its members match a full rebuild."""
    staged = stg_weather(weather, run_time)
    if not table.exists():
        return table.replace(dim_city(staged, run_time))
    existing = table.read()
    combined = staged.unionByName(
        existing.filter(~is_unknown_city()), allowMissingColumns=True
    )
    members = build_city_members(combined).select("*", *run_stamps("dim", run_time))
    unknown = existing.filter(is_unknown_city())
    return _write_if_changed(
        table, unknown.unionByName(_preserve_audit_columns(members, existing))
    )


def merge_trip_dimensions(
    warehouse: Warehouse,
    trips: DataFrame,
    run_time: datetime,
    types_from: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Upsert cleansed trips into the station and user type dimensions and return both tables.

    If ``types_from`` is given, user types are read from it instead of ``trips``.
    """
    observations = extract_station_observations(trips)
    type_source = trips if types_from is None else types_from
    with SparkThreadPool(warehouse.spark, 2) as pool:
        station_future = pool.submit(
            merge_stations, warehouse.table("dim_station"), observations, run_time
        )
        type_future = pool.submit(
            merge_user_types, warehouse.table("dim_user_type"), type_source, run_time
        )
    return station_future.result(), type_future.result()


def _with_merge_action(
    after: DataFrame,
    before: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
    unchanged_label: str,
) -> DataFrame:
    """Add ``action``: inserted if new, updated if ``compare_cols`` differ, else the given label."""
    action = (
        when(isnull("old.dim_load_ts_utc"), "inserted")
        .when(null_safe_equal("new", "old", compare_cols), unchanged_label)
        .otherwise("updated")
    )
    return (
        after.alias("new")
        .join(before.alias("old"), null_safe_equal("new", "old", key_cols), "left")
        .select("new.*", action.alias("action"))
    )


def run_dim_station_upsert(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert new trips into ``dim_station`` and report the merge action for each station."""
    table = Warehouse(spark, target).table("dim_station")
    if not table.exists():
        merge_stations(
            table, extract_station_observations(TRIPS.read(spark, source_dir)), run_time
        )
    before = table.read()
    after = merge_stations(
        table,
        extract_station_observations(TRIPS_DELTA.read(spark, source_dir)),
        run_time,
    )
    members = exclude_unknown_station(after).select(*STATION_COLUMNS)
    return _with_merge_action(
        members, before, ["station_sk"], STATION_ATTRIBUTES, "unchanged"
    )


def run_dim_weather_upsert(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert new weather into ``dim_weather`` and report the merge action for each member."""
    table = Warehouse(spark, target).table("dim_weather")
    if not table.exists():
        merge_weather(table, WEATHER.read(spark, source_dir), run_time)
    before = table.read()
    after = merge_weather(table, WEATHER_DELTA.read(spark, source_dir), run_time)
    members = after.filter(col("weather_sk") != surrogate_key(UNKNOWN_ID)).select(
        "weather_sk", "weather_id", *WEATHER_ATTRIBUTES, "src_load_ts_utc"
    )
    return _with_merge_action(
        members, before, ["weather_sk"], ["src_load_ts_utc"], "kept"
    )


def run_dim_city_upsert(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert new weather into ``dim_city`` and report the merge action for each member."""
    table = Warehouse(spark, target).table("dim_city")
    if not table.exists():
        merge_cities(table, WEATHER.read(spark, source_dir), run_time)
    before = table.read().filter(~is_unknown_city())
    after = merge_cities(table, WEATHER_DELTA.read(spark, source_dir), run_time)
    members = after.filter(~is_unknown_city()).drop(*_AUDIT_COLUMNS)
    load_ts_cols = ["src_load_ts_utc", "src_load_ts_nz"]
    return _with_merge_action(
        members, before, ["city_id", *CITY_ATTRIBUTES], load_ts_cols, "kept"
    )


def run_dim_user_type_upsert(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert new trips into ``dim_user_type`` and report which members were inserted."""
    table = Warehouse(spark, target).table("dim_user_type")
    if not table.exists():
        merge_user_types(table, TRIPS.read(spark, source_dir), run_time)
    before = table.read()
    after = merge_user_types(table, TRIPS_DELTA.read(spark, source_dir), run_time)
    return _with_merge_action(
        after.drop(*_AUDIT_COLUMNS), before, ["user_type_sk"], ["user_type"], "kept"
    )

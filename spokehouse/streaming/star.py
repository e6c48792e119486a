"""Streaming jobs that reuse the batch models to update star schema tables as trips arrive."""

from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping

from spokehouse.functions.admission import is_first_occurrence
from spokehouse.incremental.dimensions import (
    STATION_COLUMNS,
    merge_stations,
    merge_trip_dimensions,
)
from spokehouse.models.daily import aggregate_daily_trips
from spokehouse.models.facts import fact_trip, trip_fact_table
from spokehouse.models.staging import extract_station_observations, stg_trips
from spokehouse.operators.frames import cached
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.inputs import TRIPS
from spokehouse.sources.warehouse import Marks, Warehouse
from spokehouse.streaming.feed import (
    CATCH_UP,
    TriggerConfig,
    run_foreach_batch,
    feed,
    upsert_aggregate_stream,
    read_stream,
)

_UNUSED_STRING_COLUMNS = ("error_reason", "file_name", "row_hash", "raw_record")
_UNUSED_NUMERIC_COLUMNS = ("bike_id", "row_num", "birth_year", "gender", "dup_count")

# Trip columns required by the dimensions, in addition to the load timestamp.
_FLAG_COLUMNS = ("dup_rank", "is_valid")
_START_STATION_COLUMNS = (
    "start_station_id",
    "start_station_name",
    "start_lat",
    "start_lng",
)
_END_STATION_COLUMNS = ("end_station_id", "end_station_name", "end_lat", "end_lng")
_DIMENSION_INPUT_COLUMNS = (
    *_FLAG_COLUMNS,
    *_START_STATION_COLUMNS,
    *_END_STATION_COLUMNS,
    "user_type",
)


def _merge_dimensions_in_one_scan(
    warehouse: Warehouse, trips_df: DataFrame, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Merge the distinct start stations, end stations and user types into their dimensions."""
    grouping_sets = [
        [*_FLAG_COLUMNS, *columns]
        for columns in (_START_STATION_COLUMNS, _END_STATION_COLUMNS, ["user_type"])
    ]
    members_df = trips_df.groupingSets(grouping_sets, *_DIMENSION_INPUT_COLUMNS).agg(
        F.max("load_ts").alias("load_ts"),
        (grouping("user_type") == 0).alias("is_user_type"),
    )
    with cached(members_df):
        user_types_df = members_df.filter(col("is_user_type"))
        return merge_trip_dimensions(
            warehouse, members_df, run_time, types_from=user_types_df
        )


def run_stream_fact_trip(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append incoming trips, with their dimension keys, to ``live_fact_trip``.

    On every start, all unprocessed files are first merged into the dimensions, so keys do not
    depend on how the backlog is batched. An ``availableNow`` stream reuses that merge for all its
    batches. With a trigger interval, or if there was nothing to merge, each batch merges its own
    dimension members before the key lookup.
    """
    warehouse = Warehouse(spark, target)
    fact_table = trip_fact_table(warehouse, "live_fact_trip")
    dimensions: tuple[DataFrame, DataFrame] | None = None

    def read_trip_stream(pace: TriggerConfig) -> DataFrame:
        stream_df = read_stream(spark, TRIPS, source_dir, pace)
        return stream_df.filter(is_first_occurrence()).drop(*_UNUSED_STRING_COLUMNS)

    def merge_dimensions(trips_df: DataFrame, _batch_id: int) -> None:
        nonlocal dimensions
        dimensions = _merge_dimensions_in_one_scan(
            warehouse, trips_df, pace.batch_time(run_time)
        )

    def merge_unprocessed_files() -> None:
        members_df = read_trip_stream(CATCH_UP).select(
            *_DIMENSION_INPUT_COLUMNS, "load_ts"
        )
        run_foreach_batch(
            members_df, f"{fact_table.location}/dimension-checkpoint", merge_dimensions
        )

    # An availableNow stream snapshots its file list before its first batch. Some of those files
    # may have arrived after the initial dimension merge.
    merge_late_files_once = cache(merge_unprocessed_files)

    def append_facts(trips_df: DataFrame, marks: Marks) -> None:
        merge_late_files_once()
        fact_table.append(
            fact_trip(stg_trips(trips_df, run_time), *dimensions, run_time), marks
        )

    def merge_and_append(trips_df: DataFrame, marks: Marks) -> None:
        batch_time = pace.batch_time(run_time)
        with cached(trips_df):
            stations_df, user_types_df = merge_trip_dimensions(
                warehouse, trips_df, batch_time
            )
            fact_table.append(
                fact_trip(
                    stg_trips(trips_df, batch_time),
                    stations_df,
                    user_types_df,
                    batch_time,
                ),
                marks,
            )

    merge_unprocessed_files()
    apply_batch = (
        merge_and_append if pace.interval or dimensions is None else append_facts
    )
    fact_df = feed(
        read_trip_stream(pace).drop(*_UNUSED_NUMERIC_COLUMNS),
        fact_table,
        apply_batch,
        pace,
    )
    return fact_df.drop("fact_load_ts_utc", "fact_load_ts_nz")


def run_stream_dim_station(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Upsert ``dim_station`` from incoming trips; an older load never overwrites a newer one."""
    dim_table = Warehouse(spark, target).table("dim_station")

    def merge_batch(batch_df: DataFrame, marks: Marks) -> None:
        merge_stations(dim_table, batch_df, pace.batch_time(run_time), marks)

    observations_df = extract_station_observations(
        read_stream(spark, TRIPS, source_dir, pace)
    )
    return feed(observations_df, dim_table, merge_batch, pace).select(*STATION_COLUMNS)


def run_stream_trips_daily(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Update ``live_trips_daily`` from incoming trips, restating days with late-arriving data."""
    table = Warehouse(spark, target).table("live_trips_daily")
    daily_df = aggregate_daily_trips(
        stg_trips(read_stream(spark, TRIPS, source_dir, pace))
    )
    return upsert_aggregate_stream(daily_df, table, ["trip_date"], pace)

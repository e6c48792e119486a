"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from spokehouse import settings
from spokehouse.incremental.dimensions import merge_trip_dimensions
from spokehouse.jobs import all_jobs
from spokehouse.sources.inputs import TRIPS
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.feed import STREAM_MARK, TriggerConfig, feed
from spokehouse.streaming.operations import (
    run_stream_bike_state,
    run_stream_station_windows,
)
from spokehouse.streaming.star import run_stream_fact_trip, run_stream_trips_daily
from tests.comparing import assert_matches_reference, assert_same_rows, sha256
from tests.rows import (
    TRIP_DATE,
    LOAD_TS,
    add_source_file,
    frame,
    make_trip_between,
    timestamp_at_minute,
    ride,
    trip,
    write_sources,
)
from tests.sessions import NON_UTC_TIMEZONE_CONF

TABLE_BY_JOB = {
    "stream_fact_trip": "live_fact_trip",
    "stream_dim_station": "dim_station",
    "stream_trips_daily": "live_trips_daily",
    "stream_trip_dedup": "live_trip_records",
    "stream_station_windows": "live_station_windows",
    "stream_trips_weather_join": "live_hours",
    "stream_bike_state": "live_bike_changes",
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.mark.parametrize("name", TABLE_BY_JOB)
def test_output_is_exactly_once_despite_failures_before_and_after_commit(
    spark, awkward_dir, target, stop_at, name
):
    job = all_jobs()[name]
    for failure_point in (
        {"write": 2, "published": False},
        {"write": 1, "published": True},
    ):
        stop_at(TABLE_BY_JOB[name], **failure_point)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, awkward_dir, target, pace=ONE_FILE_PER_BATCH)
    assert_matches_reference(
        job(spark, awkward_dir, target, pace=ONE_FILE_PER_BATCH), name, awkward_dir
    )


def test_late_trip_increments_count_without_changing_last_station(
    spark, tmp_path, target
):
    source_dir = str(tmp_path / "in")
    late_trip = trip(
        stop_time=trip()["stop_time"] - timedelta(days=400), end_station_id=9
    )
    for expected_count, row in enumerate([trip(), late_trip], 1):
        add_source_file(source_dir, TRIPS, [row])
        bike_state_df = run_stream_bike_state(spark, source_dir, target)
        assert_same_rows(
            bike_state_df.select("trip_count", "last_station_id"), [(expected_count, 2)]
        )


@pytest.mark.parametrize("buckets", [1, 3])
@pytest.mark.parametrize("name", ["stream_station_windows", "stream_trip_dedup"])
def test_late_trip_does_not_rewrite_other_date_partitions(
    spark, tmp_path, target, configure, name, buckets
):
    configure({settings.BUCKETS_PER_DAY_KEY: buckets})
    noon_minutes = [720 + 1440 * day for day in range(3)]
    source_dir = write_sources(
        tmp_path / "in",
        trips_clean=[ride(minute, minute + 9) for minute in noon_minutes],
    )
    table = Warehouse(spark, target).table(TABLE_BY_JOB[name])
    all_jobs()[name](spark, source_dir, target)
    folders_before = table.version().folders

    add_source_file(
        source_dir,
        TRIPS,
        [
            ride(noon_minutes[0] + 1, noon_minutes[0] + 9),
            ride(noon_minutes[0], noon_minutes[0] + 9),
        ],
    )
    assert_matches_reference(
        all_jobs()[name](spark, source_dir, target), name, source_dir
    )
    folders_after = table.version().folders
    assert [
        folders_before[day] == folders_after[day] for day in sorted(folders_after)
    ] == [False, True, True]


@pytest.mark.parametrize("pace", [ONE_FILE_PER_BATCH, TriggerConfig()])
def test_each_window_is_stored_once_across_gaps_and_day_boundaries(
    spark, tmp_path, target, as_if_large, configure, pace
):
    configure({**NON_UTC_TIMEZONE_CONF, settings.BUCKETS_PER_DAY_KEY: 2})
    rng = Random(3)
    departures = [(1, timestamp_at_minute(minute)) for minute in range(-120, 121, 5)]
    departures += [
        (rng.randrange(-1, 20), timestamp_at_minute(rng.uniform(-200, 200)))
        for _ in range(150)
    ]
    edge_case_times = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2021, 3, 14, 2, 30),
    ]
    departures += [(1, ts) for ts in [datetime(1970, 1, 1), *edge_case_times]] * 2
    trips = [
        trip(start_station_id=station, start_time=ts) for station, ts in departures
    ]
    trips += [
        trip(start_station_id=None),
        trip(start_time=None),
        trip(is_duplicate=None),
    ]
    source_dir = write_sources(tmp_path / "in", files=2, trips_clean=trips)
    run_stream_station_windows(spark, source_dir, target, pace)

    slide_duration = timedelta(minutes=15)
    windows = {}
    for station, ts in departures:
        for offset in range(4):
            window_start = (
                ts - (ts - datetime.min) % slide_duration - offset * slide_duration
            )
            windows.setdefault(
                (station, window_start, window_start + 4 * slide_duration), []
            ).append(ts)
    expected = [
        (*key, len(times), min(times), max(times)) for key, times in windows.items()
    ]
    table = Warehouse(spark, target).table("live_station_windows")
    assert_same_rows(table.read(), expected)
    assert len(table.read().inputFiles()) == len(table.version().folders)


def test_bike_state_appends_only_changed_bikes_until_compaction(
    spark, tmp_path, target
):
    source_dir = str(tmp_path / "in")
    table = Warehouse(spark, target).table("live_bike_changes")
    for batch_number, (bike_ids, expected_count) in enumerate(
        [(range(20), 20), ([0], 21), ([0], 20)], 1
    ):
        add_source_file(
            source_dir, TRIPS, [trip(bike_id=bike_id) for bike_id in bike_ids]
        )
        run_stream_bike_state(spark, source_dir, target, fold_after=2)
        assert table.read().count() == expected_count
        expected_state = [
            (0, batch_number),
            *((bike_id, 1) for bike_id in range(1, 20)),
        ]
        assert_same_rows(
            spark.table("live_bikes").select("bike_id", "trip_count"), expected_state
        )


@pytest.mark.parametrize("pace", [ONE_FILE_PER_BATCH, TriggerConfig()])
def test_surrogate_keys_after_restart_are_independent_of_batching(
    spark, tmp_path, target, pace
):
    source_dir = str(tmp_path / "in")
    for user_types in (["CUSTOMER"], ["Subscriber", "SUBSCRIBER"]):
        for user_type in user_types:
            add_source_file(source_dir, TRIPS, [trip(user_type=user_type)])
        fact_df = run_stream_fact_trip(spark, source_dir, target, pace=pace)
    expected_keys = [
        (sha256(natural_key),)
        for natural_key in ("CUSTOMER", "SUBSCRIBER", "SUBSCRIBER")
    ]
    assert_same_rows(fact_df.select("user_type_sk"), expected_keys)


def test_new_station_in_later_batch_gets_surrogate_key(spark, tmp_path, target):
    source_dir = str(tmp_path / "in")
    for station_id in (1, 9):
        add_source_file(source_dir, TRIPS, [trip(start_station_id=station_id)])
        fact_df = run_stream_fact_trip(spark, source_dir, target)
    assert_same_rows(
        fact_df.select("start_station_sk"), [(sha256("1"),), (sha256("9"),)]
    )


def test_trips_are_read_once_for_dimensions_and_once_for_fact_table(
    spark, tmp_path, monkeypatch
):
    input_row_counts = []
    merge_calls = []
    original_stop = StreamingQuery.stop

    def count_and_stop(query):
        input_row_counts.extend(
            progress.numInputRows for progress in query.recentProgress
        )
        original_stop(query)

    def spy_on_merge(*args, **kwargs):
        merge_calls.append(args)
        return merge_trip_dimensions(*args, **kwargs)

    monkeypatch.setattr(StreamingQuery, "stop", count_and_stop)
    monkeypatch.setattr("spokehouse.streaming.star.merge_trip_dimensions", spy_on_merge)
    fact_df = run_stream_fact_trip(
        spark, write_sources(tmp_path, trips_clean=[trip()] * 10)
    )
    assert (fact_df.count(), sum(input_row_counts), len(merge_calls)) == (10, 20, 1)


def test_file_arriving_after_dimension_merge_gets_surrogate_keys(
    spark, tmp_path, monkeypatch
):
    source_dir = write_sources(tmp_path, trips_clean=[trip()])

    def add_file_and_run_stream(*args):
        add_source_file(source_dir, TRIPS, [make_trip_between(8, 9, user_type="STAFF")])
        return feed(*args)

    monkeypatch.setattr("spokehouse.streaming.star.feed", add_file_and_run_stream)
    fact_df = run_stream_fact_trip(spark, source_dir)
    assert assert_matches_reference(fact_df, "stream_fact_trip", source_dir) == 2


@pytest.mark.parametrize("user_type", [" Guest ", None])
def test_dimensions_match_full_build_for_edge_case_and_duplicate_trips(
    spark, tmp_path, target, user_type
):
    trips = [
        trip(
            start_station_name="Zoo",
            load_ts=LOAD_TS - timedelta(days=1),
            user_type="Staff",
        ),
        trip(start_station_name=None, end_lat=None),
        make_trip_between(None, -1, user_type=user_type),
        make_trip_between(3, None, load_ts=None),
        make_trip_between(4, 1, is_valid=False, user_type="STAFF"),
        make_trip_between(5, 1, is_valid=None),
        make_trip_between(6, 1, dup_rank=2, user_type="COPY"),
    ]
    source_dir = write_sources(tmp_path / "in", trips_clean=trips * 2)
    fact_df = run_stream_fact_trip(spark, source_dir, target)
    assert_matches_reference(fact_df, "stream_fact_trip", source_dir)
    for name in ("dim_station", "dim_user_type"):
        assert_matches_reference(
            Warehouse(spark, target).table(name).read(), name, source_dir
        )


def test_stale_batch_is_committed_without_rewriting_dim_station(
    spark, tmp_path, target
):
    source_dir = str(tmp_path / "in")
    for age_days in (0, 9):
        add_source_file(
            source_dir, TRIPS, [trip(load_ts=LOAD_TS - timedelta(days=age_days))]
        )
        all_jobs()["stream_dim_station"](spark, source_dir, target)
    table = Warehouse(spark, target).table("dim_station")
    assert table.version().marks == {STREAM_MARK: 1} and table.unused_folders() == []


def test_stream_reads_date_partitioned_source(spark, tmp_path, target):
    frame(spark, TRIPS, [trip()]).write.partitionBy("trip_date").parquet(
        TRIPS.location(tmp_path)
    )
    daily_df = run_stream_trips_daily(spark, str(tmp_path), target)
    assert_same_rows(daily_df.select("trip_date", "trip_count"), [(TRIP_DATE, 1)])


@pytest.mark.parametrize("job", [run_stream_trips_daily, run_stream_fact_trip])
def test_stream_without_source_files_returns_empty_table(spark, tmp_path, target, job):
    (tmp_path / "trips_clean.parquet").mkdir()
    assert job(spark, str(tmp_path), target).collect() == []


def test_restart_fails_when_checkpoint_is_missing(spark, awkward_dir, target, tmp_path):
    run_stream_trips_daily(spark, awkward_dir, target, ONE_FILE_PER_BATCH)
    target_copy = shutil.copytree(
        target, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="CheckpointLost"):
        run_stream_trips_daily(spark, awkward_dir, str(target_copy))


def test_stream_with_processing_time_trigger_runs_until_stopped(
    spark, tmp_path, target
):
    source_dir = str(tmp_path / "in")
    table = Warehouse(spark, target).table("live_trips_daily")

    def wait_for_version(version_number):
        deadline = time.monotonic() + 120
        while table.version().number < version_number:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    add_source_file(source_dir, TRIPS, [trip()])
    with ThreadPoolExecutor(1) as pool:
        trigger_config = TriggerConfig(interval="1 second")
        stream_future = pool.submit(
            run_stream_trips_daily, spark, source_dir, target, trigger_config
        )
        try:
            wait_for_version(1)
            frame(spark, TRIPS, [trip()]).write.parquet(
                TRIPS.location(source_dir), "append"
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_rows(stream_future.result().select("trip_count"), [(2,)])

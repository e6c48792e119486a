"""Tests for incremental loads: changed rows, idempotency and recovery from interrupted runs."""

from datetime import date, datetime, timedelta

import pytest

from spokehouse.incremental.daily import run_trips_daily_refresh
from spokehouse.incremental.duplicates import (
    rank_duplicates,
    run_trips_rank_duplicates,
    run_weather_rank_duplicates,
)
from spokehouse.incremental.facts import run_fact_trip_append, run_fact_trip_upsert
from spokehouse.incremental.history import (
    MAX_VERSIONS_PER_PERIOD,
    run_trips_station_as_of,
    station_history,
    trips_station_as_of,
)
from spokehouse.jobs import all_jobs
from spokehouse.operators.lookup import Lookup
from spokehouse.quality.deliveries import run_trips_delivery_diff
from spokehouse.sources.inputs import TRIPS, WEATHER
from spokehouse.sources.warehouse import Warehouse
from tests.comparing import assert_matches_reference, assert_same_rows, sha256
from tests.rows import (
    TRIP_DATE,
    LOAD_TS,
    frame,
    make_trip_between,
    report,
    trip,
    write_sources,
)
from tests.sessions import SIMULATED_LARGE_DATA_CONF, NON_UTC_TIMEZONE_CONF

LATER_LOAD_TS = LOAD_TS + timedelta(days=1)
NEXT_RUN_TIME = datetime(2025, 1, 1)
JANUARY = date(2021, 1, 5)
FEBRUARY = date(2021, 2, 5)


@pytest.mark.parametrize("name", ["dim_station", "dim_weather", "dim_city"])
def test_dimension_upsert_is_idempotent(spark, sample_dir, target, name):
    job = all_jobs()[f"{name}_upsert"]
    table = Warehouse(spark, target).table(name)
    job(spark, sample_dir, target)
    merged = table.read()
    rerun_result = job(spark, sample_dir, target, NEXT_RUN_TIME)
    assert rerun_result.filter("action IN ('inserted', 'updated')").isEmpty()
    assert_same_rows(table.read(), merged)
    assert merged.filter(merged[1] == -1).count() == 1


@pytest.mark.parametrize(
    "name", ["dim_station", "dim_weather", "dim_city", "dim_user_type"]
)
def test_dimension_upsert_skips_write_when_nothing_changed(
    spark, tmp_path, target, name
):
    base_tables = {
        "trips_clean": [trip(), trip(end_lat=None)],
        "weather_clean": [report()],
    }
    source_dir = write_sources(
        tmp_path / "in",
        **base_tables,
        trips_delta=[trip(row_num=2)],
        weather_delta=[report()],
    )
    all_jobs()[f"{name}_upsert"](spark, source_dir, target)
    assert Warehouse(spark, target).table(name).version().number == 1


@pytest.mark.parametrize("published", [False, True])
@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("fact_trip_upsert", "fact_trip_keyed"),
        ("trips_daily_refresh", "trips_daily_summary"),
    ],
)
def test_interrupted_load_leaves_table_readable_and_completes_on_rerun(
    spark, tiny_dir, target, stop_at, name, table, published
):
    stop_at(table, write=2, published=published)
    with pytest.raises(RuntimeError, match="stopped"):
        all_jobs()[name](spark, tiny_dir, target)
    assert Warehouse(spark, target).table(table).read().count() > 0
    assert_matches_reference(all_jobs()[name](spark, tiny_dir, target), name, tiny_dir)


def test_append_assigns_keys_to_new_stations_and_is_idempotent(spark, tmp_path, target):
    delta = [
        trip(load_ts=LATER_LOAD_TS, start_station_id=9),
        trip(),
        trip(load_ts=None),
    ]
    source_dir = write_sources(tmp_path / "in", trips_clean=[trip()], trips_delta=delta)
    assert_same_rows(
        run_fact_trip_append(spark, source_dir, target), [(TRIP_DATE, 1, 1, 2, 2)]
    )
    assert_same_rows(
        run_fact_trip_append(spark, source_dir, target), [(TRIP_DATE, 2, 0, 3, 2)]
    )
    fact = Warehouse(spark, target).table("fact_trip").read()
    assert_same_rows(fact.select("start_station_sk"), [(sha256("1"),), (sha256("9"),)])


def test_upsert_updates_deletes_and_inserts_but_ignores_stale_changes(
    spark, tmp_path, target
):
    existing = [
        trip(row_num=1, trip_date=JANUARY),
        *(trip(row_num=n) for n in (2, 2, 3)),
    ]
    delta = [
        trip(row_num=1, trip_date=FEBRUARY, load_ts=LATER_LOAD_TS),
        trip(row_num=2, load_ts=LATER_LOAD_TS),
        trip(row_num=2, load_ts=NEXT_RUN_TIME, is_valid=False),
        trip(row_num=3, trip_date=FEBRUARY),
        trip(row_num=4, trip_date=None),
        trip(row_num=None),
    ]
    source_dir = write_sources(tmp_path / "in", trips_clean=existing, trips_delta=delta)
    for _ in range(2):
        fact = run_fact_trip_upsert(spark, source_dir, target)
        assert_same_rows(
            fact.select("row_num", "trip_date", "origin"),
            [(1, FEBRUARY, "delta"), (3, TRIP_DATE, "stored"), (4, None, "delta")],
        )
    assert Warehouse(spark, target).table("fact_trip_keyed_rejects").read().count() == 1


def test_date_correction_rewrites_only_affected_partitions(spark, tmp_path, target):
    existing = [
        trip(row_num=n, trip_date=TRIP_DATE + timedelta(days=n)) for n in range(3)
    ]
    run_fact_trip_upsert(
        spark, write_sources(tmp_path / "first", trips_clean=existing), target
    )
    table = Warehouse(spark, target).table("fact_trip_keyed")
    before = table.version().folders
    moved = existing[0] | {"trip_date": JANUARY, "load_ts": LATER_LOAD_TS}
    run_fact_trip_upsert(
        spark, write_sources(tmp_path / "next", trips_delta=[moved]), target
    )
    after = table.version().folders
    assert sorted(after) == ["20210105", "20210311", "20210312"]
    assert all(after[day] == before[day] for day in ("20210311", "20210312"))


def test_delivery_diff_matches_rows_loaded_by_upsert(spark, tmp_path):
    def make_delta_row(row_num, **overrides):
        return trip(**{"row_num": row_num, "load_ts": NEXT_RUN_TIME, **overrides})

    cases = [
        (make_delta_row(None), "unkeyed"),
        (make_delta_row(20, load_ts=None), "unkeyed"),
        (make_delta_row(21), "new"),
        (make_delta_row(21, load_ts=LATER_LOAD_TS), "stale"),
        (make_delta_row(22, is_valid=False), "rejected"),
        (make_delta_row(1), "resent"),
        (make_delta_row(2, end_lat=41.0), "corrected"),
        (make_delta_row(3, user_type="Subscriber"), "corrected"),
        (make_delta_row(4, trip_date=JANUARY), "moved"),
        (make_delta_row(5, is_duplicate=None), "cancelled"),
        (make_delta_row(6, load_ts=LOAD_TS, trip_date=JANUARY), "stale"),
    ]
    existing = [trip(row_num=n) for n in range(1, 7)]
    source_dir = write_sources(
        tmp_path, trips_clean=existing, trips_delta=[row for row, _ in cases]
    )
    diff = run_trips_delivery_diff(spark, source_dir).select(
        "row_num", "load_ts", "change"
    )
    assert_same_rows(
        diff,
        [(row["row_num"], row["load_ts"], change_type) for row, change_type in cases],
    )
    loaded = run_fact_trip_upsert(spark, source_dir).filter("origin = 'delta'")
    assert_same_rows(
        loaded.select("row_num", "src_load_ts_utc"),
        diff.filter("change IN ('new', 'resent', 'corrected', 'moved')").drop("change"),
    )


@pytest.mark.parametrize(
    ("kind", "source", "job", "row"),
    [
        ("trips", TRIPS, run_trips_rank_duplicates, trip),
        ("weather", WEATHER, run_weather_rank_duplicates, report),
    ],
    ids=["trips", "weather"],
)
def test_ranked_delta_can_be_read_as_a_source(
    spark, tmp_path, target, kind, source, job, row
):
    delta = [
        row(row_hash="old"),
        row(row_hash="new", load_ts=LATER_LOAD_TS),
        row(row_hash="new"),
    ]
    tables = {f"{kind}_clean": [row(row_hash="old")], f"{kind}_delta": delta}
    job(spark, write_sources(tmp_path / "in", **tables), target)
    ranked = source.read_from(spark, f"{target}/{kind}_ranked")
    assert ranked.schema == source.schema
    assert_same_rows(
        ranked.select("row_hash", "load_ts", "dup_count", "dup_rank"),
        [("old", LOAD_TS, 2, 2), ("new", LOAD_TS, 2, 1), ("new", LATER_LOAD_TS, 2, 2)],
    )


def test_refresh_recomputes_only_affected_days(spark, tmp_path, target, stop_at):
    next_day = TRIP_DATE + timedelta(days=1)
    existing = [
        trip(),
        trip(trip_date=next_day),
        trip(trip_date=JANUARY),
        trip(trip_date=None),
    ]
    source_dir = write_sources(
        tmp_path / "in", trips_clean=existing, weather_delta=[report()]
    )
    summary = Warehouse(spark, target).table("trips_daily_summary")
    stop_at("trips_daily_summary", write=2)
    with pytest.raises(RuntimeError, match="stopped"):
        run_trips_daily_refresh(spark, source_dir, target, LOAD_TS)
    january_partition = summary.version().folders["202101"]

    run_trips_daily_refresh(spark, source_dir, target, NEXT_RUN_TIME)
    unchanged_rows = [(day, None, LOAD_TS) for day in (next_day, JANUARY, None)]
    assert_same_rows(
        summary.read().select("trip_date", "weather_condition", "stg_load_ts_utc"),
        [(TRIP_DATE, "CLEAR", NEXT_RUN_TIME), *unchanged_rows],
    )
    assert summary.version().folders["202101"] == january_partition


def test_duplicates_across_partitions_get_consecutive_ranks(spark, as_if_large):
    existing = frame(spark, TRIPS, [trip(row_hash="hot")] * 2)
    delta = frame(
        spark, TRIPS, [trip(row_hash="hot")] * 300 + [trip()] * 2
    ).repartition(7)
    ranked = rank_duplicates(existing, delta)
    assert ranked.columns == delta.columns
    assert_same_rows(
        ranked.select("dup_count", "dup_rank", "is_duplicate"),
        [(302, rank, True) for rank in range(3, 303)] + [(1, 1, False)] * 2,
    )


def test_reverted_station_name_creates_new_version(spark):
    load_times = [LOAD_TS + timedelta(hours=10 * n) for n in range(5)]
    rows = [
        trip(start_station_name=name, load_ts=load_ts, end_station_id=None)
        for name, load_ts in zip(["Quay", "Quay", None, None, "Quay"], load_times)
    ]
    history = station_history(frame(spark, TRIPS, rows))
    assert_same_rows(
        history.select("version", "station_name", "valid_to"),
        [(1, "Quay", load_times[2]), (2, None, load_times[4]), (3, "Quay", None)],
    )


def test_as_of_join_treats_version_start_as_inclusive(spark):
    just_before = LATER_LOAD_TS - timedelta(microseconds=1)
    history_rows = [trip(), trip(start_station_name="New Quay", load_ts=LATER_LOAD_TS)]
    expected_versions = {
        LOAD_TS - timedelta(days=1): None,
        just_before: 1,
        LATER_LOAD_TS: 2,
        NEXT_RUN_TIME: 2,
        None: None,
    }
    trips = frame(
        spark,
        TRIPS,
        [trip(load_ts=load_ts, end_station_id=None) for load_ts in expected_versions],
    )
    joined = trips_station_as_of(
        trips, station_history(frame(spark, TRIPS, history_rows))
    )
    names = {None: None, 1: "Quay", 2: "New Quay"}
    assert_same_rows(
        joined.select("load_ts", "start_version", "start_station_name", "end_version"),
        [
            (load_ts, version, names[version], None)
            for load_ts, version in expected_versions.items()
        ],
    )


@pytest.fixture
def versions_per_key(monkeypatch) -> list[int]:
    """Record the row count per join key in the station version lookup table."""
    row_counts = []

    def spy_lookup(table, key):
        row_counts.extend(row["count"] for row in table.groupBy(*key).count().collect())
        return Lookup(table, key)

    monkeypatch.setattr("spokehouse.incremental.history.Lookup", spy_lookup)
    return row_counts


def test_loads_without_station_changes_share_lookup_rows(
    spark, tmp_path, versions_per_key
):
    trips = [trip(load_ts=LOAD_TS + timedelta(hours=n)) for n in range(200)]
    source_dir = write_sources(tmp_path, trips_clean=trips)
    assert_matches_reference(
        run_trips_station_as_of(spark, source_dir), "trips_station_as_of", source_dir
    )
    assert sum(versions_per_key) <= 4


@pytest.mark.parametrize("step", [timedelta(hours=1), timedelta(microseconds=1)])
def test_as_of_join_fanout_is_bounded_when_station_changes_every_load(
    spark, tmp_path, versions_per_key, step
):
    trips = [
        trip(start_station_name=f"Quay {n}", load_ts=LOAD_TS + n * step)
        for n in range(200)
    ]
    source_dir = write_sources(tmp_path, trips_clean=trips)
    assert_matches_reference(
        run_trips_station_as_of(spark, source_dir), "trips_station_as_of", source_dir
    )
    assert max(versions_per_key) <= MAX_VERSIONS_PER_PERIOD + 1


@pytest.mark.parametrize("session", [NON_UTC_TIMEZONE_CONF, SIMULATED_LARGE_DATA_CONF])
def test_edge_case_and_duplicate_trips_match_one_version_each(
    spark, tmp_path, configure, session
):
    configure(session)
    load_times = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(2021, 3, 14, 2, 30),
        NEXT_RUN_TIME,
    ]
    load_times += [datetime(2021, 1, 1) + timedelta(days=n) for n in range(40)]
    trips = [
        make_trip_between(
            *station_ids,
            load_ts=load_ts,
            start_station_name=["Quay", None, ""][n % 3],
            is_duplicate=n == 9,
        )
        for n, load_ts in enumerate(load_times)
        for station_ids in [(1, 2), (1, 2), (-1, -1), (None, 2), (3, None)]
    ]
    source_dir = write_sources(tmp_path, trips_clean=trips)
    assert_matches_reference(
        run_trips_station_as_of(spark, source_dir), "trips_station_as_of", source_dir
    )

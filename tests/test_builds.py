"""End-to-end build tests: reruns, resuming after interruption and selective refreshes."""

from datetime import date, datetime

import pytest

from spokehouse.functions.dates import CalendarBounds
from spokehouse.incremental.dimensions import run_dim_station_upsert
from spokehouse.models.calendar import generate_calendar
from spokehouse.plans.build import (
    begin_build,
    build_selected,
    build_star,
    continue_build,
    resolve_source_locations,
)
from spokehouse.plans.lineage import (
    MODELS,
    SOURCES,
    STORED_MODELS,
    get_downstream_models,
)
from spokehouse.plans.star import (
    simulate_interrupted_build,
    run_star_calendar_extend,
    run_star_refresh_downstream,
)
from spokehouse.quality.star import run_check_dangling_keys
from spokehouse.reports.ridership import run_weekly_ridership
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.warehouse import Warehouse
from spokehouse.statements import list_statement_names
from tests.comparing import assert_matches_reference, assert_same_rows, sha256
from tests.rows import report, trip, write_sources

LATER_TS = datetime(2024, 6, 1)


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, target)


def test_models_are_in_topological_order():
    available = set(SOURCES)
    for model in MODELS.values():
        assert available.issuperset(model.reads)
        available.add(model.name)


def test_downstream_models_include_transitive_dependents():
    assert get_downstream_models(["stg_station"]) == {
        "stg_station",
        "dim_station",
        "fact_trip",
    }
    assert get_downstream_models(["stg_date"]) == {
        "stg_date",
        "dim_date",
        "stg_trips_daily_weather",
    }
    with pytest.raises(ValueError, match="wether"):
        get_downstream_models(["wether"])


def test_build_is_idempotent(spark, warehouse, tiny_dir):
    for _ in range(2):
        result = build_star(
            warehouse, resolve_source_locations(tiny_dir), DEFAULT_RUN_TIME
        )
    assert result.written == set(STORED_MODELS)
    assert spark.table("stg_date").count() == spark.table("dim_date").count() == 13514
    for name in MODELS.keys() & list_statement_names():
        assert_matches_reference(spark.table(name), name, tiny_dir)


def test_resume_requires_only_target_and_skips_completed_tables(
    spark, warehouse, tiny_dir
):
    simulate_interrupted_build(
        warehouse, resolve_source_locations(tiny_dir), DEFAULT_RUN_TIME
    )
    assert warehouse.table("fact_trip").unused_folders()
    assert not warehouse.table("fact_trip").exists()
    station_version = warehouse.table("dim_station").version()

    result = continue_build(Warehouse(spark, warehouse.location), DEFAULT_RUN_TIME)
    assert result.written == {"fact_trip", "fact_trips_daily"}
    assert warehouse.table("dim_station").version() == station_version
    assert_matches_reference(result.models["fact_trip"], "fact_trip", tiny_dir)
    assert continue_build(warehouse, LATER_TS).written == set()


def test_stale_table_from_previous_build_is_not_treated_as_complete(
    warehouse, tiny_dir, stop_at
):
    locations = resolve_source_locations(tiny_dir)
    build_star(warehouse, locations, DEFAULT_RUN_TIME)
    stop_at("dim_station")
    with pytest.raises(RuntimeError, match="stopped"):
        build_star(warehouse, locations, LATER_TS)
    result = build_star(warehouse, locations, LATER_TS, changed=["dim_city"])
    assert result.written == {"dim_city", "dim_station", "fact_trip"}


def test_only_full_refresh_backfills_calendar(spark, warehouse, empty_dir):
    warehouse.table("stg_date").replace(
        generate_calendar(spark, first=date(2026, 1, 1))
    )
    locations = resolve_source_locations(empty_dir)
    assert build_star(warehouse, locations, LATER_TS).models["dim_date"].count() == 365
    # This only records the refresh as pending; the next build must run it.
    begin_build(warehouse, locations, changed=["stg_date"], full_refresh=True)
    refreshed = build_star(warehouse, locations, LATER_TS, changed=[])
    assert refreshed.models["dim_date"].count() == 13514


@pytest.mark.parametrize("kind", ["weather", "trips"])
def test_downstream_refresh_matches_full_build_with_delta(
    spark, warehouse, tiny_dir, kind
):
    run_star_refresh_downstream(
        spark,
        tiny_dir,
        warehouse.location,
        DEFAULT_RUN_TIME,
        changed_source=f"{kind}_clean",
    )
    locations = resolve_source_locations(tiny_dir)
    locations[f"{kind}_clean"].append(f"{tiny_dir}/{kind}_delta.parquet")
    rebuilt = build_star(Warehouse(spark), locations, DEFAULT_RUN_TIME)
    for name in STORED_MODELS:
        assert_same_rows(warehouse.table(name).read(), rebuilt.models[name])


def test_dangling_key_check_reads_persisted_target_tables(spark, warehouse, tmp_path):
    source_dir = write_sources(tmp_path / "sources", trips_clean=[trip()])
    build_star(warehouse, resolve_source_locations(source_dir), DEFAULT_RUN_TIME)
    station_table = warehouse.table("dim_station")
    station_table.replace(station_table.read().filter("station_id <> 2"))
    assert_same_rows(
        run_check_dangling_keys(spark, source_dir, warehouse.location),
        [("fact_trip", "end_station_sk", sha256("2"), 1)],
    )


def test_selected_fact_uses_upserted_dimension_and_reports_missing_dependency(
    spark, warehouse, tmp_path
):
    source_dir = write_sources(
        tmp_path / "in", trips_clean=[trip()], trips_delta=[trip(start_station_id=9)]
    )
    run_dim_station_upsert(spark, source_dir, warehouse.location)
    station_version = warehouse.table("dim_station").version()
    locations = resolve_source_locations(
        source_dir, trips=[f"{source_dir}/trips_delta.parquet"]
    )
    with pytest.raises(FileNotFoundError, match="fact_trip reads dim_user_type"):
        build_selected(warehouse, locations, ["fact_trip"], LATER_TS)

    models = build_selected(
        warehouse, locations, ["fact_trip", "dim_user_type"], LATER_TS
    )
    assert_same_rows(models["fact_trip"].select("start_station_sk"), [(sha256("9"),)])
    assert warehouse.table("dim_station").version() == station_version
    assert warehouse.table_names() == ["dim_station", "dim_user_type", "fact_trip"]


def test_out_of_range_trip_is_reported_with_extended_calendar(spark, tmp_path):
    day = date(2027, 5, 3)
    source_dir = write_sources(
        tmp_path,
        trips_clean=[trip(trip_date=day)],
        weather_clean=[report(weather_date=day)],
    )
    months_df = run_star_calendar_extend(spark, source_dir, run_time=LATER_TS)
    assert_same_rows(
        months_df.filter("trips_before + trips_after > 0"),
        [(2028, 2, 31, LATER_TS, 0, 1, 0, 1), (None, None, 0, None, 1, 0, 0, 0)],
    )
    assert run_weekly_ridership(spark, source_dir).count() == 0
    assert (
        run_weekly_ridership(spark, source_dir, CalendarBounds(last_day=day)).count()
        == 1
    )

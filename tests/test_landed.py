"""Tests for loading raw landing-zone lines into the fact tables. The lines are synthetic."""

import json
from datetime import timedelta

import pytest

from spokehouse.plans.build import build_star, get_latest_build_plan
from spokehouse.plans.landed import run_star_load_landed
from spokehouse.quality.marts import diff_marts
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.inputs import TRIP_LINES, WEATHER_LINES
from spokehouse.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.rows import TRIP_DATE, add_source_file, lines, report, trip, write_sources

NEXT_DAY = TRIP_DATE + timedelta(days=1)
# A next-day report that reuses the existing report's weather_id with a different description.
REPORT_LINE = json.dumps(
    {
        "time_num": report()["time_num"] + 86_400,
        "city": {"city_id": 2},
        "weather": [
            {"weather_id": 800, "weather_main": "Clear", "weather_desc": "blue"}
        ],
        "langs": [{"lang_abbr": "qaa"}, {"lang_abbr": "qab"}],
    }
)


def make_trip_line(row_num, user_type="CUSTOMER"):
    times = f"{NEXT_DAY} 08:00:00,{NEXT_DAY} 08:10:00"
    return f"1,{row_num},{times},7,Pier,,,2,Park,,,{user_type},,,600"


def assert_matches_full_build(spark, target):
    loaded = Warehouse(spark, target)
    rebuilt = Warehouse(spark)
    build_star(rebuilt, get_latest_build_plan(loaded).locations, DEFAULT_RUN_TIME)
    assert diff_marts(loaded, rebuilt).filter("removed + added > 0").collect() == []


def test_lines_are_loaded_exactly_once_across_failures_and_redelivery(
    spark, tmp_path, target, stop_at
):
    source_dir = write_sources(
        tmp_path / "in",
        trips_clean=[trip(raw_record=make_trip_line(1))],
        weather_clean=[report()],
        trip_lines=lines(
            make_trip_line(1), make_trip_line(2), make_trip_line(2), "cut off"
        ),
        weather_lines=lines(REPORT_LINE),
    )
    stop_at("fact_trips_daily", write=2)
    with pytest.raises(RuntimeError, match="stopped"):
        run_star_load_landed(spark, source_dir, target)
    fact = Warehouse(spark, target).table("fact_trip")
    files_before = fact.read().inputFiles()

    add_source_file(source_dir, TRIP_LINES, lines(make_trip_line(2), file_name="again"))
    add_source_file(source_dir, WEATHER_LINES, lines(REPORT_LINE, file_name="again"))
    daily = run_star_load_landed(spark, source_dir, target)
    counts = daily.select("trip_date", "trip_count", "fact_trip_rows")
    assert_same_rows(counts, [(TRIP_DATE, 1, 1), (NEXT_DAY, 1, 1)] * 2)
    assert sorted(fact.read().inputFiles()) == sorted(files_before)
    assert_matches_full_build(spark, target)


def test_late_arriving_user_type_rekeys_existing_trips(spark, tmp_path, target):
    raw_lines = lines(make_trip_line(2, "SUBSCRIBER"))
    existing = [trip(user_type="Subscriber")]
    run_star_load_landed(
        spark,
        write_sources(tmp_path / "in", trips_clean=existing, trip_lines=raw_lines),
        target,
    )
    assert_matches_full_build(spark, target)

"""Tests for the star schema models, one business rule per test."""

from datetime import date, datetime, timedelta

import pytest

from spokehouse.models.calendar import (
    extend_calendar,
    generate_calendar,
    run_dim_date_increment,
)
from spokehouse.models.daily import stg_trips_daily, stg_trips_daily_weather
from spokehouse.models.dimensions import (
    dim_city,
    dim_station,
    dim_user_type,
    dim_weather,
)
from spokehouse.models.facts import fact_trip, fact_trips_daily, run_fact_trip_conformed
from spokehouse.models.staging import run_stg_station, stg_station, stg_trips
from spokehouse.quality.star import find_dangling_keys
from spokehouse.sources.inputs import TRIPS
from spokehouse.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, sha256
from tests.rows import (
    TRIP_DATE,
    LOAD_TS,
    frame,
    report,
    make_staged_trips,
    make_staged_weather,
    trip,
)

LATER_LOAD_TS = LOAD_TS + timedelta(days=1)
RAIN = {"weather_id": 500, "weather_main": "Rain", "weather_desc": "light rain"}


def make_fact_trip(spark, rows):
    trips = frame(spark, TRIPS, rows)
    staged = stg_trips(trips)
    return fact_trip(staged, dim_station(stg_station(trips)), dim_user_type(staged))


def test_staging_filters_by_dup_rank_and_fact_keeps_only_valid_non_duplicates(spark):
    flags = [
        {"dup_rank": 2},
        {"dup_rank": None},
        {"is_duplicate": True},
        {"is_valid": None},
    ]
    rows = [trip(), trip(), *(trip(**flag) for flag in flags)]
    assert make_staged_trips(spark, rows).count() == 4
    assert make_fact_trip(spark, rows).count() == 2


def test_station_uses_max_values_from_latest_load(spark):
    rows = [
        trip(start_station_name="Zoo", start_lat=49.0),
        trip(
            load_ts=LATER_LOAD_TS,
            start_station_name="Abbey",
            start_lat=41.0,
            start_lng=None,
        ),
        trip(
            load_ts=LATER_LOAD_TS,
            start_station_name="Bank",
            start_lat=None,
            start_lng=None,
        ),
        trip(load_ts=None, start_station_id=9, end_station_id=None),
        trip(is_valid=False, start_station_id=8),
    ]
    stations = stg_station(frame(spark, TRIPS, rows))
    assert_same_rows(
        stations.select("station_id", "station_name", "lat", "lon"),
        [(1, "Bank", 41.0, None), (2, "Park", 40.01, -60.0), (9, None, None, None)],
    )


def test_staging_job_registers_view(spark, tiny_dir):
    assert_same_rows(
        run_stg_station(spark, tiny_dir), spark.sql("SELECT * FROM stg_station")
    )


def test_user_type_lookup_upper_cases_but_does_not_trim(spark):
    expected_user_types = {
        "customer": "CUSTOMER",
        " CUSTOMER": "UNKNOWN",
        "Subscriber": "UNKNOWN",
        "día": "DÍA",
        "DÍA ": "UNKNOWN",
        None: "UNKNOWN",
    }
    rows = [
        trip(user_type=text, tripduration_seconds=n)
        for n, text in enumerate(expected_user_types)
    ]
    assert_same_rows(
        make_fact_trip(spark, rows).select("tripduration_sec", "user_type_sk"),
        enumerate(map(sha256, expected_user_types.values())),
    )


@pytest.mark.parametrize(
    ("station_id", "keys"), [(None, ["-1"]), (-1, ["-1", "UNKNOWN"])]
)
def test_null_station_uses_default_key_and_minus_one_matches_two_members(
    spark, station_id, keys
):
    fact = make_fact_trip(spark, [trip(start_station_id=station_id)])
    assert_same_rows(fact.select("start_station_sk"), [(sha256(key),) for key in keys])


def test_conformed_fact_has_referential_integrity(spark, awkward_dir, target):
    fact = run_fact_trip_conformed(spark, awkward_dir, target)
    warehouse = Warehouse(spark, target)
    stations = warehouse.table("dim_station").read().select("station_sk")
    dimension_keys = {
        "date_key": warehouse.table("dim_date_conformed").read().select("date_key"),
        "start_station_sk": stations,
        "end_station_sk": stations,
        "user_type_sk": warehouse.table("dim_user_type").read().select("user_type_sk"),
    }
    assert find_dangling_keys(fact, dimension_keys).collect() == []
    assert not fact.filter("date_key = -1").isEmpty()


def test_city_with_changed_attributes_has_duplicate_surrogate_key(spark):
    rows = [
        report(city_zoom=5),
        report(city_zoom=6, is_valid=False),
        report(city_id=None),
    ]
    assert_same_rows(
        dim_city(make_staged_weather(spark, rows)).select(
            "city_sk", "city_name", "city_zoom"
        ),
        [
            (sha256("1"), "Port", 5),
            (sha256("1"), "Port", 6),
            (sha256("-1"), "Unknown", None),
        ],
    )


@pytest.mark.parametrize(
    ("rival", "icon"),
    [
        ({"weather_icon": "00", "load_ts": LATER_LOAD_TS}, "00"),
        ({"weather_icon": "00", "load_ts": None}, "00"),
        ({"weather_icon": "00"}, "01d"),
        ({"weather_icon": None}, None),
    ],
)
def test_dim_weather_selects_latest_icon_with_nulls_first(spark, rival, icon):
    members = dim_weather(make_staged_weather(spark, [report(), report(**rival)]))
    assert_same_rows(
        members.select("weather_id", "weather_icon"), [(-1, None), (800, icon)]
    )


def test_daily_models_fan_out_by_condition_and_dimension_member(spark):
    no_weather_day = TRIP_DATE + timedelta(days=1)
    trips = make_staged_trips(spark, [trip(), trip(), trip(trip_date=no_weather_day)])
    reports = [
        report(),
        report(**RAIN),
        report(**{**RAIN, "weather_desc": "heavy rain"}),
    ]
    weather = make_staged_weather(
        spark, [*reports, report(is_valid=False, temp_k=400.0)]
    )

    daily = stg_trips_daily(trips, weather)
    assert_same_rows(
        daily.select("trip_date", "weather_condition", "trip_count", "avg_temp_k"),
        [
            (TRIP_DATE, "CLEAR", 2, 280.0),
            (TRIP_DATE, "RAIN", 2, 280.0),
            (no_weather_day, None, 1, None),
        ],
    )
    by_condition = stg_trips_daily_weather(daily, weather, generate_calendar(spark))
    assert_same_rows(
        by_condition.select("date_weather_sk", "avg_temp_k"),
        [(sha256("2021-03-10|Clear"), 340.0), (sha256("2021-03-10|Rain"), 280.0)] * 2,
    )
    natural_keys = [
        "800|Clear|open sky",
        "500|Rain|light rain",
        "500|Rain|heavy rain",
        "-1",
    ]
    assert_same_rows(
        fact_trips_daily(daily, dim_weather(weather)).select("weather_sk"),
        [(sha256(key),) for key in natural_keys],
    )


def test_calendar_attributes_on_boundary_dates(spark):
    days = {row.date_day: row for row in generate_calendar(spark).collect()}
    assert (len(days), min(days), max(days)) == (
        13514,
        date(1990, 1, 1),
        date(2026, 12, 31),
    )
    leap_day = days[date(2024, 2, 29)]
    assert (leap_day.date_key, leap_day.day_name) == (20240229, "Thursday")
    assert leap_day.is_month_end
    assert days[date(2024, 3, 31)].is_fiscal_year_end
    assert days[date(2024, 4, 1)].is_fiscal_year_start
    assert days[date(2021, 1, 1)].week_of_year == 53
    assert days[date(2020, 1, 1)].week_start_date == date(2019, 12, 30)


def test_extend_calendar_appends_only_after_max_date(spark, target):
    table = Warehouse(spark, target).table("days")
    extend_calendar(
        table, generate_calendar(spark, LOAD_TS, date(2020, 1, 3), date(2020, 1, 3))
    )
    wider_calendar = generate_calendar(
        spark, LATER_LOAD_TS, date(2020, 1, 1), date(2020, 1, 4)
    )
    assert_same_rows(
        extend_calendar(table, wider_calendar).select("date_key", "dw_load_ts"),
        [(20200103, LOAD_TS), (20200104, LATER_LOAD_TS)],
    )


def test_dim_date_increment_is_idempotent(spark, tiny_dir, target):
    first_result = run_dim_date_increment(spark, tiny_dir, target)
    assert_same_rows(
        run_dim_date_increment(spark, tiny_dir, target, datetime(2025, 1, 1)),
        first_result,
    )

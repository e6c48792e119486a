"""Test report edge cases on inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

from spokehouse.models.dimensions import dim_city
from spokehouse.reports import fleet, ridership, routes
from spokehouse.reports.local_weather import station_local_weather
from spokehouse.reports.stations import run_top_stations_monthly, station_daily_flow
from spokehouse.reports.weather_effects import compute_weather_correlation
from spokehouse.reports.weather_series import (
    join_weather_as_of,
    interpolate_hourly_weather,
)
from tests.comparing import assert_same_rows
from tests.rows import (
    TRIP_DATE,
    make_trip_between,
    timestamp_at_minute,
    report,
    ride,
    create_df_from_columns,
    make_staged_trips,
    make_staged_weather,
    trip,
    write_sources,
)

EIGHT_AM_EPOCH_SECONDS = report()["time_num"]
TIME_EPSILON = 0.001


def test_as_of_join_matches_weather_up_to_three_hours_old_inclusive(spark):
    expected_by_start = {
        480 - TIME_EPSILON: None,
        480: timestamp_at_minute(480),
        660: timestamp_at_minute(480),
        660 + TIME_EPSILON: None,
    }
    trips_df = make_staged_trips(
        spark, [ride(start, 700) for start in expected_by_start]
    )
    assert_same_rows(
        join_weather_as_of(trips_df, make_staged_weather(spark, [report()]))[
            "start_time", "weather_time"
        ],
        [
            (timestamp_at_minute(start), weather_time)
            for start, weather_time in expected_by_start.items()
        ],
    )


def test_hourly_weather_interpolates_gaps_up_to_24_hours(spark):
    readings = [(0, 270.0), (0, 270.0), (24, 294.0), (49, 280.0)]
    rows = [
        report(time_num=EIGHT_AM_EPOCH_SECONDS + 3600 * hour, temp_k=temp_k)
        for hour, temp_k in readings
    ]
    assert_same_rows(
        interpolate_hourly_weather(make_staged_weather(spark, rows)).select(
            "temp_k", "observations"
        ),
        [
            (270.0, 1),
            (294.0, 1),
            (280.0, 1),
            *((270.0 + hour, 0) for hour in range(1, 24)),
        ],
    )


def test_constant_measure_has_null_correlation_despite_floating_point_error(spark):
    days = [TRIP_DATE + timedelta(weeks=n) for n in range(1, 4) for _ in range(n)]
    trips_df = make_staged_trips(spark, [trip(trip_date=day) for day in days])
    weather_df = make_staged_weather(
        spark, [report(weather_date=day, wind_speed=0.1) for day in days]
    )
    result_df = compute_weather_correlation(trips_df, weather_df).filter(
        "measure = 'wind_speed'"
    )
    assert_same_rows(result_df, [("wind_speed", False, 3, None, None)])


def test_station_flow_nets_simultaneous_arrivals_and_departures(spark):
    rows = [ride(0, 70), ride(70, 80, start_station_id=2, end_station_id=None)]
    assert_same_rows(
        station_daily_flow(make_staged_trips(spark, rows)),
        [(1, TRIP_DATE, 1, 0, -1, -1, 0), (2, TRIP_DATE, 1, 1, 0, 0, 0)],
    )


def test_utilization_splits_at_month_boundaries_and_counts_overlaps_once(spark):
    april_start = datetime(2021, 4, 1)
    second = timedelta(seconds=1)
    rows = [
        trip(
            start_time=april_start - before * second,
            stop_time=april_start + after * second,
        )
        for before, after in [(60, 30), (100, 0), (10, -5)]
    ]
    utilization_df = fleet.bike_utilization(make_staged_trips(spark, rows))
    assert_same_rows(
        utilization_df.select("month_start", "trip_count", "busy_seconds"),
        [(date(2021, 3, 1), 3, 100), (date(2021, 4, 1), 1, 30)],
    )


def test_trip_chain_splits_only_when_gap_since_latest_stop_exceeds_threshold(spark):
    rows = [ride(0, 100), ride(20, 30), ride(115, 120), ride(135 + TIME_EPSILON, 140)]
    assert_same_rows(
        fleet.bike_trip_chains(make_staged_trips(spark, rows))[
            "chain_num", "chain_end", "trip_count"
        ],
        [(1, timestamp_at_minute(120), 3), (2, timestamp_at_minute(140), 1)],
    )


def test_relocations_are_counted_between_duplicate_zero_duration_trips(spark):
    rows = [*[ride(0, 0)] * 3, ride(3000, 3010)]
    assert_same_rows(
        fleet.bike_relocations(make_staged_trips(spark, rows)), [(2, 1, 3, 1, 60_000.0)]
    )


def test_peak_concurrency_at_midnight_includes_trips_from_previous_day(spark):
    rows = [ride(1430, 1450), ride(1435, 1450), ride(1450, 1460)]
    assert_same_rows(
        fleet.compute_peak_concurrent_trips(make_staged_trips(spark, rows)),
        [
            (TRIP_DATE, 2, 2, timestamp_at_minute(1435)),
            (TRIP_DATE + timedelta(days=1), 1, 2, timestamp_at_minute(1440)),
        ],
    )


def test_fiscal_rollup_starts_year_in_april_and_counts_distinct_bikes(spark):
    days = [date(2021, 3, 31), date(2021, 4, 1), date(2021, 5, 1), date(1970, 1, 1)]
    rollup_df = ridership.fiscal_rollup(
        make_staged_trips(spark, [trip(trip_date=day) for day in days])
    )
    assert_same_rows(
        rollup_df.filter("grain IN ('year', 'total')")[
            "fiscal_year", "trip_count", "active_bikes"
        ],
        [(2021, 1, 1), (2022, 2, 1), (None, 3, 1)],
    )


def test_weekly_ridership_compares_with_exactly_1_and_52_weeks_earlier(spark):
    monday = date(2021, 3, 8)
    days = [monday + timedelta(days=n) for n in (0, 6, -14, -364, -363)]
    trips_df = make_staged_trips(
        spark, [*(trip(trip_date=day) for day in days), trip(user_type=" ")]
    )
    assert_same_rows(
        ridership.weekly_ridership(trips_df).filter(f"week_start_date = '{monday}'"),
        [
            (monday, 10, "CUSTOMER", 2, 1, 2 / 3, 0, 2),
            (monday, 10, "UNKNOWN", 1, 0, 1 / 3, 0, 0),
        ],
    )


def test_daily_trend_zero_fills_missing_days_and_resets_fiscal_ytd_in_april(spark):
    days = [date(2021, 3, 30)] * 4 + [date(2021, 4, 1)] * 2
    trend_df = ridership.compute_daily_ridership_trend(
        make_staged_trips(spark, [trip(trip_date=d) for d in days])
    )
    assert_same_rows(
        trend_df["trip_count", "avg_7d", "fiscal_ytd_trips"],
        [(4, 4.0, 4), (0, 2.0, 4), (2, 2.0, 2)],
    )


def test_route_matrix_includes_reverse_trip_counts(spark):
    rows = [
        make_trip_between(1, 2, tripduration_seconds=n) for n in (100, 200, 900)
    ] + [make_trip_between(2, 1), make_trip_between(2, 3)]
    matrix_df = routes.route_matrix(
        make_staged_trips(spark, [*rows, make_trip_between(1, None)])
    )
    assert_same_rows(
        matrix_df[
            "start_station_id",
            "end_station_id",
            "trip_count",
            "median_duration_sec",
            "reverse_trips",
        ],
        [(1, 2, 3, 200.0, 1), (2, 1, 1, 600.0, 3), (2, 3, 1, 600.0, 0)],
    )


def test_top_stations_include_prior_month_rank(spark, tmp_path):
    february_trips = [
        make_trip_between(station, 9, trip_date=date(2021, 2, 1))
        for station in (1, 1, 2)
    ]
    march_trips = [make_trip_between(station, 9) for station in (2, 2, 2, 3, 3, 1)]
    top_stations_df = run_top_stations_monthly(
        spark, write_sources(tmp_path, trips_clean=february_trips + march_trips)
    )
    assert_same_rows(
        top_stations_df.filter("month_start = '2021-03-01'")[
            "station_id", "station_rank", "prior_rank"
        ],
        [(2, 1, 2), (3, 2, None), (1, 3, 1)],
    )


def test_station_local_weather_uses_only_nearest_city(spark):
    def make_city_report(city_id, lat, **overrides):
        return report(city_id=city_id, city_lat=lat, city_lon=0.0, **overrides)

    reports = [
        make_city_report(1, 10.0),
        make_city_report(2, 50.0, weather_date=date(2021, 1, 1)),
        make_city_report(3, 21.0, is_valid=False),
    ]
    weather_df = make_staged_weather(spark, reports)
    stations_df = create_df_from_columns(
        spark, station_id=[1, 2, 3], lat=[20.0, 40.0, None], lon=[0.0] * 3
    )
    trips_df = make_staged_trips(
        spark, [make_trip_between(station, None) for station in (1, 1, 2, 3)]
    )
    result_df = station_local_weather(
        trips_df, weather_df.filter("is_valid"), stations_df, dim_city(weather_df)
    )
    assert_same_rows(
        result_df[
            "station_id", "departures", "city_id", "weather_condition", "avg_temp_k"
        ],
        [
            (1, 2, 1, "Clear", 280.0),
            (2, 1, 2, "Unknown", None),
            (3, 1, -1, "Unknown", None),
        ],
    )

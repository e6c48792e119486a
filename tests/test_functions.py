"""Tests for column expressions against known expected values."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit, struct

from spokehouse.functions import clock, dates, geo, keys, weather
from tests.comparing import sha256
from tests.sessions import NON_UTC_TIMEZONE_CONF


@pytest.fixture
def value_of(spark, configure):
    configure(NON_UTC_TIMEZONE_CONF)
    return lambda column: spark.range(1, numPartitions=1).select(column).first()[0]


@pytest.mark.parametrize(
    ("utc", "new_zealand"),
    [
        (datetime(2024, 1, 1), datetime(2024, 1, 1, 13)),
        (datetime(2024, 7, 1), datetime(2024, 7, 1, 12)),
        (datetime(2021, 4, 3, 13, 45), datetime(2021, 4, 4, 2, 45)),
        (datetime(2021, 4, 3, 14, 15), datetime(2021, 4, 4, 2, 15)),
        (
            datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2))),
            datetime(2024, 1, 1, 13),
        ),
    ],
)
def test_to_nz_handles_daylight_saving_time(value_of, utc, new_zealand):
    assert value_of(clock.to_nz(clock.utc_literal(utc))) == new_zealand


@pytest.mark.parametrize(
    ("moment", "seconds"),
    [
        (datetime(1969, 12, 31, 23, 59, 59, 500_000), -1),
        (datetime(2024, 3, 10, 2, 10, 0, 999_999), 1_710_036_600),
        (datetime.max, 253_402_300_799),
    ],
)
def test_epoch_seconds_ignores_session_timezone_and_floors_fractions(
    value_of, moment, seconds
):
    assert value_of(clock.epoch_seconds(clock.utc_literal(moment))) == seconds
    assert value_of(clock.from_epoch_seconds(lit(seconds))) == moment.replace(
        microsecond=0
    )


def test_out_of_range_epoch_seconds_return_null(value_of):
    assert (
        value_of(clock.hour_start(clock.epoch_hour_from_seconds(lit(2**63 - 1))))
        is None
    )


@pytest.mark.parametrize(
    ("day", "fiscal"),
    [
        (date(2024, 3, 31), (2024, 4, 12, date(2023, 4, 1))),
        (date(2024, 4, 1), (2025, 1, 1, date(2024, 4, 1))),
        (date(2024, 5, 31), (2025, 1, 2, date(2024, 4, 1))),
        (date(2024, 12, 31), (2025, 3, 9, date(2024, 4, 1))),
    ],
)
def test_fiscal_year_starts_in_april_and_is_labelled_by_end_year(value_of, day, fiscal):
    funcs = (
        dates.fiscal_year,
        dates.fiscal_quarter,
        dates.fiscal_month,
        dates.fiscal_year_start,
    )
    assert tuple(value_of(struct(*(func(lit(day)) for func in funcs)))) == fiscal


@pytest.mark.parametrize(
    ("coordinates", "km"),
    [
        ((0, 0, 1, 0), 111.195),
        ((0, 179.5, 0, -179.5), 111.195),
        ((39.4, -61.3, 39.4, -61.3), 0),
        ((39.412731, -61.342349, -39.412731, 118.657651), 20015.087),
        ((100, 0, 80, 180), 0),
        ((None, 0, 1, 0), None),
    ],
)
def test_distance_km_handles_edge_case_coordinates(value_of, coordinates, km):
    columns = [lit(degrees).cast("double") for degrees in coordinates]
    assert value_of(geo.distance_km(*columns)) == pytest.approx(km, abs=0.001)


def test_surrogate_key_is_sha256_of_concatenated_values(value_of):
    assert value_of(keys.surrogate_key(500, lit(None), "día")) == sha256("500||día")


@pytest.mark.parametrize(
    ("group", "description", "condition"),
    [
        ("RAIN", None, "Rain"),
        ("Drizzle", "fine drizzle", "Rain"),
        ("Drizzle", None, "Clear"),
        ("Snow", "snow grains", "Rain"),
        ("Clouds", "Snow showers", "Snow"),
        (None, "few clouds", "Clouds"),
        ("Mist", "mist", "Clear"),
        (None, None, "Clear"),
    ],
)
def test_weather_condition_returns_most_severe_match(
    value_of, group, description, condition
):
    columns = [lit(text).cast("string") for text in (group, description)]
    assert value_of(weather.weather_condition(*columns)) == condition

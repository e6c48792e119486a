"""Generate small source tables that cover edge cases. All test data is synthetic.

Values are drawn from short lists so that ties, duplicates and hot keys are common. Any value may
be null.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.rows import lines, report, trip

EPOCH = datetime(1970, 1, 1)

# Timestamps near day, month and fiscal year boundaries, a daylight saving gap, and the epoch.
BASE_TIMESTAMPS = [
    datetime(2020, 3, 8, 1),
    datetime(2020, 3, 31, 22),
    datetime(2021, 2, 20, 9),
    datetime(2021, 2, 28, 23),
    datetime(2021, 3, 14, 1, 30),
    datetime(2021, 3, 31, 23),
    datetime(1969, 12, 31, 23),
]

# The first two are 30 minutes apart, but the end of DST reverses their order in New Zealand time.
LOAD_TIMES = [
    datetime(2021, 4, 3, 13, 45),
    datetime(2021, 4, 3, 14, 15),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 3, 1, 11),
    datetime(2020, 4, 1, 0, 0, 0, 1),
]
NEXT_LOAD_TIMES = [*LOAD_TIMES[:3], datetime(2021, 5, 1), datetime(2021, 5, 2)]

USER_TYPES = [
    "Subscriber",
    "Customer",
    "CUSTOMER",
    " CUSTOMER",
    "",
    "  ",
    "Staff\t",
    "día",
    "DÍA",
]
WEATHER_CONDITIONS = [
    (800, "Clear", "open sky"),
    (500, "Rain", "light rain"),
    (500, "Rain", "LIGHT RAIN AND SNOW"),
    (300, "Drizzle", "fine drizzle"),
    (300, "Drizzle", None),
    (300, "Drizzle", ""),
    (600, "Snow", "snow grains"),
    (601, None, "Snow"),
    (801, "CLOUDS", "a|b"),
    (801, "CLOUDS|a", "b"),
    (-1, "Mist", "mist"),
]

TRIP_LINE = '7,1,2021-06-01 08:00:00,2021-06-01 08:10:00,1,"Quay, ""Old""",40.5,-60,2,Park,,,,1990,1,600'
TRIP_LINES = [
    TRIP_LINE,
    TRIP_LINE,
    None,
    "",
    "bike_id,row_num",
    "," * 15,
    TRIP_LINE[:50],
    TRIP_LINE + ",extra",
    TRIP_LINE.replace(",", ";"),
    TRIP_LINE.replace("Park", "ø" * 20_000),
    TRIP_LINE.replace("Park", 'Pa"rk'),
    TRIP_LINE.replace("08:10:00", "07:59:59"),
    TRIP_LINE.replace("2021-06-01 08:00:00", "2021-03-14 02:30:00"),
    TRIP_LINE.replace("06-01 08:00", "02-30 08:00"),
    TRIP_LINE.replace(",600", ",3000000000"),
    TRIP_LINE.replace("40.5", "NaN"),
]

WEATHER_DOCUMENT = {
    "time_num": 1622505600,
    "city": {"city_id": 1, "city_name": 'Ü "7": 1', "city_lat": 39.25, "city_zoom": 5},
    "weather": [{"weather_id": 500, "weather_main": "Rain"}, {"weather_id": 701}],
    "main": {"temp_k": 290, "wind_speed": 1.5e-7},
    "langs": [{"lang_abbr": "qaa"}, None, {"lang_value": "x\\"}],
}
WEATHER_LINES = [
    *(
        json.dumps({**WEATHER_DOCUMENT, **overrides})
        for overrides in (
            {},
            {"langs": []},
            {"langs": 3, "weather": {}},
            {"city": None},
            {"city": "Port"},
            {"city": {"city_id": 1, "city_zoom": 2**40}},
            {"time_num": -1},
            {"time_num": "1622505600"},
            {"time_num": 1.5},
            {"main": {"temp_k": True}},
            {
                "a 1.b": {
                    "level2": [1, "x", [False, {"deep": -0.5}], None, {}],
                    "": "y" * 20_000,
                }
            },
        )
    ),
    None,
    "",
    "{}",
    "null",
    "[]",
    '"{}"',
    "feed unavailable",
    json.dumps([WEATHER_DOCUMENT]),
    json.dumps(WEATHER_DOCUMENT)[:60],
    json.dumps(WEATHER_DOCUMENT) + "}",
    json.dumps(WEATHER_DOCUMENT) * 2,
    "  " + json.dumps(WEATHER_DOCUMENT, indent=1, ensure_ascii=False) + " ",
    '{"time_num": 1.5.3}',
    "{'time_num': 1}",
]


def _random_timestamp(rng: Random) -> datetime:
    offset = timedelta(
        days=rng.choice([0, 0, 0, 1, 2, 7]),
        minutes=5 * rng.randrange(60),
        microseconds=rng.choice([0, 0, 0, 1, 500_000]),
    )
    return rng.choice(BASE_TIMESTAMPS) + offset


def _random_cleansing_fields(rng: Random, load_times: list[datetime]) -> dict:
    return {
        "is_valid": rng.random() < 0.92,
        "is_duplicate": rng.random() < 0.05,
        "dup_rank": rng.choice([1] * 12 + [0, 2]),
        "dup_count": rng.choice([1, 1, 1, 2]),
        "load_ts": rng.choice(load_times),
        "file_name": rng.choice(["a", "B", "é", ""]),
        "row_hash": rng.choice(
            ["hot", str(rng.randrange(900)), str(rng.randrange(900))]
        ),
    }


def _random_station_fields(rng: Random, prefix: str, num_stations: int) -> dict:
    station_id = rng.choice(
        [1, rng.randrange(-1, num_stations), rng.randrange(-1, num_stations)]
    )
    default_coords = (40 + station_id / 97, -60 + station_id % 5 / 89)
    lat, lng = {3: (0.0, 0.0), 4: (0.0, -0.0), 5: (-40.0, 120.0), 6: (95.0, 0.0)}.get(
        station_id, default_coords
    )
    return {
        f"{prefix}_station_id": station_id,
        f"{prefix}_station_name": rng.choice(["Quay"] * 20 + ["quay ", "Łan", ""]),
        f"{prefix}_lat": lat,
        f"{prefix}_lng": lng,
    }


def _random_trip(rng: Random, load_times: list[datetime], num_stations: int) -> dict:
    start = _random_timestamp(rng)
    seconds = rng.choice([300, 300, 600, 900, 1200, rng.randrange(900), 0, -60, 0.25])
    if rng.random() < 0.01:
        seconds = 40 * 86_400
    return trip(
        bike_id=rng.choice([1, rng.randrange(40), rng.randrange(40)]),
        row_num=rng.randrange(30),
        trip_date=rng.choice([start.date()] * 30 + [date(2038, 1, 19)]),
        start_time=start,
        stop_time=start + timedelta(seconds=seconds),
        user_type=rng.choice(USER_TYPES),
        birth_year=rng.choice([1888, 1921, 1922, 1990, 2021, 2031, -(2**31)]),
        gender=rng.randrange(3),
        tripduration_seconds=rng.choice(
            [int(seconds)] * 30 + [int(seconds) + 2, 2**31 - 1]
        ),
        duration_seconds_calc=int(seconds) + rng.choice([0, 0, 1]),
        **_random_station_fields(rng, "start", num_stations),
        **_random_station_fields(rng, "end", num_stations),
        **_random_cleansing_fields(rng, load_times),
    )


def _random_weather_report(
    rng: Random, load_times: list[datetime], num_cities: int
) -> dict:
    observed_at = _random_timestamp(rng)
    code, group, description = rng.choice(WEATHER_CONDITIONS)
    return report(
        city_id=rng.choice([1, rng.randrange(-1, num_cities)]),
        city_name=rng.choice(["Port"] * 9 + ["port"]),
        weather_id=code + rng.choice([0] * 30 + [num_cities]),
        weather_date=observed_at.date(),
        time_num=(observed_at - EPOCH) // timedelta(seconds=1),
        weather_main=group,
        weather_desc=description,
        weather_icon=rng.choice(["01d", "01n"]),
        temp_k=rng.uniform(265, 300),
        humidity_pct=float(rng.randrange(100)),
        cloud_pct=float(rng.randrange(100)),
        wind_speed=rng.uniform(0, 9),
        raw_record=rng.choice(WEATHER_LINES),
        **_random_cleansing_fields(rng, load_times),
    )


def _inject_nulls_and_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    with_nulls = [
        {k: None if rng.random() < 0.03 else v for k, v in row.items()} for row in rows
    ]
    return with_nulls + rng.choices(with_nulls[:8], k=len(with_nulls) // 5)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows for every source table, keyed by table name."""
    rng = Random(seed)
    calendar_dates = [
        date(1985, 12, 31),
        date(2011, 12, 30),
        date(2024, 2, 29),
        date(2025, 12, 28),
    ]
    return {
        "trips_clean": _inject_nulls_and_duplicates(
            rng, [_random_trip(rng, LOAD_TIMES, 30) for _ in range(1200)]
        ),
        "trips_delta": _inject_nulls_and_duplicates(
            rng, [_random_trip(rng, NEXT_LOAD_TIMES, 35) for _ in range(200)]
        ),
        "weather_clean": _inject_nulls_and_duplicates(
            rng, [_random_weather_report(rng, LOAD_TIMES, 4) for _ in range(200)]
        ),
        "weather_delta": _inject_nulls_and_duplicates(
            rng, [_random_weather_report(rng, NEXT_LOAD_TIMES, 6) for _ in range(25)]
        ),
        "trip_lines": lines(*TRIP_LINES) * 2,
        "weather_lines": lines(*WEATHER_LINES) * 2,
        "calendar_state": [
            {"date_day": day, "dw_load_ts": EPOCH} for day in calendar_dates
        ],
    }

"""Tests for parsing and ingesting raw landing-zone lines. The malformed lines are synthetic."""

import csv
import io
import json
from random import Random

import pytest
from pyspark.sql.functions import regexp_replace

from spokehouse.ingest.trip_files import parse_trip_lines, run_trip_files_ingest
from spokehouse.ingest.weather_files import (
    parse_weather_lines,
    run_weather_files_ingest,
)
from spokehouse.sources.inputs import TRIP_LINES, WEATHER_LINES
from spokehouse.sources.warehouse import Warehouse
from tests.awkward import TRIP_LINE, WEATHER_DOCUMENT
from tests.comparing import assert_same_rows
from tests.rows import add_source_file, frame, lines

WEATHER_LINE = '{"time_num": 86400, "city": {"city_id": 1, "city_zoom": 5}}'


def make_weather_line_with_fields(fields: str) -> str:
    return f"{{{fields}, {WEATHER_LINE[1:]}"


def test_trip_lines_get_first_matching_error_reason(spark):
    expected_errors = {
        TRIP_LINE: None,
        TRIP_LINE.replace("1990", '"1990"'): None,
        TRIP_LINE.replace("1990", '""'): None,
        TRIP_LINE.replace("Park", '"' + 'a,""' * 50_000 + '"'): None,
        TRIP_LINE.replace("08:10:00", "07:00:00"): "STOP_BEFORE_START",
        TRIP_LINE.replace("08:10:00", "07:00:00")[1:]: "MISSING_VALUE",
        TRIP_LINE.replace("08:10:00", "24:00:00"): "MALFORMED",
        TRIP_LINE.replace("08:10:00", "8:10:00"): "MALFORMED",
        TRIP_LINE.replace("1990", " 1990"): "MALFORMED",
        TRIP_LINE.replace("1990", "1990.5"): "MALFORMED",
        TRIP_LINE.replace("40.5", "4e1"): "MALFORMED",
        TRIP_LINE.replace("40.5", "9" * 400): "MALFORMED",
        TRIP_LINE.replace("Park", '"Park"s'): "MALFORMED",
        TRIP_LINE.replace("Park", "Pa\uffffrk"): None,
        TRIP_LINE + "\n": "MALFORMED",
        " ": "MALFORMED",
    }
    raw_lines = frame(
        spark, TRIP_LINES, lines(*expected_errors, None, "", "bike_id,row_num")
    )
    parsed = parse_trip_lines(raw_lines)
    assert_same_rows(
        parsed.select("raw_record", "error_reason"), expected_errors.items()
    )
    first_row = parsed.filter("line_num = 1").first()
    assert (first_row.start_station_name, first_row.user_type) == ('Quay, "Old"', None)


def test_arbitrary_station_names_round_trip_through_csv(spark):
    rng = Random(2)
    alphabet = "a ,\"\\#'\t\r\nø🚲\uffff"
    names = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(2000)]

    def to_csv_line(name):
        buffer = io.StringIO()
        csv.writer(buffer).writerow([7, *[None] * 4, name, *[None] * 10])
        return buffer.getvalue().removesuffix("\r\n")

    raw_lines = lines(*map(to_csv_line, names), "7,,,,,a\rb\nc,,,,,,,,,,")
    parsed = parse_trip_lines(frame(spark, TRIP_LINES, raw_lines))
    assert_same_rows(
        parsed["line_num", "start_station_name"], enumerate([*names, "a\rb\nc"], 1)
    )


def test_weather_lines_get_first_matching_error_reason(spark):
    expected_errors = {
        WEATHER_LINE: None,
        WEATHER_LINE.replace("5", "5.0"): None,
        WEATHER_LINE.replace("5", "null"): None,
        WEATHER_LINE.replace("city_id", "City_Id"): "MISSING_VALUE",
        WEATHER_LINE.replace("5", '"5"'): "MALFORMED",
        WEATHER_LINE.replace("5", "5.5"): "MALFORMED",
        WEATHER_LINE.replace("5", "[5]"): "MALFORMED",
        WEATHER_LINE.replace('"city_zoom": 5', '"city_lat": 1e999'): "MALFORMED",
        WEATHER_LINE.replace("86400", "9" * 20): "MALFORMED",
        WEATHER_LINE + " and more": "MALFORMED",
        f"{WEATHER_LINE},{WEATHER_LINE}": "MALFORMED",
        WEATHER_LINE + ',"end of the landed line"': "MALFORMED",
        WEATHER_LINE + ',"end of the landed line"]': "MALFORMED",
        make_weather_line_with_fields('"x": 1, "x": {"y": 1, "y": 2}'): None,
        make_weather_line_with_fields('"x": 1, "x": 2') + " and more": "MALFORMED",
        make_weather_line_with_fields(
            '"x": 1, "x": 2, "main": {"temp_k": "warm"}'
        ): "MALFORMED",
        make_weather_line_with_fields('"weather": [{"weather_id": 1}, null, {}]'): None,
        make_weather_line_with_fields(
            '"weather": [{"weather_id": 1}, {"weather_id": "x"}]'
        ): "MALFORMED",
    }
    parsed = parse_weather_lines(
        frame(spark, WEATHER_LINES, lines(*expected_errors, None, ""))
    )
    assert_same_rows(
        parsed.select("raw_record", "error_reason"), expected_errors.items()
    )


def test_duplicate_unknown_json_keys_are_ignored(spark, source_dir):
    raw_lines = WEATHER_LINES.read(spark, source_dir)
    with_duplicate_keys = regexp_replace("raw_record", r'^\{"', '{"x": 1, "x": 2, "')
    assert_same_rows(
        parse_weather_lines(
            raw_lines.withColumn("raw_record", with_duplicate_keys)
        ).drop("raw_record"),
        parse_weather_lines(raw_lines).drop("raw_record"),
    )


def test_report_explodes_by_language_and_uses_first_weather_entry(spark):
    parsed = parse_weather_lines(
        frame(spark, WEATHER_LINES, lines(json.dumps(WEATHER_DOCUMENT)))
    )
    assert_same_rows(
        parsed.select("weather_id", "lang_index", "lang_abbr", "lang_value"),
        [(500, "0", "qaa", None), (500, "1", None, None), (500, "2", None, "x\\")],
    )


def test_each_file_is_ingested_once_across_failures_and_reruns(
    spark, tmp_path, target, stop_at
):
    source_dir = str(tmp_path / "landing")
    add_source_file(
        source_dir, TRIP_LINES, lines(TRIP_LINE, "cut off", file_name="first")
    )
    stop_at("trip_lines_parsed")
    with pytest.raises(RuntimeError, match="stopped"):
        run_trip_files_ingest(spark, source_dir, target)
    run_trip_files_ingest(spark, source_dir, target)
    add_source_file(source_dir, TRIP_LINES, lines(TRIP_LINE, file_name="second"))

    ingested = run_trip_files_ingest(spark, source_dir, target)
    assert_same_rows(
        ingested.select("file_name", "line_num", "is_valid"),
        [("first", 1, True), ("first", 2, False), ("second", 1, True)],
    )
    quarantine = Warehouse(spark, target).table("trip_lines_quarantine").read()
    assert_same_rows(quarantine.select("line_num", "raw_record"), [(2, "cut off")])


@pytest.mark.parametrize(
    ("source", "job", "text", "rows_per_line"),
    [
        (TRIP_LINES, run_trip_files_ingest, TRIP_LINE, 1),
        (WEATHER_LINES, run_weather_files_ingest, json.dumps(WEATHER_DOCUMENT), 3),
    ],
    ids=["trips", "weather"],
)
def test_file_ingested_in_parts_keeps_all_lines_including_duplicates(
    spark, tmp_path, target, source, job, text, rows_per_line
):
    source_dir = str(tmp_path / "landing")
    first, malformed, third, empty = lines(text, "cut off", text, "")
    for part in ([first, malformed], [first, malformed, third, empty], []):
        add_source_file(source_dir, source, part)
        ingested = job(spark, source_dir, target)
    assert_same_rows(
        ingested.select("line_num"), [(1,), (1,), (3,)] * rows_per_line + [(2,)] * 2
    )

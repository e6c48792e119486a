"""Test the data quality checks on inputs small enough to verify by hand."""

import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.functions.admission import is_fact_eligible
from spokehouse.quality import audits
from spokehouse.quality.json_leaves import MALFORMED, json_leaves
from spokehouse.quality.marts import diff_tables
from spokehouse.quality.ranges import run_check_value_ranges
from spokehouse.quality.trips import (
    RowCountMismatchError,
    get_quarantined_trips,
    find_overlapping_trips,
    reconcile_row_counts,
)
from spokehouse.quality.weather import find_coverage_gaps, profile_json_schema
from spokehouse.sources.inputs import TRIPS, WEATHER
from tests.comparing import assert_same_rows
from tests.rows import (
    TRIP_DATE,
    LOAD_TS,
    frame,
    report,
    ride,
    create_df_from_columns,
    make_staged_trips,
    trip,
    write_sources,
)


def test_overlap_check_flags_duplicate_and_open_ended_trips_but_not_adjacent_trips(
    spark,
):
    rows = [
        ride(0, 10, row_num=1),
        ride(10, 20, row_num=2),
        *[ride(30, 40, row_num=3)] * 2,
        ride(35, 36, row_num=4) | {"stop_time": datetime(9999, 12, 31)},
        ride(5000, 5010, row_num=5),
        ride(30, 31, row_num=6, bike_id=2),
        ride(31, 40, row_num=7, bike_id=2),
    ]
    overlaps_df = find_overlapping_trips(make_staged_trips(spark, rows))
    assert_same_rows(
        overlaps_df.select("row_num", "overlap_count"), [(3, 2), (3, 2), (4, 3), (5, 1)]
    )


def test_reconciliation_fails_when_quarantined_row_is_missing(spark):
    trips_df = frame(spark, TRIPS, [trip(), trip(is_valid=False), trip(dup_rank=None)])
    reconcile_row_counts(trips_df, get_quarantined_trips(trips_df))
    with pytest.raises(RowCountMismatchError):
        reconcile_row_counts(trips_df, get_quarantined_trips(trips_df).limit(1))


def test_coverage_gaps_are_reported_only_between_covered_days(spark):
    is_valid_by_day = {
        1: False,
        3: True,
        4: False,
        6: None,
        8: True,
        9: True,
        12: False,
    }
    rows = [
        report(weather_date=date(2021, 1, day), is_valid=v)
        for day, v in is_valid_by_day.items()
    ]
    gaps_df = find_coverage_gaps(frame(spark, WEATHER, rows))
    assert_same_rows(gaps_df, [(1, date(2021, 1, 4), date(2021, 1, 7), 4, 2)])


def test_json_schema_profile_preserves_keys_and_does_not_coerce_strings(spark):
    # The malformed documents are synthetic test data.
    malformed_docs = [
        '{"a": 01}',
        '{"a": 1e5e3}',
        '{"a": "\\x"}',
        '{"a": NaN}',
        '{},"end"',
        '{"a": 1,}',
    ]
    documents = [
        '{"1h": "12", "1h": 3, "t": "true", "o": "{}", "l": [[1], [2, "x"]]}',
        *malformed_docs,
    ]
    profile_df = profile_json_schema(
        frame(spark, WEATHER, [report(raw_record=text) for text in documents])
    )
    string_leaves = [(path, "string", 1) for path in ("1h", "t", "o", "l[][]")]
    assert_same_rows(
        profile_df.select("path", "json_type", "row_count"),
        [
            *string_leaves,
            ("1h", "number", 1),
            ("l[][]", "number", 1),
            ("$", "malformed", len(malformed_docs)),
        ],
    )


def collect_leaf_paths(value, path):
    if isinstance(value, tuple):
        return {
            leaf
            for key, child in value
            for leaf in collect_leaf_paths(child, f"{path}.{key}")
        }
    if isinstance(value, list):
        return {
            leaf
            for element in value
            for leaf in collect_leaf_paths(element, f"{path}[]")
        }
    json_type = {str: "string", bool: "boolean"}.get(type(value), "number")
    return set() if value is None else {(path[1:], json_type)}


JSON_STRINGS = st.text('a."é', max_size=2)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | JSON_STRINGS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_STRINGS, children, max_size=3),
)


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.dictionaries(JSON_STRINGS, JSON_VALUES),
    st.integers(0, 60),
    st.sampled_from(["", *'{}[],:" 0']),
)
def test_json_leaves_matches_stdlib_parser_on_valid_and_corrupted_input(
    document, index, replacement
):
    text = json.dumps(document)
    for candidate in text, text[:index] + replacement + text[index + 1 :]:
        try:
            parsed = json.loads(candidate, object_pairs_hook=tuple)
        except ValueError:
            parsed = None
        expected = (
            sorted(collect_leaf_paths(parsed, ""))
            if isinstance(parsed, tuple)
            else MALFORMED
        )
        assert json_leaves(candidate) == expected


def test_spark_job_count_is_independent_of_json_nesting_depth(spark):
    job_counts = []
    for depth in (1, 3000):
        record = '{"a":' * depth + "true" + "}" * depth
        spark.sparkContext.setJobGroup(f"depth {depth}", "layout")
        profile_df = profile_json_schema(
            frame(spark, WEATHER, [report(raw_record=record)])
        )
        assert_same_rows(
            profile_df, [(".".join("a" * depth), "boolean", 1, TRIP_DATE, TRIP_DATE)]
        )
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}"))
        )
    assert job_counts[0] == job_counts[1]


def test_zero_or_distant_coordinates_fail_range_check(spark, tmp_path):
    zero_coords = {"start_lat": 0.0, "start_lng": 0.0}
    trips = [
        trip(),
        trip(**zero_coords),
        trip(**zero_coords, end_lat=0.0, end_lng=0.0),
        trip(end_lng=120.0),
    ]
    source_dir = write_sources(
        tmp_path, trips_clean=trips, weather_clean=[report(temp_k=20.0)]
    )
    failed_checks_df = run_check_value_ranges(spark, source_dir).filter("NOT passed")
    assert_same_rows(
        failed_checks_df.select("measure", "too_low", "too_high"),
        [
            ("start_km_from_zero", 2, 0),
            ("end_km_from_zero", 1, 0),
            ("distance_km", 0, 2),
            ("temp_k", 1, 0),
        ],
    )


def test_column_profile_distinguishes_nulls_from_blanks(spark):
    df = create_df_from_columns(
        spark, name=["a", "a", " ", "", None], number=[1, 1, 2, None, None]
    )
    assert_same_rows(
        audits.profile_columns(df), [("name", 5, 1, 2, 3), ("number", 5, 2, 0, 2)]
    )


def test_file_audit_counts_rows_passing_each_rule(spark):
    rows = [trip(), trip(is_duplicate=True), trip(is_valid=None), trip(dup_rank=2)]
    audit_df = audits.audit_files(
        frame(spark, TRIPS, rows), "trip_date", is_fact_eligible()
    )
    assert_same_rows(
        audit_df,
        [
            (
                "feed/a",
                4,
                3,
                2,
                1,
                TRIP_DATE,
                TRIP_DATE,
                LOAD_TS,
                datetime(2021, 3, 11, 14),
            )
        ],
    )


def test_load_lag_is_measured_in_utc_days_and_grouped_by_new_zealand_date(spark):
    noon = datetime(2021, 3, 11, 12)
    days = [TRIP_DATE, date(2021, 3, 7), date(2021, 3, 7), None]
    rows = [trip(), *(trip(trip_date=day, load_ts=noon) for day in days)]
    assert_same_rows(
        audits.compute_load_lag(frame(spark, TRIPS, rows), "trip_date"),
        [(date(2021, 3, 11), 1, 0, 0, 1.0, 1), (date(2021, 3, 12), 4, 2, 1, 3.0, 4)],
    )


def test_detects_inconsistent_duplicate_flags(spark):
    duplicate_flags = {"dup_rank": 2, "is_duplicate": True, "dup_count": 2}
    rows = [
        trip(row_hash="sound", dup_count=2),
        trip(row_hash="sound", **duplicate_flags),
    ]
    rows += [
        trip(row_hash="lost", **duplicate_flags),
        *[trip(row_hash="doubled", dup_count=2)] * 2,
    ]
    rows += [trip(row_hash="flagged", is_duplicate=True)]
    assert_same_rows(
        audits.faulty_duplicate_flags(frame(spark, TRIPS, rows)),
        [("lost", 1, 0, 1, 0), ("doubled", 2, 2, 0, 0), ("flagged", 1, 1, 0, 1)],
    )


def test_diff_counts_duplicates_distinguishes_nulls_and_ignores_load_timestamps(spark):
    nan = float("nan")
    old_df = create_df_from_columns(
        spark,
        a=["x", "x", "y", None],
        b=[None] * 3 + ["z"],
        c=[nan] * 4,
        load_ts=[1] * 4,
    )
    new_df = create_df_from_columns(
        spark, a=["x", "y", "z"], b=["", None, None], c=[nan] * 3, load_ts=[2] * 3
    )
    assert_same_rows(diff_tables(old_df, new_df), [(None, 4, 3, 3, 2)])


def test_diff_maximizes_row_matches_within_tolerance(spark):
    # The first old row is within tolerance of two new rows. Its exact match must be paired with
    # the second old row, which has no other candidate.
    old_df = create_df_from_columns(
        spark, trip_date=[TRIP_DATE] * 4, avg_x=[1.0, 1 - 9e-10, None, 5.0]
    )
    new_df = create_df_from_columns(
        spark, trip_date=[TRIP_DATE] * 4, avg_x=[1.0, 1 + 9e-10, None, float("inf")]
    )
    assert_same_rows(diff_tables(old_df, new_df), [(TRIP_DATE, 4, 4, 1, 1)])

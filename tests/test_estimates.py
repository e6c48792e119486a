"""Tests that estimates stay within their documented error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from spokehouse.estimates import sketches
from spokehouse.estimates.sampling import run_trip_sample_stratified, stratified_sample
from tests.comparing import (
    query_admitted_trips,
    assert_same_rows,
    query_reference_result,
)

CORRIDOR_KEY_SQL = "floor(start_lat * 32), floor(start_lng * 32), floor(end_lat * 32), floor(end_lng * 32)"


def assert_quantiles_within_rank_error(result_df, trips):
    durations = defaultdict(list)
    for station_id, seconds in sorted(trips, key=lambda row: row[1]):
        durations[station_id].append(seconds)
        durations[None].append(seconds)
    rows = result_df.collect()
    assert_same_rows(
        [row[:2] for row in rows], [(key, len(v)) for key, v in durations.items()]
    )
    for row in rows:
        values = durations[row.station_id]
        for name, quantile in sketches.DURATION_QUANTILES.items():
            min_rank = bisect_left(values, row[name])
            max_rank = bisect_right(values, row[name])
            assert min_rank < max_rank
            assert (
                min_rank / len(values) - 0.005
                <= quantile
                <= max_rank / len(values) + 0.005
            )


def assert_corridors_within_bounds(result_df, corridors):
    exact = Counter(map(tuple, corridors))
    total = len(corridors)
    reported = {tuple(row[:4]): row for row in result_df.collect()}
    assert {
        corridor for corridor, n in exact.items() if n > 0.002 * total
    } <= reported.keys()
    for corridor, row in reported.items():
        assert exact[corridor] >= 0.001 * total
        assert abs(row.trips - exact[corridor]) <= 0.001 * total
        assert row.total_trips == total


def test_distinct_bike_counts_are_exact_at_low_cardinality(spark, source_dir):
    exact_sql = """
        SELECT start_station_id, grain, period::DATE, count(*), count(DISTINCT bike_id)
        FROM stated, (VALUES
            ('month', date_trunc('month', trip_date)),
            ('fiscal_year', make_date(year(trip_date - INTERVAL 3 MONTH), 4, 1)),
            ('all', NULL)
        ) AS periods(grain, period)
        WHERE start_station_id IS NOT NULL AND bike_id IS NOT NULL AND trip_date IS NOT NULL
        GROUP BY ALL
    """
    estimates_df = sketches.run_approx_distinct_bikes(spark, source_dir)
    assert_same_rows(
        estimates_df, query_reference_result("admitted_trips", source_dir, exact_sql)
    )


def test_high_cardinality_sketches_stay_small_and_ignore_duplicates(spark):
    trips_df = spark.range(300_000).selectExpr(
        "id % 200000 AS bike_id",
        "1L AS start_station_id",
        "make_date(2021, 3 + CAST(id / 100000 AS INT), 1) AS trip_date",
    )
    sketches_df = sketches.monthly_bike_sketches(trips_df)
    assert sketches_df.agg(F.max(length("bike_sketch"))).first()[0] < 70_000
    estimates_df = sketches.distinct_bikes(sketches_df)
    for row in estimates_df.collect():
        assert row.bikes == pytest.approx(min(row.trip_count, 200_000), rel=0.05)
    dup_sketches_df = sketches.monthly_bike_sketches(
        trips_df.union(trips_df).repartition(7)
    )
    assert_same_rows(
        sketches.distinct_bikes(dup_sketches_df).select("bikes"),
        estimates_df.select("bikes"),
    )


def test_duration_quantiles_are_within_rank_error(spark, source_dir):
    columns = "start_station_id AS station, tripduration_seconds AS seconds"
    trips = query_admitted_trips(
        source_dir, columns, "station IS NOT NULL AND seconds IS NOT NULL"
    )
    estimates_df = sketches.run_approx_duration_quantiles(spark, source_dir)
    assert_quantiles_within_rank_error(estimates_df, trips)


def test_duration_quantiles_are_within_rank_error_across_many_sorted_partitions(spark):
    trips_df = spark.range(0, 100_000, 1, 40).selectExpr(
        "id % 3 AS start_station_id", "CAST(id - 50 AS INT) AS tripduration_sec"
    )
    assert_quantiles_within_rank_error(
        sketches.duration_quantiles(trips_df), trips_df.collect()
    )


def test_heavy_corridors_are_within_error_bounds(spark, source_dir):
    valid_coords = (
        "abs(COLUMNS('_lat$')) <= 90 AND abs(start_lng) <= 180 AND abs(end_lng) <= 180"
    )
    estimates_df = sketches.run_approx_heavy_corridors(spark, source_dir)
    assert_corridors_within_bounds(
        estimates_df, query_admitted_trips(source_dir, CORRIDOR_KEY_SQL, valid_coords)
    )


def test_heavy_corridors_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    corridor = "CASE WHEN id % 480 = 0 THEN 0 WHEN id % 1100 = 1 THEN 1 ELSE id END"
    trips_df = spark.range(0, 120_000, 1, 3).selectExpr(
        f"{corridor} % 1000 / 32 AS start_lat",
        f"-floor({corridor} / 1000) / 32 AS start_lng",
        "-90D AS end_lat",
        "180D AS end_lng",
    )
    corridors = trips_df.selectExpr(*CORRIDOR_KEY_SQL.split(", ")).collect()
    assert_corridors_within_bounds(sketches.heavy_corridors(trips_df), corridors)


def test_samples_five_percent_of_each_stratum(spark, source_dir):
    stratum = "date_trunc('month', trip_date)::DATE, member"
    trips = query_admitted_trips(
        source_dir, f"{stratum}, bike_id, row_num, start_time, tripduration_seconds"
    )
    sizes = Counter(row[:2] for row in trips)
    sample = run_trip_sample_stratified(spark, source_dir).collect()
    assert Counter(row[:2] for row in sample) == {
        key: math.ceil(n / 20) for key, n in sizes.items()
    }
    assert Counter(row[:6] for row in sample) <= Counter(trips)
    assert all(row.stratum_trips == sizes[row[:2]] for row in sample)
    assert sum(row.weight for row in sample) == pytest.approx(len(trips))


def test_sample_is_unbiased_with_many_duplicates_and_independent_of_row_order(spark):
    df = spark.range(90_000).selectExpr(
        "1 AS stratum", "if(id % 3 = 0, -1, id) AS value"
    )
    sample = stratified_sample(df, ["stratum"]).collect()
    unique_values = [row.value for row in sample if row.value >= 0]
    assert len(sample) == 4500
    assert len(unique_values) == pytest.approx(3000, rel=0.05)
    assert median(unique_values) == pytest.approx(45_000, rel=0.1)
    assert_same_rows(stratified_sample(df.repartition(5), ["stratum"]), sample)

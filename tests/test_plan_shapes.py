"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import timedelta

import pytest

from spokehouse import settings
from spokehouse.estimates.sketches import corridor_trips
from spokehouse.jobs import all_jobs
from spokehouse.models.dimensions import write_trip_dimensions
from spokehouse.models.facts import fact_trip, run_fact_trip
from spokehouse.models.staging import read_admitted_trips, stg_trips
from spokehouse.sources.inputs import TRIPS
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.operations import add_departures
from tests.comparing import assert_matches_reference
from tests.rows import TRIP_DATE, LOAD_TS, trip, write_sources

SINGLE_SCAN_JOBS = [
    "stg_station",
    "stg_trips_daily",
    "stg_trips_daily_weather",
    "load_file_audit",
    "load_lag_daily",
    "fiscal_rollup",
    "weekly_ridership",
    "hourly_demand_profile",
    "rider_segments_cube",
    "ridership_by_weather",
    "station_daily_flow",
    "route_matrix",
    "bike_utilization",
    "bike_relocations",
    "bike_trip_chains",
    "approx_duration_quantiles",
]
SINGLE_SCAN_PLANS = {name: all_jobs()[name] for name in SINGLE_SCAN_JOBS} | {
    "corridor_trips": lambda spark, source_dir: corridor_trips(
        read_admitted_trips(spark, source_dir)
    )
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def trip_fact(spark, tiny_dir):
    trips_df = TRIPS.read(spark, tiny_dir)
    return fact_trip(
        stg_trips(trips_df), *write_trip_dimensions(Warehouse(spark), trips_df)
    )


@pytest.mark.parametrize("name", SINGLE_SCAN_PLANS)
def test_trips_are_scanned_once_with_column_pruning_and_partial_aggregation(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(SINGLE_SCAN_PLANS[name](spark, tiny_dir))
    assert plan.count("trips_clean.parquet") == 1
    assert "raw_record" not in plan
    assert "partial_" in plan
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_fact_trip_pushes_down_filters_and_avoids_shuffles(trip_fact, plan_of):
    plan = plan_of(trip_fact)
    assert len(re.findall(r"\) BroadcastHashJoin", plan)) == 3
    assert not re.search(r"\bExchange\b", plan)
    assert "EqualTo(dup_rank,1)" in plan and "EqualTo(is_valid,true)" in plan


def test_fact_trip_uses_salted_joins_for_large_dimensions(
    as_if_large, trip_fact, plan_of
):
    assert len(re.findall(r"hashpartitioning\(.*_salt", plan_of(trip_fact))) == 3


def test_nearest_neighbours_applies_window_group_limit_before_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(all_jobs()["station_nearest_neighbours"](spark, tiny_dir))
    assert "row_number(), 4, Partial" in plan
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["approx_duration_quantiles", "approx_heavy_corridors"]
)
def test_approx_jobs_avoid_single_partition_and_object_hash_aggregation(
    spark, tiny_dir, plan_of, name
):
    assert not re.search(
        "SinglePartition|ObjectHash", plan_of(all_jobs()[name](spark, tiny_dir))
    )


def test_first_departure_batch_expands_into_windows_after_last_shuffle(
    spark, tiny_dir, plan_of, monkeypatch
):
    table = Warehouse(spark).live_table(
        "windows", timed_by="window_start", hashed_by="station_id"
    )
    appended_dfs = []
    monkeypatch.setattr(table, "append", lambda df, marks: appended_dfs.append(df))
    trips_df = read_admitted_trips(spark, tiny_dir)
    add_departures(
        table, trips_df.selectExpr("start_station_id AS station_id", "start_time"), {}
    )
    plan = plan_of(*appended_dfs)
    before_expand, *_, after_expand = re.split(r"\(\d+\) (?:Expand|Generate)", plan)
    assert "partial_" in before_expand and "REBALANCE" in plan
    assert "Exchange" not in after_expand


@pytest.mark.parametrize(
    ("period", "test"), [("month", "="), ("day", "="), ("day", ">=")]
)
def test_date_filter_prunes_fact_table_partitions(
    spark, tmp_path, configure, plan_of, period, test
):
    configure({settings.PARTITION_PERIOD_KEY: period})
    trips = [trip(), trip(trip_date=TRIP_DATE.replace(month=1)), trip(trip_date=None)]
    fact_df = run_fact_trip(spark, write_sources(tmp_path, trips_clean=trips))
    filtered_df = fact_df.filter(f"trip_date {test} '{TRIP_DATE}'")
    assert re.search(r"PartitionFilters: .*(202103|2021-03-10)", plan_of(filtered_df))
    assert (filtered_df.count(), fact_df.count()) == (1, 3)


def test_late_trips_from_multiple_tasks_produce_one_file_per_day(
    spark, tmp_path, configure
):
    configure({settings.PARTITION_PERIOD_KEY: "day"})
    late_days = [None, *(TRIP_DATE - timedelta(days=n) for n in range(1, 6))]
    offsets = [timedelta(days=n) for n in range(4)]
    trips = [
        trip(trip_date=TRIP_DATE + offset, load_ts=LOAD_TS + offset)
        for offset in offsets
    ]
    trips += [
        trip(trip_date=day, load_ts=LOAD_TS + offset)
        for day in late_days
        for offset in offsets
    ]
    trips += [trip(trip_date=late_days[-1], load_ts=None) for _ in offsets]
    source_dir = write_sources(tmp_path, files=len(offsets), trips_clean=trips)
    fact_df = run_fact_trip(spark, source_dir)
    assert len(fact_df.inputFiles()) == len(offsets) + len(late_days)
    assert_matches_reference(fact_df, "fact_trip", source_dir)

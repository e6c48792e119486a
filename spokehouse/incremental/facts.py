"""Incremental loads of the trip fact table: append by high-water mark or upsert by business key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from spokehouse.functions.admission import is_fact_eligible
from spokehouse.functions.aggregates import sum_or_zero
from spokehouse.functions.clock import utc_literal
from spokehouse.incremental.changes import (
    get_changed_keys,
    has_key_and_load_time,
    is_effective_change,
)
from spokehouse.incremental.dimensions import merge_trip_dimensions
from spokehouse.models.dimensions import exclude_unknown_station
from spokehouse.models.facts import TRIP_DETAIL_COLUMNS, fact_trip, trip_fact_table
from spokehouse.models.staging import BUSINESS_KEY, stg_trips
from spokehouse.operators.frames import union_all
from spokehouse.operators.lookup import Lookup
from spokehouse.operators.merge import append_new_rows, delete_and_insert
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.inputs import TRIPS, TRIPS_DELTA
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Table, Warehouse

# Default high-water mark when the fact table has no load timestamps.
INITIAL_HIGH_WATER_MARK = datetime(1900, 1, 1)


def _build_fact_rows(
    warehouse: Warehouse,
    batch: DataFrame,
    trips_to_load: DataFrame,
    run_time: datetime,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge the batch into the dimensions, then build fact rows for ``trips_to_load``.

    The unknown station is excluded from the lookup, so each eligible trip yields exactly one row.
    """
    stations, user_types = merge_trip_dimensions(warehouse, batch, run_time)
    staged = stg_trips(trips_to_load, run_time)
    return fact_trip(
        staged, exclude_unknown_station(stations), user_types, run_time, extra_columns
    )


def is_after_high_water_mark(fact: DataFrame) -> Column:
    """Return whether a cleansed trip was loaded after the fact table's latest load time."""
    high_water_mark = (
        fact.agg(F.max("src_load_ts_utc")).collect()[0][0] or INITIAL_HIGH_WATER_MARK
    )
    return col("load_ts") > utc_literal(high_water_mark)


def append_trips(
    warehouse: Warehouse, fact: Table, batch: DataFrame, run_time: datetime
) -> DataFrame:
    """Append the trips loaded after the fact's high-water mark; return the counts by trip date.

    Eligible trips whose load time is null or not after the mark are counted as ``skipped``. The
    mark advances in the same write that appends the rows, so no trip is appended twice.
    """
    existing_stats = materialize(
        fact.read()
        .groupBy("trip_date")
        .agg(
            count("*").alias("trips"), F.max("src_load_ts_utc").alias("src_load_ts_utc")
        )
    )
    is_new = is_after_high_water_mark(existing_stats)
    fact.append(_build_fact_rows(warehouse, batch, batch.filter(is_new), run_time))

    status = when(is_new, "appended").otherwise("skipped").alias("tally")
    status_counts = union_all(
        [
            existing_stats.select(
                "trip_date", lit("trips_before").alias("tally"), "trips"
            ),
            batch.filter(is_fact_eligible()).select(
                "trip_date", status, lit(1).alias("trips")
            ),
        ]
    )
    counts = [
        sum_or_zero(when(col("tally") == name, col("trips"))).alias(name)
        for name in ("trips_before", "appended", "skipped")
    ]
    trips_after = col("trips_before") + col("appended")
    return (
        status_counts.groupBy("trip_date")
        .agg(*counts)
        .withColumn("trips_after", trips_after)
    )


def _build_keyed_fact_rows(
    warehouse: Warehouse,
    batch: DataFrame,
    trips_to_load: DataFrame,
    origin: str,
    run_time: datetime,
) -> DataFrame:
    rows = _build_fact_rows(warehouse, batch, trips_to_load, run_time, BUSINESS_KEY)
    return rows.withColumn("origin", lit(origin))


def upsert_trips(
    warehouse: Warehouse,
    fact: Table,
    rejects: Table,
    batch: DataFrame,
    run_time: datetime,
) -> None:
    """Insert new trips, update corrected ones and delete cancelled ones by business key.

    For each key, the non-duplicate rows with the latest load time replace the stored rows, unless
    a stored row is at least as recent. An ineligible change only deletes. Rows without a key or
    load time go to ``rejects``. Only daily partitions with deleted rows are rewritten.
    """
    append_new_rows(rejects, batch.filter(~has_key_and_load_time()), batch.columns)

    # Wrap the date in a struct because collect_set drops nulls.
    stored_dates = collect_set(struct("trip_date")).alias("stored_dates")
    keys = get_changed_keys(batch, fact.read(), "src_load_ts_utc", stored_dates)
    changed_keys = keys.filter(isnotnull("effective_ts"))
    change_lookup = Lookup(
        changed_keys.select(*BUSINESS_KEY, "effective_ts"), BUSINESS_KEY
    )
    effective_changes = change_lookup.join(
        batch, "left_semi", where=is_effective_change()
    )
    keys_to_delete = changed_keys.select(*BUSINESS_KEY, inline("stored_dates"))
    rows_to_insert = _build_keyed_fact_rows(
        warehouse, batch, effective_changes, "delta", run_time
    )
    delete_and_insert(fact, keys_to_delete, rows_to_insert, BUSINESS_KEY)


def run_fact_trip_append(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append the next batch to ``fact_trip`` and report appended and skipped trip counts."""
    warehouse = Warehouse(spark, target)
    fact = trip_fact_table(warehouse)
    if not fact.exists():
        trips = TRIPS.read(spark, source_dir)
        fact.replace(_build_fact_rows(warehouse, trips, trips, run_time))
    return append_trips(warehouse, fact, TRIPS_DELTA.read(spark, source_dir), run_time)


def run_fact_trip_upsert(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge the next batch's new, corrected and cancelled trips into ``fact_trip_keyed``."""
    warehouse = Warehouse(spark, target)
    fact = warehouse.table("fact_trip_keyed", dated_by="trip_date", period="day")
    if not fact.exists():
        trips = TRIPS.read(spark, source_dir)
        fact.replace(
            fact.clustered(
                _build_keyed_fact_rows(warehouse, trips, trips, "stored", run_time)
            )
        )
    rejects = warehouse.table("fact_trip_keyed_rejects")
    upsert_trips(
        warehouse, fact, rejects, TRIPS_DELTA.read(spark, source_dir), run_time
    )
    return (
        fact.read()
        .select(*BUSINESS_KEY, *TRIP_DETAIL_COLUMNS, "origin")
        .drop("src_load_ts_nz")
    )

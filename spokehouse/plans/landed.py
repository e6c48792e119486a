"""Incrementally load landed lines into the stored star schema.

Parsed lines are flagged as duplicates against their entire source and appended, with a load number,
to ``landed_trips`` and ``landed_weather``, which then become part of the sources. Each fact table
records the last load it includes as a high-water mark, committed atomically with its data. A load
can therefore be interrupted at any point and safely rerun.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    upper,
)

from spokehouse.incremental.daily import (
    overwrite_days,
    summarize_days,
    get_affected_days,
)
from spokehouse.incremental.dimensions import merge_cities, merge_trip_dimensions
from spokehouse.incremental.duplicates import rank_duplicates
from spokehouse.ingest.landing import get_new_rows
from spokehouse.ingest.trip_files import run_trip_files_ingest
from spokehouse.ingest.weather_files import run_weather_files_ingest
from spokehouse.models.dimensions import dim_weather
from spokehouse.models.facts import fact_trip, fact_trips_daily, trip_fact_table
from spokehouse.models.staging import stg_trips, stg_weather
from spokehouse.operators.concurrency import SparkThreadPool
from spokehouse.plans.build import (
    begin_build,
    ensure_built,
    get_latest_build_plan,
    resolve_source_locations,
)
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.inputs import TRIPS, WEATHER, Source, qualify_location
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Marks, Table, Warehouse

_LOAD_NUMBER_COLUMN = "load_number"
# The fact table version that the high-water marks apply to; any other writer invalidates them.
_VERSION_MARK = "landed_version"
_USER_TYPES_MARK = "landed_user_types"


def _record_hash(source: Source) -> Column:
    """Hash the deduplication key: the raw record and, for weather, the language index."""
    key_cols = [
        name for name in ("lang_index", "raw_record") if name in source.schema.names
    ]
    return substring(sha2(to_json(struct(*key_cols)), 256), 1, 32)


class _LandedSource:
    """A cleansed source together with the table of its landed rows."""

    def __init__(self, warehouse: Warehouse, source: Source, name: str):
        self.source = source
        self.name = name
        self.table = warehouse.table(name)
        landed_location = qualify_location(warehouse.spark, self.table.location)
        self._others = [
            loc
            for loc in get_latest_build_plan(warehouse).locations[source.name]
            if loc != landed_location
        ]
        self.locations = [*self._others, landed_location]

    def rows(self) -> DataFrame:
        """Read the entire source, including any landed rows."""
        locations = self.locations if self.table.exists() else self._others
        return self.source.read_from(self.table.spark, *locations)

    def loaded_after(self, marks: Marks) -> DataFrame:
        """Return the landed rows loaded after this source's high-water mark in ``marks``."""
        new_df = self.table.read().filter(
            col(_LOAD_NUMBER_COLUMN) > marks.get(self.name, 0)
        )
        return self.source.conform(new_df, self.name)

    def take_in(self, parsed_df: DataFrame) -> None:
        """Append the parsed rows that have not been loaded yet, with their duplicate flags."""
        schema = self.source.schema
        record_hash = _record_hash(self.source)
        columns = {name: col(name) for name in parsed_df.columns} | {
            "row_hash": record_hash
        }
        df = parsed_df.select(
            *(
                columns.get(f.name, lit(None)).try_cast(f.dataType).alias(f.name)
                for f in schema
            ),
            "line_num",
        )
        if self.table.exists():
            null_columns = {
                n: lit(None).cast(schema[n].dataType)
                for n in schema.names - columns.keys()
            }
            df = materialize(
                get_new_rows(df, self.table.read().withColumns(null_columns))
            )
        ranked_df = rank_duplicates(self.rows().withColumn("row_hash", record_hash), df)
        load_number = lit(self.table.version().number + 1).alias(_LOAD_NUMBER_COLUMN)
        self.table.append(ranked_df.select(*schema.names, "line_num", load_number))


def _get_valid_marks(fact: Table) -> Marks | None:
    version = fact.version()
    return version.marks if version.marks.get(_VERSION_MARK) == version.number else None


def _build_next_marks(fact: Table, *sources: _LandedSource) -> dict[str, int]:
    load_numbers = {source.name: source.table.version().number for source in sources}
    return load_numbers | {_VERSION_MARK: fact.version().number + 1}


def _count_matchable_user_types(warehouse: Warehouse) -> int:
    user_types = warehouse.table("dim_user_type").read()
    return user_types.filter(col("user_type") == upper("user_type")).count()


def _update_trip_fact(
    warehouse: Warehouse, trips: _LandedSource, run_time: datetime
) -> None:
    """Append new trips, or rebuild if marks are stale or a new user type may match older trips."""
    fact = trip_fact_table(warehouse)
    previous_marks = _get_valid_marks(fact)
    new_trips = trips.loaded_after(previous_marks or {})
    dimensions = merge_trip_dimensions(warehouse, new_trips, run_time)
    marks = _build_next_marks(fact, trips) | {
        _USER_TYPES_MARK: _count_matchable_user_types(warehouse)
    }
    if previous_marks and previous_marks[_USER_TYPES_MARK] == marks[_USER_TYPES_MARK]:
        fact.append(
            fact_trip(stg_trips(new_trips, run_time), *dimensions, run_time), marks
        )
    else:
        fact.replace(
            fact_trip(stg_trips(trips.rows(), run_time), *dimensions, run_time), marks
        )


def _find_days_with_late_members(
    fact: DataFrame, weather_dim: DataFrame
) -> set[date | None]:
    """Return the daily fact dates whose weather code has a late-arriving dimension member."""
    dim_keys = weather_dim.select("weather_id", "weather_sk")
    existing = fact.select("trip_date", "weather_sk")
    expected = (
        existing.join(dim_keys, "weather_sk")
        .drop("weather_sk")
        .join(dim_keys, "weather_id")
    )
    missing = expected.select(*existing.columns).subtract(existing)
    return {day for (day,) in missing.select("trip_date").distinct().collect()}


def _update_daily_fact(
    warehouse: Warehouse,
    trips: _LandedSource,
    weather: _LandedSource,
    run_time: datetime,
) -> None:
    """Restate the days affected by new trips, weather reports or weather dimension members."""
    fact = warehouse.table("fact_trips_daily")
    previous_marks = _get_valid_marks(fact) or {}
    new_weather = weather.loaded_after(previous_marks)
    merge_cities(warehouse.table("dim_city"), new_weather, run_time)
    # Rebuild in full: a member's icon depends on all its variants, which the dimension omits.
    weather_dim = dim_weather(stg_weather(weather.rows(), run_time), run_time)
    weather_dim = warehouse.table("dim_weather").replace(weather_dim)

    days = get_affected_days(trips.loaded_after(previous_marks), new_weather)
    days |= _find_days_with_late_members(fact.read(), weather_dim)
    summary = summarize_days(trips.rows(), weather.rows(), days, run_time)
    restated = fact_trips_daily(summary, weather_dim, run_time)
    overwrite_days(fact, restated, days, _build_next_marks(fact, trips, weather))


def load_parsed_lines(warehouse: Warehouse, run_time: datetime) -> None:
    """Update a built star schema with the lines ingested into its warehouse.

    Apart from run timestamps, the mart then matches a full build that includes the landed rows.
    """
    trips = _LandedSource(warehouse, TRIPS, "landed_trips")
    weather = _LandedSource(warehouse, WEATHER, "landed_weather")
    if not trips.table.exists():
        fact = warehouse.table("fact_trip")
        fact.mark(
            _build_next_marks(fact, trips)
            | {_USER_TYPES_MARK: _count_matchable_user_types(warehouse)}
        )
    trips.take_in(warehouse.table("trip_lines_parsed").read())
    weather.take_in(warehouse.table("weather_lines_parsed").read())
    begin_build(
        warehouse, {s.source.name: s.locations for s in (trips, weather)}, changed=()
    )
    _update_trip_fact(warehouse, trips, run_time)
    _update_daily_fact(warehouse, trips, weather, run_time)


def run_star_load_landed(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load landed lines into the star schema; return the daily fact with trip fact row counts."""
    warehouse = Warehouse(spark, target)
    with SparkThreadPool(spark, 3) as pool:
        futures = [
            pool.submit(
                ensure_built, warehouse, resolve_source_locations(source_dir), run_time
            ),
            pool.submit(run_trip_files_ingest, spark, source_dir, warehouse.location),
            pool.submit(
                run_weather_files_ingest, spark, source_dir, warehouse.location
            ),
        ]
    for future in futures:
        future.result()
    load_parsed_lines(warehouse, run_time)

    trip_counts = (
        warehouse.table("fact_trip")
        .read()
        .groupBy(col("trip_date").alias("day"))
        .agg(count("*").alias("fact_trip_rows"))
    )
    return (
        warehouse.table("fact_trips_daily")
        .read()
        .join(trip_counts, col("trip_date").eqNullSafe(col("day")), "left")
        .drop("day", "src_load_ts_nz", "fact_load_ts_utc", "fact_load_ts_nz")
    )

"""Resumable star schema builds that can be interrupted at any point.

A build first records its number, its source locations and the tables it must write. Each table is
marked with that build number when it is published. The remaining work can therefore always be
derived from storage, and a table from an earlier build is never mistaken for a finished one.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.dates import DEFAULT_BOUNDS, CalendarBounds
from spokehouse.models.calendar import extend_calendar
from spokehouse.operators.concurrency import SparkThreadPool
from spokehouse.plans.lineage import (
    INCREMENTAL,
    MODELS,
    SOURCES,
    STORED_MODELS,
    VIEW,
    Model,
    get_downstream_models,
    get_upstream_tables,
)
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.files import Journal
from spokehouse.sources.inputs import qualify_location
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Warehouse, register_temp_view

log = logging.getLogger(__name__)

BUILD_MARK = "build"

# Maps each source name to the locations that are unioned to form it.
Locations = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class BuildPlan:
    """The persisted inputs, target tables and options of a build."""

    number: int
    locations: Locations
    tables: Sequence[str]
    full_refresh: bool
    bounds: CalendarBounds


@dataclass(frozen=True)
class BuildResult:
    """The DataFrame of each model after a run, and the names of the tables the run wrote."""

    models: Mapping[str, DataFrame]
    written: frozenset[str]


def resolve_source_locations(
    source_dir: str, trips: Sequence[str] = (), weather: Sequence[str] = ()
) -> dict[str, list[str]]:
    """Return the given paths or tables of each source, defaulting to its path in ``source_dir``."""
    overrides = zip(SOURCES.values(), (trips, weather))
    return {
        source.name: [*paths] or [source.location(source_dir)]
        for source, paths in overrides
    }


def _get_build_journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.spark, f"{warehouse.location}/_builds")


def get_latest_build_plan(warehouse: Warehouse) -> BuildPlan | None:
    """Return the plan of the most recently started build, whether or not it finished."""
    journal = _get_build_journal(warehouse)
    if not (build_number := journal.last_number()):
        return None
    entry = journal.read(build_number)
    bounds = CalendarBounds(*map(date.fromisoformat, entry.pop("bounds", ())))
    return BuildPlan(**entry, bounds=bounds)


def get_unfinished_tables(warehouse: Warehouse, plan: BuildPlan) -> set[str]:
    """Return the names of the tables that a build has not published yet."""
    return {
        name
        for name in plan.tables
        if warehouse.table(name).version().marks.get(BUILD_MARK) != plan.number
    }


def begin_build(
    warehouse: Warehouse,
    locations: Locations,
    changed: Collection[str] | None = None,
    full_refresh: bool = False,
    bounds: CalendarBounds | None = None,
) -> BuildPlan:
    """Record a plan to build all tables, or those downstream of ``changed`` sources or models.

    The plan inherits the previous build's unfinished tables and, unless ``bounds`` is given, its
    calendar bounds. With ``full_refresh`` the calendar is regenerated rather than extended.
    """
    previous = get_latest_build_plan(warehouse)
    to_build = (
        set(STORED_MODELS)
        if changed is None or previous is None
        else get_downstream_models(changed)
    )
    if previous and (unfinished := get_unfinished_tables(warehouse, previous)):
        to_build |= unfinished
        full_refresh |= previous.full_refresh
    plan = BuildPlan(
        number=previous.number + 1 if previous else 1,
        locations={
            name: sorted(
                {qualify_location(warehouse.spark, loc) for loc in locations[name]}
            )
            for name in SOURCES
        },
        tables=[name for name in STORED_MODELS if name in to_build],
        full_refresh=full_refresh,
        bounds=bounds or (previous.bounds if previous else DEFAULT_BOUNDS),
    )
    iso_bounds = [plan.bounds.first_day.isoformat(), plan.bounds.last_day.isoformat()]
    _get_build_journal(warehouse).write(
        plan.number, asdict(plan) | {"bounds": iso_bounds}
    )
    return plan


def _write_model(
    warehouse: Warehouse, model: Model, df: DataFrame, plan: BuildPlan
) -> DataFrame:
    log.info("build %d: writing %s", plan.number, model.name)
    table = model.open_table(warehouse, model.name)
    if model.materialized == INCREMENTAL and not plan.full_refresh:
        return extend_calendar(table, df, {BUILD_MARK: plan.number})
    return table.replace(df, {BUILD_MARK: plan.number})


def continue_build(
    warehouse: Warehouse, run_time: datetime, hold_back: Collection[str] = ()
) -> BuildResult:
    """Write the latest build's unfinished tables and register each model as a temp view.

    Models in ``hold_back``, and those downstream of them, are deferred to a later call.
    Independent models are written concurrently.
    """
    spark = warehouse.spark
    plan = get_latest_build_plan(warehouse)
    if plan is None:
        raise FileNotFoundError(f"no build has been begun in {warehouse.location}")
    deferred = get_downstream_models(hold_back)
    to_build = get_unfinished_tables(warehouse, plan) - deferred
    sources = {
        name: SOURCES[name].read_from(spark, *locs)
        for name, locs in plan.locations.items()
    }
    futures: dict[str, Future[DataFrame]] = {}

    def wait_for(name: str) -> DataFrame:
        return sources[name] if name in sources else futures[name].result()

    def build_or_read(model: Model) -> DataFrame:
        if model.materialized != VIEW and model.name not in to_build:
            return warehouse.table(model.name).read()
        df = model.rows(
            spark, [wait_for(name) for name in model.reads], run_time, plan.bounds
        )
        return (
            df
            if model.materialized == VIEW
            else _write_model(warehouse, model, df, plan)
        )

    with SparkThreadPool(spark, len(MODELS)) as pool:
        for name, model in MODELS.items():
            if name not in deferred:
                futures[name] = pool.submit(build_or_read, model)
    models = {
        name: register_temp_view(name, future.result())
        for name, future in futures.items()
    }
    return BuildResult(models, frozenset(to_build))


def build_star(
    warehouse: Warehouse,
    locations: Locations,
    run_time: datetime,
    changed: Collection[str] | None = None,
    full_refresh: bool = False,
    bounds: CalendarBounds | None = None,
) -> BuildResult:
    """Start a build and run it to completion."""
    begin_build(warehouse, locations, changed, full_refresh, bounds)
    return continue_build(warehouse, run_time)


def ensure_built(
    warehouse: Warehouse, locations: Locations, run_time: datetime
) -> BuildResult:
    """Finish the latest build, or run an initial build if none has been started."""
    if get_latest_build_plan(warehouse) is None:
        begin_build(warehouse, locations)
    return continue_build(warehouse, run_time)


def build_selected(
    warehouse: Warehouse,
    locations: Locations,
    selected: Collection[str],
    run_time: datetime,
) -> dict[str, DataFrame]:
    """Rebuild and return only the selected models, reading all other tables from storage."""
    if unknown := set(selected) - MODELS.keys():
        raise ValueError(f"no such model: {', '.join(sorted(unknown))}")
    for name in selected:
        for parent in sorted(get_upstream_tables(name).difference(selected)):
            if not warehouse.table(parent).exists():
                raise FileNotFoundError(
                    f"{name} reads {parent}, which is not selected or stored"
                )

    spark = warehouse.spark
    plan = begin_build(warehouse, locations, changed=())
    read = _create_reader(spark, plan.locations, warehouse, run_time)
    built_models = {}
    for name, model in MODELS.items():
        if name in selected:
            df = model.rows(spark, [*map(read, model.reads)], run_time, plan.bounds)
            built_models[name] = register_temp_view(
                name,
                (
                    _write_model(warehouse, model, df, plan)
                    if name in STORED_MODELS
                    else df
                ),
            )
    return built_models


def _create_reader(
    spark: SparkSession,
    locations: Locations,
    warehouse: Warehouse | None,
    run_time: datetime,
) -> Callable[[str], DataFrame]:
    @cache
    def read(name: str) -> DataFrame:
        if name in SOURCES:
            return SOURCES[name].read_from(spark, *locations[name])
        if warehouse and name in STORED_MODELS:
            return warehouse.table(name).read()
        model = MODELS[name]
        df = model.rows(spark, [read(upstream) for upstream in model.reads], run_time)
        # The trip fact reads these dimensions repeatedly; materialize to avoid rescanning trips.
        is_trip_dimension = name in STORED_MODELS and name in MODELS["fact_trip"].reads
        return materialize(df) if is_trip_dimension else df

    return read


def create_model_reader(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> Callable[[str], DataFrame]:
    """Return a function that reads any model or source by name without modifying any table.

    With a ``target``, tables are read from that warehouse and sources from its latest build's
    locations. Without one, tables are computed from the sources to validate a build before it runs.
    """
    warehouse = Warehouse(spark, target) if target else None
    plan = warehouse and get_latest_build_plan(warehouse)
    locations = plan.locations if plan else resolve_source_locations(source_dir)
    return _create_reader(spark, locations, warehouse, DEFAULT_RUN_TIME)


def register_temp_views(
    warehouse: Warehouse, run_time: datetime = DEFAULT_RUN_TIME
) -> None:
    """Make all tables, and the staging views of a finished build, available to ``spark.sql``."""
    for name in warehouse.table_names():
        register_temp_view(name, warehouse.table(name).read())
    plan = get_latest_build_plan(warehouse)
    if plan and not get_unfinished_tables(warehouse, plan):
        read = _create_reader(warehouse.spark, plan.locations, warehouse, run_time)
        for name in MODELS.keys() - STORED_MODELS:
            register_temp_view(name, read(name))

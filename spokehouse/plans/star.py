"""Jobs that build the star schema and summarize the resulting models."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from spokehouse.functions.aggregates import sum_or_zero
from spokehouse.functions.dates import CALENDAR_START, DEFAULT_BOUNDS, CalendarBounds
from spokehouse.operators.frames import create_empty_df, union_all
from spokehouse.plans.build import (
    BuildResult,
    Locations,
    begin_build,
    build_selected,
    build_star,
    continue_build,
    ensure_built,
    get_latest_build_plan,
    resolve_source_locations,
)
from spokehouse.plans.catalog import publish_models, register_parquet
from spokehouse.plans.lineage import MART_MODELS, MODELS
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.inputs import TRIPS, TRIPS_DELTA, WEATHER, WEATHER_DELTA
from spokehouse.sources.scratch import new_scratch_location
from spokehouse.sources.warehouse import Warehouse

NEXT_RUN_TIME = DEFAULT_RUN_TIME + timedelta(days=1)
DELTA_BY_SOURCE = {TRIPS.name: TRIPS_DELTA, WEATHER.name: WEATHER_DELTA}
_FISCAL_MONTH_KEY = ("fiscal_year", "fiscal_month_num")
_COPIES_SCHEMA = "source_copies"
_RUN_TIME_COLUMNS = {"dw_load_ts", "dim_load_ts_utc", "fact_load_ts_utc"}


def _summarize_mart(result: BuildResult) -> DataFrame:
    """Return each mart table's row count, latest run time and whether this run wrote it."""

    def summarize_model(name: str) -> DataFrame:
        df = result.models[name]
        (run_time_col,) = _RUN_TIME_COLUMNS.intersection(df.columns)
        return df.agg(
            lit(name).alias("model"),
            lit(name in result.written).alias("written"),
            count("*").alias("row_count"),
            F.max(run_time_col).alias("loaded_at"),
        )

    return union_all(map(summarize_model, MART_MODELS))


def simulate_interrupted_build(
    warehouse: Warehouse, locations: Locations, run_time: datetime
) -> None:
    """Simulate a build that crashes while writing the trip fact.

    The dimensions are published. One fact file is staged, but no table version references it.
    """
    begin_build(warehouse, locations)
    result = continue_build(
        warehouse, run_time, hold_back=("fact_trip", "fact_trips_daily")
    )
    fact = MODELS["fact_trip"]
    df = fact.rows(
        warehouse.spark, [result.models[name] for name in fact.reads], run_time
    )
    warehouse.table(fact.name).stage(create_empty_df(warehouse.spark, df.schema))


def with_delta_locations(
    locations: Locations, source_dir: str, sources: Sequence[str]
) -> Locations:
    """Return ``locations`` with the delta batch location added for each named source."""
    if set(sources) - DELTA_BY_SOURCE.keys():
        raise ValueError(f"a source must be one of {', '.join(DELTA_BY_SOURCE)}")
    updated = {
        name: [*locations[name], DELTA_BY_SOURCE[name].location(source_dir)]
        for name in sources
    }
    return {**locations, **updated}


def run_star_build(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    full_refresh: bool = False,
    bounds: CalendarBounds = DEFAULT_BOUNDS,
    trips: Sequence[str] = (),
    weather: Sequence[str] = (),
    publish: bool = False,
) -> DataFrame:
    """Build all thirteen models of the star schema and return their row counts.

    ``trips`` and ``weather`` accept paths or catalog tables that override the source's default
    location in ``source_dir``. With ``publish`` the models are also registered in the catalog.
    """
    warehouse = Warehouse(spark, target)
    locations = resolve_source_locations(source_dir, trips, weather)
    result = build_star(
        warehouse, locations, run_time, full_refresh=full_refresh, bounds=bounds
    )
    if publish:
        publish_models(warehouse, run_time)
    return union_all(
        result.models[name].agg(
            lit(name).alias("model"),
            lit(model.layer).alias("layer"),
            lit(model.materialized).alias("materialized"),
            count("*").alias("row_count"),
        )
        for name, model in MODELS.items()
    )


def run_star_build_resume(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
    first_run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Resume an interrupted build, keeping the tables it completed.

    On a target that has never been built, this simulates crash recovery: an initial build is
    interrupted while writing the trip fact, then resumed from its persisted state.
    """
    warehouse = Warehouse(spark, target)
    if get_latest_build_plan(warehouse) is None:
        simulate_interrupted_build(
            warehouse, resolve_source_locations(source_dir), first_run_time
        )
    return _summarize_mart(continue_build(warehouse, run_time)).select(
        "model",
        when(col("written"), "built").otherwise("kept").alias("status"),
        "row_count",
        "loaded_at",
    )


def run_star_refresh_downstream(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
    first_run_time: datetime = DEFAULT_RUN_TIME,
    changed_source: str = WEATHER.name,
) -> DataFrame:
    """Add a source's delta batch and rebuild only the tables downstream of that source.

    If the target is not fully built, its build is first completed without the delta batch.
    """
    warehouse = Warehouse(spark, target)
    before = ensure_built(
        warehouse, resolve_source_locations(source_dir), first_run_time
    )
    locations = with_delta_locations(
        get_latest_build_plan(warehouse).locations, source_dir, [changed_source]
    )
    after = build_star(warehouse, locations, run_time, changed=[changed_source])

    counts_before = _summarize_mart(before).select(
        "model", col("row_count").alias("rows_before")
    )
    return (
        _summarize_mart(after)
        .join(counts_before, "model")
        .select(
            "model",
            col("written").alias("rebuilt"),
            "rows_before",
            col("row_count").alias("rows_after"),
            "loaded_at",
        )
    )


def run_star_build_selected(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
    first_run_time: datetime = DEFAULT_RUN_TIME,
    models: Sequence[str] = ("fact_trip",),
    deliveries: Sequence[str] = (TRIPS.name,),
) -> DataFrame:
    """Rebuild only the selected models from their stored parents and return the last one listed.

    The delta batch of each source in ``deliveries`` is added first. An empty target is fully built
    beforehand, without the delta batches.
    """
    if not models:
        raise ValueError("name at least one model")
    warehouse = Warehouse(spark, target)
    locations = resolve_source_locations(source_dir)
    if not warehouse.table_names():
        build_star(warehouse, locations, first_run_time)
    if plan := get_latest_build_plan(warehouse):
        locations = plan.locations
    updated_locations = with_delta_locations(locations, source_dir, deliveries)
    return build_selected(warehouse, updated_locations, models, run_time)[models[-1]]


def _count_rows_by_fiscal_month(result: BuildResult, suffix: str) -> DataFrame:
    """Return daily trip and view row counts with their fiscal month (null outside the calendar)."""
    trips_col = f"trips_{suffix}"
    view_rows_col = f"view_rows_{suffix}"
    counts = [
        result.models[model].groupBy("date_key").agg(count("*").alias(name))
        for model, name in (
            ("fact_trip", trips_col),
            ("stg_trips_daily_weather", view_rows_col),
        )
    ]
    daily_counts = counts[0].unionByName(counts[1], allowMissingColumns=True)
    fiscal_months = result.models["dim_date"].select("date_key", *_FISCAL_MONTH_KEY)
    return daily_counts.join(fiscal_months, "date_key", "left").drop("date_key")


def run_star_calendar_extend(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
    first_run_time: datetime = DEFAULT_RUN_TIME,
    last_day: date = date(2040, 3, 31),
    earlier_last_day: date = date(2020, 12, 31),
) -> DataFrame:
    """Rebuild with the calendar extended to ``last_day`` and compare row counts by fiscal month.

    A target that has never been built is first built with a calendar ending on
    ``earlier_last_day``. The row with a null month counts the trips outside the calendar.
    """
    warehouse = Warehouse(spark, target)
    initial_bounds = CalendarBounds(CALENDAR_START, earlier_last_day)
    plan = get_latest_build_plan(warehouse) or begin_build(
        warehouse, resolve_source_locations(source_dir), bounds=initial_bounds
    )
    before = continue_build(warehouse, first_run_time)
    extended_bounds = CalendarBounds(plan.bounds.first_day, last_day)
    after = build_star(warehouse, plan.locations, run_time, bounds=extended_bounds)

    null_month_row = spark.range(1, numPartitions=1)
    df = after.models["dim_date"].select(*_FISCAL_MONTH_KEY, "date_day", "dw_load_ts")
    for other_df in (
        null_month_row,
        _count_rows_by_fiscal_month(before, "before"),
        _count_rows_by_fiscal_month(after, "after"),
    ):
        df = df.unionByName(other_df, allowMissingColumns=True)
    count_cols = ("trips_before", "trips_after", "view_rows_before", "view_rows_after")
    return df.groupBy(*_FISCAL_MONTH_KEY).agg(
        count("date_day").alias("day_count"),
        F.max("dw_load_ts").alias("loaded_at"),
        *(sum_or_zero(name).alias(name) for name in count_cols),
    )


def _read_published_rows(spark: SparkSession, count_col: str) -> DataFrame:
    """Return each model's object type and row count from a new session sharing only the catalog."""
    session = spark.newSession()

    def describe_model(model: str, schema: str) -> DataFrame:
        is_view = session.catalog.getTable(f"{schema}.{model}").tableType == "VIEW"
        return session.table(f"{schema}.{model}").agg(
            lit(model).alias("model"),
            lit(schema).alias("schema_name"),
            lit("view" if is_view else "table").alias("object_type"),
            count("*").alias(count_col),
        )

    location = new_scratch_location(spark)
    union_all(describe_model(m.name, m.layer) for m in MODELS.values()).write.parquet(
        location
    )
    return spark.read.parquet(location)


def run_star_catalog_publish(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the models to the catalog and show that the views reflect new source rows.

    This demo copies both sources into catalog tables, builds and publishes the models from them,
    then appends the delta batches to the copies. New sessions count each model's rows before and
    after. To publish a build of the real sources, use ``star_build`` with ``publish``.
    """
    warehouse = Warehouse(spark, target)
    copies = {source: f"{_COPIES_SCHEMA}.{source.name}" for source in (TRIPS, WEATHER)}
    for source, name in copies.items():
        df = source.read(spark, source_dir)
        location = f"{warehouse.location}/_{_COPIES_SCHEMA}/{uuid4().hex}"
        df.write.parquet(location)
        register_parquet(warehouse, name, location, df.schema)
    build_star(
        warehouse, {source.name: [name] for source, name in copies.items()}, run_time
    )
    publish_models(warehouse, run_time)

    before = _read_published_rows(spark, "rows_before")
    for source, name in copies.items():
        DELTA_BY_SOURCE[source.name].read(spark, source_dir).write.insertInto(name)
    after = _read_published_rows(spark, "rows_after")
    return before.join(after, ["model", "schema_name", "object_type"])

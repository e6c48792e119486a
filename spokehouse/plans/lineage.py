"""The star schema's models, with their dependencies and materializations."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.dates import DEFAULT_BOUNDS, CalendarBounds
from spokehouse.models import calendar, daily, dimensions, facts, staging
from spokehouse.sources.inputs import TRIPS, WEATHER
from spokehouse.sources.warehouse import Table, Warehouse

VIEW = "view"
INCREMENTAL = "incremental"
TABLE = "table"


@dataclass(frozen=True)
class Model:
    """A view or table of the star schema."""

    name: str
    materialized: str
    transform: Callable[..., DataFrame]
    reads: tuple[str, ...] = ()
    open_table: Callable[[Warehouse, str], Table] = Warehouse.table

    @property
    def layer(self) -> str:
        """``stage`` for staging models, ``mart`` for user-facing models."""
        return "stage" if self.name.startswith("stg_") else "mart"

    def rows(
        self,
        spark: SparkSession,
        inputs: Sequence[DataFrame],
        run_time: datetime,
        bounds: CalendarBounds = DEFAULT_BOUNDS,
    ) -> DataFrame:
        """Apply the transform to the model's inputs; the calendar is generated from ``bounds``."""
        if self.reads:
            return self.transform(*inputs, run_time)
        return self.transform(spark, run_time, bounds.first_day, bounds.last_day)


SOURCES = {source.name: source for source in (TRIPS, WEATHER)}

# Topologically ordered: every model is listed after its dependencies.
MODELS = {
    model.name: model
    for model in (
        Model("stg_trips", VIEW, staging.stg_trips, (TRIPS.name,)),
        Model("stg_weather", VIEW, staging.stg_weather, (WEATHER.name,)),
        Model("stg_station", VIEW, staging.stg_station, (TRIPS.name,)),
        Model(
            "stg_trips_daily", VIEW, daily.stg_trips_daily, ("stg_trips", "stg_weather")
        ),
        Model("stg_date", INCREMENTAL, calendar.generate_calendar),
        Model("dim_date", TABLE, lambda df, _run_time: df, ("stg_date",)),
        Model("dim_city", TABLE, dimensions.dim_city, ("stg_weather",)),
        Model("dim_station", TABLE, dimensions.dim_station, ("stg_station",)),
        Model("dim_user_type", TABLE, dimensions.dim_user_type, ("stg_trips",)),
        Model("dim_weather", TABLE, dimensions.dim_weather, ("stg_weather",)),
        Model(
            "stg_trips_daily_weather",
            VIEW,
            daily.stg_trips_daily_weather,
            ("stg_trips_daily", "stg_weather", "dim_date"),
        ),
        Model(
            "fact_trip",
            TABLE,
            facts.fact_trip,
            ("stg_trips", "dim_station", "dim_user_type"),
            open_table=facts.trip_fact_table,
        ),
        Model(
            "fact_trips_daily",
            TABLE,
            facts.fact_trips_daily,
            ("stg_trips_daily", "dim_weather"),
        ),
    )
}

STORED_MODELS = tuple(
    name for name, model in MODELS.items() if model.materialized != VIEW
)
MART_MODELS = tuple(name for name, model in MODELS.items() if model.layer == "mart")


def get_downstream_models(changed: Collection[str]) -> set[str]:
    """Return the changed models and all transitive dependents of the changed sources or models."""
    if unknown := set(changed) - SOURCES.keys() - MODELS.keys():
        raise ValueError(f"no such source or model: {', '.join(sorted(unknown))}")
    affected = set(changed)
    for model in MODELS.values():
        if affected.intersection(model.reads):
            affected.add(model.name)
    return affected - SOURCES.keys()


def get_upstream_tables(name: str) -> set[str]:
    """Return the stored models that a model depends on, directly or through views."""
    parents = MODELS.keys() & MODELS[name].reads
    indirect_deps = (
        get_upstream_tables(parent) for parent in parents.difference(STORED_MODELS)
    )
    return parents.intersection(STORED_MODELS).union(*indirect_deps)

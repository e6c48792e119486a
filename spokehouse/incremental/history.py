"""SCD Type 2 history of station names and coordinates; the dimension keeps only the latest."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, lit, struct

from spokehouse.functions.admission import is_fact_eligible
from spokehouse.functions.clock import period_start
from spokehouse.models.staging import (
    BUSINESS_KEY,
    ROUTE_KEY,
    STATION_ATTRIBUTES,
    extract_station_observations,
)
from spokehouse.operators.lookup import Lookup
from spokehouse.operators.ordered import with_previous_row, with_running_totals
from spokehouse.sources.inputs import TRIPS
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Warehouse

# Split windows by day to avoid skew: a busy station appears in every load and may change in each.
_DAILY_WINDOW_ARGS = {
    "group_by": ["station_id"],
    "slice_by": ["load_date"],
    "order_by": ["valid_from"],
}

# Limits join fan-out: a trip is compared with each station version starting in its load period.
MAX_VERSIONS_PER_PERIOD = 64
_PERIOD_LENGTHS = (
    timedelta(days=30),
    timedelta(days=1),
    timedelta(hours=1),
    timedelta(minutes=1),
)


def station_history(trips: DataFrame) -> DataFrame:
    """Build numbered station versions, each valid from the load in which it first appears.

    Conflicting values within a load resolve to the maximum, as in the dimension. Reverting to
    earlier values creates a new version. Trips without a load time are ignored.
    """
    snapshots = (
        extract_station_observations(trips)
        .filter(isnotnull("src_load_ts_utc"))
        .groupBy("station_id", col("src_load_ts_utc").alias("valid_from"))
        .agg(*(F.max(name).alias(name) for name in STATION_ATTRIBUTES))
        .withColumn("load_date", col("valid_from").cast("date"))
    )
    changes = with_previous_row(
        snapshots, STATION_ATTRIBUTES, **_DAILY_WINDOW_ARGS
    ).filter(~col("previous").eqNullSafe(struct(*STATION_ATTRIBUTES)))
    versions = with_running_totals(
        changes.drop("previous").withColumn("opened", lit(1)),
        {"number": "opened"},
        **_DAILY_WINDOW_ARGS,
    )
    end_times = versions.selectExpr(
        "station_id", "number - 1 AS number", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["station_id", "number"], "left").select(
        "station_id",
        col("number").cast("int").alias("version"),
        *STATION_ATTRIBUTES,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def _choose_period_length(history: DataFrame) -> timedelta:
    """Return the longest period within the per-station version limit, else one period per load."""
    for length in _PERIOD_LENGTHS:
        counts = history.groupBy(
            "station_id", period_start(col("valid_from"), length)
        ).count()
        if counts.filter(col("count") > MAX_VERSIONS_PER_PERIOD).isEmpty():
            return length
    return timedelta.resolution


def _get_versions_by_load_period(
    trips: DataFrame, history: DataFrame, length: timedelta
) -> DataFrame:
    """Return each candidate ``version`` per ``station_id`` and trip load ``period``.

    Candidates are the version valid at the start of the period and any that start during it.
    """
    station_periods = trips.withColumn(
        "valid_from", period_start(col("load_ts"), length)
    ).select(
        explode(array(*ROUTE_KEY)).alias("station_id"),
        "valid_from",
        lit(0).alias("opened"),
    )
    timeline = (
        station_periods.dropna()
        .unionByName(history.select("station_id", "valid_from", lit(1).alias("opened")))
        .groupBy("station_id", "valid_from")
        .agg(F.max("opened").alias("opened"))
        .withColumn("load_date", col("valid_from").cast("date"))
    )
    versioned = with_running_totals(
        timeline, {"version": "opened"}, **_DAILY_WINDOW_ARGS
    )
    period = period_start(col("valid_from"), length)
    return versioned.select(
        "station_id", period.alias("period"), col("version").cast("int")
    )


def trips_station_as_of(trips: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each cleansed trip to its start and end station versions at its ``load_ts``.

    A range join would compare every trip at a busy station with all of that station's versions.
    Instead, an equi-join on station and period narrows the candidates for the range check.
    The version is null if the station id or load time is missing.
    """
    length = _choose_period_length(history)
    attributes = history.select(
        "station_id", "version", *STATION_ATTRIBUTES, "valid_from", "valid_to"
    )
    versions = _get_versions_by_load_period(trips, history, length).join(
        attributes, ["station_id", "version"]
    )
    version_lookup = Lookup(materialize(versions), ["station_id", "period"])
    load_ts = col("load_ts")
    columns = [*BUSINESS_KEY, "start_time", "load_ts"]
    joined = trips.select(*columns, *ROUTE_KEY)
    for endpoint in ("start", "end"):
        key, prefix = [
            col(f"{endpoint}_station_id"),
            period_start(load_ts, length),
        ], f"{endpoint}_"
        valid_from = col(f"{endpoint}_valid_from")
        valid_to = col(f"{endpoint}_valid_to")
        is_valid = (valid_from <= load_ts) & (valid_to.isNull() | (load_ts < valid_to))
        joined = version_lookup.join(
            joined, on=key, where=is_valid, prefix=prefix, skew_from=trips
        )
        columns += [
            prefix + name for name in ("station_id", "version", *STATION_ATTRIBUTES)
        ]
    return joined.select(*columns)


def run_station_history(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the ``station_history`` table, with a validity interval for each version."""
    history = station_history(TRIPS.read(spark, source_dir))
    return Warehouse(spark, target).table("station_history").replace(history)


def run_trips_station_as_of(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write ``station_history`` and join eligible trips to station versions as of load time."""
    history = run_station_history(spark, source_dir, target)
    return trips_station_as_of(
        TRIPS.read(spark, source_dir).filter(is_fact_eligible()), history
    )

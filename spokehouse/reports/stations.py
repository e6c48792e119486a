"""Reports on station traffic and changes in bike inventory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    greatest,
    hour,
    inline,
    least,
    lit,
    row_number,
    struct,
    trunc,
)

from spokehouse.functions.admission import is_fact_eligible
from spokehouse.models.staging import read_admitted_trips, stg_station, stg_trips
from spokehouse.operators.frames import all_not_null
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.inputs import TRIPS
from spokehouse.sources.scratch import materialize

TOP_STATIONS = 10


def station_daily_flow(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and the min and max running balance per station and day.

    The balance starts each day at 0, and events with the same timestamp are netted together.
    Minimums and maximums are computed per hour, then offset by the hour's opening balance, so
    that no task holds more than one hour of the busiest station's events.
    """
    event_structs = [
        struct(
            col(station_column).alias("station_id"),
            col(time_column).alias("at"),
            lit(delta).alias("change"),
        )
        for station_column, time_column, delta in (
            ("start_station_id", "start_time", -1),
            ("end_station_id", "stop_time", 1),
        )
    ]
    timestamp_flows = (
        trips.select(inline(array(*event_structs)))
        .filter(all_not_null("station_id", "at"))
        .groupBy("station_id", "at")
        .agg(
            count_if(col("change") < 0).alias("departures"),
            F.sum("change").alias("net"),
        )
        .withColumns({"flow_date": col("at").cast("date"), "hour": hour("at")})
    )

    group_keys = ["station_id", "flow_date"]
    hour_window = Window.partitionBy(*group_keys, "hour").orderBy("at")
    hourly_flows = (
        timestamp_flows.withColumn("balance", F.sum("net").over(hour_window))
        .groupBy(*group_keys, "hour")
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("net").alias("net"),
            F.min("balance").alias("lowest"),
            F.max("balance").alias("highest"),
        )
    )

    opening_balance = col("opening")
    day_window = Window.partitionBy(*group_keys).orderBy("hour")
    return (
        hourly_flows.withColumn("opening", F.sum("net").over(day_window) - col("net"))
        .groupBy(*group_keys)
        .agg(
            F.sum("departures").alias("departures"),
            (F.sum("departures") + F.sum("net")).alias("arrivals"),
            F.sum("net").alias("net_flow"),
            least(lit(0), F.min(opening_balance + col("lowest"))).alias("min_balance"),
            greatest(lit(0), F.max(opening_balance + col("highest"))).alias(
                "max_balance"
            ),
        )
    )


def _compute_prior_month_ranks(counts: DataFrame, top_stations: DataFrame) -> DataFrame:
    """Compute each top station's prior-month rank by counting stations ranked at or above it."""
    prior_counts = counts.withColumn("month_start", add_months("month_start", 1))
    thresholds = prior_counts.join(
        top_stations, ["month_start", "station_id"], "left_semi"
    ).select(
        "month_start",
        col("station_id").alias("leader_id"),
        col("standing").alias("bar"),
    )
    return (
        Lookup(materialize(thresholds), ["month_start"])
        .join(prior_counts, "inner", where=col("standing") <= col("bar"))
        .groupBy("month_start", col("leader_id").alias("station_id"))
        .agg(count("*").cast("int").alias("prior_rank"))
    )


def rank_top_stations_monthly(
    trips: DataFrame, stations: DataFrame, top_n: int = TOP_STATIONS
) -> DataFrame:
    """Return each month's top stations by departures, with their share and prior-month rank.

    Ties go to the lower station ID. To avoid ranking a full month, each task emits only its local
    top N, and prior-month ranks are computed by counting.
    """
    counts = materialize(
        trips.filter(all_not_null("trip_date", "start_station_id"))
        .groupBy(
            trunc("trip_date", "month").alias("month_start"),
            col("start_station_id").alias("station_id"),
        )
        .agg(count("*").alias("departures"))
    ).withColumn("standing", struct(-col("departures"), "station_id"))
    monthly_totals = counts.groupBy("month_start").agg(
        F.sum("departures").alias("month_trips")
    )

    rank = row_number().over(Window.partitionBy("month_start").orderBy("standing"))
    top_stations = counts.withColumn("station_rank", rank).filter(
        col("station_rank") <= top_n
    )
    return (
        top_stations.join(monthly_totals, "month_start")
        .join(
            _compute_prior_month_ranks(counts, top_stations),
            ["month_start", "station_id"],
            "left",
        )
        .join(stations.select("station_id", "station_name"), "station_id", "left")
        .select(
            "month_start",
            "station_rank",
            "station_id",
            "station_name",
            "departures",
            (col("departures") / col("month_trips")).alias("month_share"),
            "prior_rank",
        )
    )


def run_station_daily_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report departures, arrivals and the bike balance range for each station and day."""
    return station_daily_flow(read_admitted_trips(spark, source_dir))


def run_top_stations_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the ten busiest start stations of each month."""
    trips = TRIPS.read(spark, source_dir)
    return rank_top_stations_monthly(
        stg_trips(trips).filter(is_fact_eligible()), stg_station(trips)
    )

"""Demand models: system-wide daily trips given the weather, and per-station forecasts."""

from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    get,
    least,
    lit,
    median,
    sequence,
    trunc,
    when,
)

from spokehouse.functions.aggregates import sum_or_zero
from spokehouse.functions.dates import is_weekend
from spokehouse.functions.numbers import is_finite
from spokehouse.functions.weather import DAILY_MEASURES
from spokehouse.learning.linear import HOLDOUT_START, fit, linear_predictor
from spokehouse.models.staging import read_admitted_trips, read_valid_reports
from spokehouse.operators.frames import all_not_null
from spokehouse.reports.weather_effects import join_daily_trips_and_weather
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Warehouse

FORECAST_FROM = date(2021, 4, 1)
FORECAST_DAYS = 28
LEVEL_DAYS = 28

# Weight, in trips, of the system-wide prior used to smooth each station's day-of-week profile.
_PRIOR_TRIPS = 100
_WEEKDAYS = range(7)


def _demand_features() -> dict[str, Column]:
    measures = {name: col(name) for name in DAILY_MEASURES}
    return {**measures, "weekend": is_weekend(col("trip_date"))}


def train_demand_model(daily_stats: DataFrame) -> DataFrame:
    """Fit an OLS regression of daily trips on weather and a weekend flag; return coefficients."""
    examples = daily_stats.filter(
        reduce(and_, (is_finite(col(name)) for name in DAILY_MEASURES))
    )
    examples = examples.withColumns(
        {**_demand_features(), "label": col("trip_count"), "weight": lit(1)}
    )
    return fit(LinearRegression(solver="normal"), examples, list(_demand_features()))


def _weekday_weights(history: DataFrame, level_start: date) -> DataFrame:
    """Return each station's ``recent_trips`` and weighted day-of-week counts (``weekdays``).

    Each week is weighted by its trip count, capped at the station's weekly median. This limits the
    influence of sparse or partial weeks and of spikes such as festivals, at any station size.
    """
    day, trips = col("trip_date"), col("trips")
    week_window = Window.partitionBy("station_id", trunc(day, "week"))
    week_columns = {
        "week_trips": F.sum(trips).over(week_window),
        "opens_week": day == F.min(day).over(week_window),
    }
    week_trips = col("week_trips")
    weekly_median = median(when(col("opens_week"), week_trips)).over(
        Window.partitionBy("station_id")
    )
    weekday_totals = [
        sum_or_zero(when(F.weekday(day) == n, col("weight"))) for n in _WEEKDAYS
    ]
    return (
        history.withColumns(week_columns)
        .withColumn("weight", trips * least(lit(1), weekly_median / week_trips))
        .groupBy("station_id")
        .agg(
            sum_or_zero(when(day >= level_start, trips)).alias("recent_trips"),
            array(*weekday_totals).alias("weekdays"),
            F.sum("weight").alias("all_days"),
        )
    )


def station_demand_forecast(
    trips: DataFrame,
    first_day: date = FORECAST_FROM,
    horizon_days: int = FORECAST_DAYS,
    level_days: int = LEVEL_DAYS,
) -> DataFrame:
    """Return forecast and actual daily departures per station, training only on earlier trips.

    The forecast distributes the station's mean weekly trips over the last ``level_days`` according
    to its long-run day-of-week profile. Profiles of stations with little history are shrunk
    towards the system-wide profile.
    """
    day = col("trip_date")
    daily_counts = materialize(
        trips.filter(
            all_not_null("start_station_id")
            & (day < first_day + timedelta(days=horizon_days))
        )
        .groupBy(col("start_station_id").alias("station_id"), day)
        .agg(count("*").alias("trips"))
    )
    level_start = first_day - timedelta(days=level_days)
    stations = materialize(
        _weekday_weights(daily_counts.filter(day < first_day), level_start)
    )
    system_profile = stations.agg(
        array(*(F.sum(col("weekdays")[n]) / F.sum("all_days") for n in _WEEKDAYS))
    ).scalar()

    weekday = F.weekday(day)
    share = (get("weekdays", weekday) + _PRIOR_TRIPS * get(system_profile, weekday)) / (
        col("all_days") + _PRIOR_TRIPS
    )
    return (
        stations.withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("trip_date", date_add(lit(first_day), "ahead"))
        .join(
            daily_counts.filter(day >= first_day), ["station_id", "trip_date"], "left"
        )
        .select(
            "station_id",
            day.alias("forecast_date"),
            coalesce("trips", lit(0)).alias("actual_trips"),
            (col("recent_trips") * len(_WEEKDAYS) / level_days * share).alias(
                "forecast_trips"
            ),
        )
    )


def run_daily_demand_regression(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    hold_out_from: date = HOLDOUT_START,
) -> DataFrame:
    """Fit and store ``daily_demand_model``, then predict the trip count for each day."""
    trips = read_admitted_trips(spark, source_dir)
    reports = read_valid_reports(spark, source_dir)
    daily_stats = materialize(
        join_daily_trips_and_weather(trips, reports).filter(
            all_not_null(*DAILY_MEASURES)
        )
    )
    is_training = col("trip_date") < hold_out_from
    table = Warehouse(spark, target).table("daily_demand_model")
    coefficients = table.replace(train_demand_model(daily_stats.filter(is_training)))
    return daily_stats.select(
        "trip_date",
        "trip_count",
        is_training.alias("is_training"),
        linear_predictor(coefficients, _demand_features()).alias("predicted_trips"),
    )


def run_station_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    first_day: date = FORECAST_FROM,
    level_days: int = LEVEL_DAYS,
) -> DataFrame:
    """Forecast each station's daily departures over a four-week horizon, alongside actuals."""
    trips = read_admitted_trips(spark, source_dir)
    return station_demand_forecast(trips, first_day, level_days=level_days)

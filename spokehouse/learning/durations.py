"""Predict trip duration from features available at the start of the trip."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    hour,
    isnull,
    least,
    lit,
    log,
    sqrt,
)

from spokehouse.learning import features
from spokehouse.learning.features import DEFAULT_FEATURE_BOUNDS, FeatureBounds
from spokehouse.learning.linear import HOLDOUT_START, fit, linear_predictor
from spokehouse.models.staging import read_admitted_trips
from spokehouse.sources.warehouse import Warehouse

# Fallback prediction when there is no training data.
PRIOR_SEC = 600
RUSH_HOURS = (7, 8, 9, 16, 17, 18)

# Approximate undocking and docking overhead, expressed as an equivalent riding distance.
_DISTANCE_OFFSET_KM = 0.25
_DISTANCE_BINS_PER_LOG_UNIT = 20


def _duration_features(credible: FeatureBounds) -> dict[str, Column]:
    """Return the feature expressions. Distance is binned in 5% steps to reduce cardinality."""
    distance_bin = floor(
        log(features.trip_distance_km(credible) + _DISTANCE_OFFSET_KM)
        * _DISTANCE_BINS_PER_LOG_UNIT
    )
    log_distance = distance_bin / _DISTANCE_BINS_PER_LOG_UNIT
    return {
        "log_distance": log_distance,
        "log_distance_squared": log_distance * log_distance,
        "no_distance": features.trip_distance_km(credible).isNull(),
        "returns_to_start": features.returns_to_start(),
        "customer": features.rider_label() == features.CUSTOMER,
        "subscriber": features.rider_label() == features.SUBSCRIBER,
        "no_birth_year": isnull("birth_year"),
        "weekend": features.starts_on_weekend(),
        "rush_hour": hour("start_time").isin(*RUSH_HOURS),
    }


def _clip_duration(seconds: Column, credible: FeatureBounds) -> Column:
    return greatest(
        lit(credible.shortest_sec), least(seconds, lit(credible.longest_sec))
    )


def train_duration_model(
    trips: DataFrame, credible: FeatureBounds = DEFAULT_FEATURE_BOUNDS
) -> DataFrame:
    """Fit a linear regression of log duration and return its coefficients.

    The model is fitted to the mean label per feature combination, aggregated in one scan. Each
    combination is weighted by the square root of its trip count so duplicates cannot dominate.
    """
    terms = _duration_features(credible)
    examples = trips.groupBy(*(term.alias(name) for name, term in terms.items())).agg(
        avg(log(_clip_duration(col("tripduration_sec"), credible))).alias("label"),
        sqrt(count("*")).alias("weight"),
    )
    estimator = LinearRegression(solver="normal", regParam=0.001)
    return fit(estimator, examples, list(terms), math.log(PRIOR_SEC))


def predict_duration_seconds(
    coefficients: DataFrame, credible: FeatureBounds = DEFAULT_FEATURE_BOUNDS
) -> Column:
    """Predict the typical trip duration in seconds, clipped so it is always finite and positive."""
    return _clip_duration(
        exp(linear_predictor(coefficients, _duration_features(credible))), credible
    )


def run_trip_duration_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    hold_out_from: date = HOLDOUT_START,
    credible: FeatureBounds = DEFAULT_FEATURE_BOUNDS,
) -> DataFrame:
    """Train and store ``trip_duration_model``, then predict durations for the holdout trips."""
    trips = read_admitted_trips(spark, source_dir).filter(col("tripduration_sec") > 0)
    is_training = col("trip_date") < hold_out_from
    table = Warehouse(spark, target).table("trip_duration_model")
    coefficients = table.replace(
        train_duration_model(trips.filter(is_training), credible)
    )
    return trips.filter(~is_training).select(
        "bike_id",
        "row_num",
        "start_time",
        col("tripduration_sec").alias("tripduration_seconds"),
        predict_duration_seconds(coefficients, credible).alias("predicted_sec"),
    )

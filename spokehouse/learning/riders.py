"""Classify riders as casual customers or subscribers for trips with a missing user type."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    exp,
    floor,
    hour,
    isnotnull,
    isnull,
    log,
    when,
)

from spokehouse.functions.dates import age_in_year_of
from spokehouse.learning import features
from spokehouse.learning.features import DEFAULT_FEATURE_BOUNDS, FeatureBounds
from spokehouse.learning.linear import HOLDOUT_START, fit, linear_predictor
from spokehouse.models.staging import read_admitted_trips
from spokehouse.sources.warehouse import Warehouse

MIDDAY_HOURS = (10, 16)
UNKNOWN_GENDER = 0

_AGE_BIN_YEARS = 5
_BINS_PER_LOG_UNIT = 5


def _binned_log(value: Column) -> Column:
    return floor(log(value) * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT


def _rider_features(credible: FeatureBounds) -> dict[str, Column]:
    """Return the feature expressions. Continuous features are binned to reduce cardinality."""
    raw_age = age_in_year_of(col("trip_date"), col("birth_year"))
    age = when(raw_age.between(credible.youngest_age, credible.oldest_age), raw_age)
    duration = col("tripduration_sec")
    valid_duration = when(
        duration.between(credible.shortest_sec, credible.longest_sec), duration
    )
    return {
        "age": age - age % _AGE_BIN_YEARS,
        "no_age": age.isNull(),
        "no_birth_year": isnull("birth_year"),
        "gender_untold": col("gender") == UNKNOWN_GENDER,
        "log_seconds": _binned_log(valid_duration),
        "no_seconds": valid_duration.isNull(),
        "log_distance": _binned_log(features.trip_distance_km(credible)),
        "no_distance": features.trip_distance_km(credible).isNull(),
        "returns_to_start": features.returns_to_start(),
        "weekend": features.starts_on_weekend(),
        "midday": hour("start_time").between(*MIDDAY_HOURS),
    }


def train_rider_model(
    trips: DataFrame, credible: FeatureBounds = DEFAULT_FEATURE_BOUNDS
) -> DataFrame:
    """Fit a customer vs. subscriber logistic regression on labelled trips; return coefficients.

    A single scan counts trips per combination of features and label. The optimizer iterates over
    these weighted combinations, whose number is bounded regardless of trip volume.
    """
    terms = _rider_features(credible)
    is_customer = (
        (features.rider_label() == features.CUSTOMER).cast("double").alias("label")
    )
    examples = trips.groupBy(
        is_customer, *(term.alias(name) for name, term in terms.items())
    ).agg(count("*").alias("weight"))
    estimator = LogisticRegression(family="binomial", regParam=0.0001, tol=0.0001)
    return fit(estimator, examples, list(terms))


def customer_probability(
    coefficients: DataFrame, credible: FeatureBounds = DEFAULT_FEATURE_BOUNDS
) -> Column:
    """Return the predicted probability that the rider is a customer; never null."""
    return 1 / (1 + exp(-linear_predictor(coefficients, _rider_features(credible))))


def run_user_type_classifier(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    hold_out_from: date = HOLDOUT_START,
    credible: FeatureBounds = DEFAULT_FEATURE_BOUNDS,
) -> DataFrame:
    """Train and store ``user_type_model``, then score all unlabelled and holdout trips."""
    label = features.rider_label()
    trips = read_admitted_trips(spark, source_dir).filter(
        isnotnull("trip_date")
        & (label.isNull() | label.isin(features.CUSTOMER, features.SUBSCRIBER))
    )
    is_training = label.isNotNull() & (col("trip_date") < hold_out_from)
    table = Warehouse(spark, target).table("user_type_model")
    coefficients = table.replace(train_rider_model(trips.filter(is_training), credible))
    return trips.filter(~is_training).select(
        "bike_id",
        "row_num",
        "start_time",
        label.alias("label"),
        customer_probability(coefficients, credible).alias("customer_probability"),
    )

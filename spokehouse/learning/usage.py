"""Cluster stations into usage types (e.g. home, office, leisure, night) by trip start hour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    sqrt,
    transform,
    zip_with,
)

from spokehouse.models.staging import read_admitted_trips
from spokehouse.operators.concurrency import SparkThreadPool
from spokehouse.operators.frames import all_not_null
from spokehouse.sources.scratch import materialize

NUM_CLUSTERS = 4
MIN_DEPARTURES = 20

# k-means finds a local optimum, so try several seeds, and retry with more if clusters stay empty.
_STARTS, _MAX_STARTS = 4, 32
# Effectively unlimited: each iteration lowers the cost, so the centroids always converge.
_MAX_ITERATIONS = 2**31 - 1
_HOURS = range(24)


class EmptyClusterError(RuntimeError):
    """Raised when every k-means run leaves at least one cluster empty."""


def hourly_profiles(
    trips: DataFrame, min_departures: int = MIN_DEPARTURES
) -> DataFrame:
    """Return the share of departures by hour for each station with at least ``min_departures``."""
    counts = col("counts")
    return (
        trips.filter(all_not_null("start_station_id", "start_time"))
        .withColumn("hour", F.hour("start_time"))
        .groupBy(col("start_station_id").alias("station_id"))
        .agg(
            F.count("*").alias("departures"),
            array(*(count_if(col("hour") == hour) for hour in _HOURS)).alias("counts"),
        )
        .filter(col("departures") >= min_departures)
        .select(
            "station_id",
            "departures",
            (array_position(counts, array_max(counts)) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform(counts, lambda count: count / col("departures")).alias("profile"),
        )
    )


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty clusters.

    MLlib fails if initialization finds fewer centroids than clusters, so the input must have at
    least ``num_clusters`` distinct points. Initialization gets one step per cluster plus one extra.
    """

    def fit_with_seed(seed: int) -> tuple[int, float, int, KMeansModel]:
        kmeans = KMeans(k=num_clusters, seed=seed, initSteps=num_clusters + 1, tol=1e-6)
        model = kmeans.setMaxIter(_MAX_ITERATIONS).fit(features_df)
        return (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
            seed,
            model,
        )

    with SparkThreadPool(features_df.sparkSession, _STARTS) as pool:
        for first_seed in range(0, _MAX_STARTS, _STARTS):
            n_empty, _, _, best = min(
                pool.map(fit_with_seed, range(first_seed, first_seed + _STARTS))
            )
            if not n_empty:
                return best
    raise EmptyClusterError(
        f"{_MAX_STARTS} starts all left a cluster empty; ask for fewer than {num_clusters}"
    )


def station_usage_clusters(
    trips: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster hourly profiles and return each station's cluster and distance to its centroid.

    Stations are weighted equally. Clusters are numbered from 0 in order of minimum station ID.
    """
    profiles = materialize(hourly_profiles(trips))
    effective_k = min(num_clusters, profiles.select("profile").distinct().count())
    if effective_k > 1:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        predictions = _fit_best_kmeans(features_df, effective_k).transform(features_df)
    else:
        predictions = profiles.withColumn("prediction", lit(0))

    # One row per cluster, so this is small enough to broadcast.
    centroids = materialize(
        predictions.groupBy("prediction").agg(
            F.min("station_id").alias("first_station"),
            array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias("centre"),
        )
    )
    sorted_ids = centroids.agg(sort_array(collect_list("first_station"))).scalar()
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    return predictions.join(broadcast(centroids), "prediction").select(
        "station_id",
        "departures",
        "peak_hour",
        (array_position(sorted_ids, col("first_station")) - 1)
        .cast("int")
        .alias("cluster_id"),
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "centre_distance"
        ),
    )


def run_station_usage_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster stations by their hourly departure profiles."""
    return station_usage_clusters(read_admitted_trips(spark, source_dir))

"""Tests for ML model accuracy on the holdout period and for data leakage from it."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from spokehouse.learning import usage
from spokehouse.learning.demand import (
    FORECAST_FROM,
    run_daily_demand_regression,
    run_station_demand_forecast,
    station_demand_forecast,
)
from spokehouse.learning.durations import (
    predict_duration_seconds,
    run_trip_duration_model,
)
from spokehouse.learning.features import FeatureBounds
from spokehouse.learning.linear import HOLDOUT_START
from spokehouse.learning.riders import run_user_type_classifier
from spokehouse.learning.usage import run_station_usage_clusters, station_usage_clusters
from spokehouse.models.staging import read_admitted_trips
from spokehouse.sources.inputs import TRIPS
from spokehouse.sources.warehouse import Warehouse
from tests.comparing import (
    query_admitted_trips,
    assert_same_rows,
    query_reference_result,
)
from tests.rows import (
    report,
    create_df_from_columns,
    make_staged_trips,
    trip,
    write_sources,
)

HOLD_OUT_CONDITION = f"trip_date >= DATE '{HOLDOUT_START}'"


def test_demand_model_matches_least_squares_fit_on_training_days(
    spark, source_dir, target
):
    trips_per_day = Counter(
        day for (day,) in query_admitted_trips(source_dir, "trip_date")
    )
    means = "avg(temp_k), avg(humidity_pct), avg(cloud_pct), avg(wind_speed)"
    query = f"SELECT weather_date, {means} FROM stated GROUP BY ALL ORDER BY ALL"
    days = [
        day
        for day in query_reference_result("valid_reports", source_dir, query)
        if None not in day
    ]
    days = [day for day in days if day[0] in trips_per_day]
    design_matrix = np.array(
        [[1, *weather, day.weekday() >= 5] for day, *weather in days]
    )
    counts = np.array([trips_per_day[day] for day, *_ in days])
    is_training = np.array([day < HOLDOUT_START for day, *_ in days])
    expected_coefs = np.linalg.lstsq(design_matrix[is_training], counts[is_training])[0]

    rows = sorted(run_daily_demand_regression(spark, source_dir, target).collect())
    assert [row[1:3] for row in rows] == list(zip(counts, is_training))
    assert [row.predicted_trips for row in rows] == pytest.approx(
        design_matrix @ expected_coefs, abs=1e-8
    )
    saved_coefs = dict(
        Warehouse(spark, target).table("daily_demand_model").read().collect()
    )
    assert saved_coefs["temp_k"] == pytest.approx(expected_coefs[1])


def test_duration_model_beats_median_baseline_on_holdout(spark, sample_dir):
    training_filter = f"tripduration_seconds > 0 AND NOT {HOLD_OUT_CONDITION}"
    ((median_duration,),) = query_admitted_trips(
        sample_dir, "median(tripduration_seconds)", training_filter
    )
    rows = run_trip_duration_model(spark, sample_dir).collect()
    actual, predicted = np.log([row[3:] for row in rows]).T
    assert (
        np.abs(predicted - actual).mean()
        < 0.5 * np.abs(np.log(median_duration) - actual).mean()
    )


def test_every_holdout_trip_gets_a_finite_predicted_duration(spark, awkward_dir):
    rows = run_trip_duration_model(spark, awkward_dir).collect()
    columns = "bike_id, row_num, start_time, tripduration_seconds"
    holdout_trips = query_admitted_trips(
        awkward_dir, columns, f"tripduration_seconds > 0 AND {HOLD_OUT_CONDITION}"
    )
    assert_same_rows([row[:4] for row in rows], holdout_trips)
    assert all(0 < row.predicted_sec < np.inf for row in rows)


def test_holdout_durations_do_not_leak_into_predictions(spark, tiny_dir, tmp_path):
    modified_duration = expr(
        f"if({HOLD_OUT_CONDITION} AND tripduration_seconds > 0, 7, tripduration_seconds)"
    )
    trips = TRIPS.read(spark, tiny_dir).withColumn(
        "tripduration_seconds", modified_duration
    )
    trips.write.parquet(TRIPS.location(tmp_path))
    assert_same_rows(
        run_trip_duration_model(spark, str(tmp_path)).drop("tripduration_seconds"),
        run_trip_duration_model(spark, tiny_dir).drop("tripduration_seconds"),
    )


def test_classifier_has_high_auc_on_holdout(spark, sample_dir):
    scores = defaultdict(list)
    for row in run_user_type_classifier(spark, sample_dir).collect():
        scores[row.label].append(row.customer_probability)
    score_diffs = np.subtract.outer(scores["customer"], scores["subscriber"])
    assert (np.sign(score_diffs).mean() + 1) / 2 > 0.9


def test_every_holdout_or_unlabelled_trip_gets_a_probability(spark, awkward_dir):
    rows = run_user_type_classifier(spark, awkward_dir).collect()
    expected = query_admitted_trips(
        awkward_dir,
        "bike_id, row_num, start_time, nullif(lower(trim(user_type, ' ')), '') AS kind",
        "(kind IS NULL AND trip_date IS NOT NULL)"
        f" OR (kind IN ('customer', 'subscriber') AND {HOLD_OUT_CONDITION})",
    )
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.customer_probability <= 1 for row in rows)


@pytest.mark.parametrize(
    "job",
    [run_daily_demand_regression, run_trip_duration_model, run_user_type_classifier],
)
def test_single_training_trip_gives_finite_predictions(spark, tmp_path, job):
    training_date = date(2021, 1, 1)
    source_dir = write_sources(
        tmp_path,
        trips_clean=[trip(trip_date=training_date), trip()],
        weather_clean=[report(weather_date=training_date), report()],
    )
    predictions = [row[-1] for row in job(spark, source_dir).collect()]
    assert predictions and np.isfinite(predictions).all()


def test_saved_model_with_mismatched_terms_is_rejected(spark):
    with pytest.raises(ValueError, match="train it again"):
        predict_duration_seconds(
            create_df_from_columns(spark, term=["intercept"], coefficient=[1.0])
        )


def check_kmeans_and_get_residual_variance(spark, source_dir):
    """Assert that k-means has converged and return the fraction of variance left unexplained."""
    counts = defaultdict(lambda: np.zeros(24))
    for station, hour in query_admitted_trips(
        source_dir, "start_station_id, hour(start_time)"
    ):
        if station is not None and hour is not None:
            counts[station][hour] += 1
    rows = sorted(run_station_usage_clusters(spark, source_dir).collect())
    eligible_stations = [
        (station, n.sum(), n.argmax()) for station, n in counts.items() if n.sum() >= 20
    ]
    assert [row[:3] for row in rows] == sorted(eligible_stations)

    profiles = np.array([counts[row.station_id] / row.departures for row in rows])
    clusters = np.array([row.cluster_id for row in rows])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]
    assert [row.centre_distance for row in rows] == pytest.approx(distances)
    return (distances**2).sum() / ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_usage_clusters_explain_most_of_the_variance(spark, sample_dir):
    assert check_kmeans_and_get_residual_variance(spark, sample_dir) < 0.45


def test_usage_clusters_converge_without_clear_usage_patterns(spark, awkward_dir):
    assert check_kmeans_and_get_residual_variance(spark, awkward_dir) < 1


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [
        ([8, 8], [0, 0]),
        ([9, 8, 9], [0, 1, 0]),
        ([8] * 30 + [1, 2, 3], [0] * 30 + [1, 2, 3]),
    ],
)
def test_up_to_k_distinct_profiles_each_get_their_own_cluster(spark, hours, clusters):
    rows = [
        trip(start_station_id=station, start_time=datetime(2021, 3, 10, hour))
        for station, hour in enumerate(hours)
    ]
    result = station_usage_clusters(make_staged_trips(spark, rows * 20))
    assert_same_rows(result.select("station_id", "cluster_id"), enumerate(clusters))


def test_forecast_roughly_matches_or_beats_recent_mean_baseline(spark, sample_dir):
    departures = Counter(
        query_admitted_trips(sample_dir, "start_station_id, trip_date")
    )
    recent_means = Counter()
    for (station, day), trips in departures.items():
        if station is not None and day is not None and day < FORECAST_FROM:
            recent_means[station] += trips * (day >= date(2021, 3, 4)) / 28

    rows = run_station_demand_forecast(spark, sample_dir).collect()
    station_days = [
        (station, date(2021, 4, day))
        for station in recent_means
        for day in range(1, 29)
    ]
    assert_same_rows(
        [row[:3] for row in rows], [(*key, departures[key]) for key in station_days]
    )
    error = np.linalg.norm([row.forecast_trips - row.actual_trips for row in rows])
    baseline_error = np.linalg.norm(
        [recent_means[row.station_id] - row.actual_trips for row in rows]
    )
    assert error < 1.05 * baseline_error


def test_forecast_learns_station_weekly_seasonality(spark):
    wednesdays = [trip(trip_date=date(2021, 3, day)) for day in (10, 17, 24, 31)]
    forecast = station_demand_forecast(make_staged_trips(spark, wednesdays * 5))
    assert_same_rows(
        forecast.filter("forecast_trips > 0").select("forecast_date", "forecast_trips"),
        [(date(2021, 4, day), 5.0) for day in (7, 14, 21, 28)],
    )


def test_future_trips_do_not_leak_into_forecast(spark, awkward_dir):
    trips = read_admitted_trips(spark, awkward_dir)
    history = trips.filter(col("trip_date") < FORECAST_FROM)
    assert_same_rows(
        station_demand_forecast(history).drop("actual_trips"),
        station_demand_forecast(trips).drop("actual_trips"),
    )


def test_high_volume_station_keeps_own_seasonality_despite_partial_week(spark):
    mondays = [date(2021, 3, 29) - timedelta(weeks=n) for n in range(6)]
    rows = [trip(trip_date=day) for day in mondays] * 2000 + [
        trip(trip_date=date(2021, 2, 14))
    ] * 20
    rows += [
        trip(start_station_id=2, trip_date=day - timedelta(days=1)) for day in mondays
    ] * 2000
    forecast = station_demand_forecast(make_staged_trips(spark, rows)).filter(
        "station_id = 1"
    )
    for row in forecast.collect():
        assert row.forecast_trips == pytest.approx(
            2000 * (row.forecast_date.weekday() == 0), abs=20
        )


def test_duration_bounds_are_configurable(spark, tmp_path):
    rows = [
        trip(trip_date=day, tripduration_seconds=40_000)
        for day in (date(2020, 1, 1), HOLDOUT_START)
    ]
    source_dir = write_sources(tmp_path, trips_clean=rows)
    for bounds, seconds in (FeatureBounds(), 6 * 3600), (
        FeatureBounds(longest_sec=86_400),
        40_000,
    ):
        predicted = run_trip_duration_model(spark, source_dir, credible=bounds)
        assert predicted.first().predicted_sec == pytest.approx(seconds)


def test_clustering_raises_when_every_fit_has_an_empty_cluster(spark, monkeypatch):
    stub_model = SimpleNamespace(
        summary=SimpleNamespace(clusterSizes=[2, 0], trainingCost=1.0)
    )
    monkeypatch.setattr(usage.KMeans, "fit", lambda *_: stub_model)
    rows = [
        trip(start_station_id=hour, start_time=datetime(2021, 1, 1, hour))
        for hour in (1, 2)
    ]
    with pytest.raises(usage.EmptyClusterError):
        station_usage_clusters(make_staged_trips(spark, rows * 20))

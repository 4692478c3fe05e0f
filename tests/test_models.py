"""Tests for the models on holdout months and edge-case inputs."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake import plain_sql
from farelake.plans.models import predictions, queries
from farelake.plans.models.anomalies import score_trips
from farelake.plans.models.forecast import forecast_pickups
from farelake.plans.models.rhythms import cluster_zones
from farelake.schemas import ZONES
from farelake.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    INF,
    assert_same_rows,
    timestamp_at,
    connect_duckdb,
    collect_rows,
    make_stored_trips_df,
    make_df,
    make_trip,
)

HOLDOUT_START_MONTH = queries.FIRST_HELD_OUT_MONTH
VALID_TRIP_FILTER = (
    "trip_distance > 0 AND trip_distance <= 100 AND seconds BETWEEN 60 AND 10800"
)
VALID_CARD_TRIP_FILTER = (
    f"{VALID_TRIP_FILTER} AND payment_type = 1 AND tip_amount BETWEEN 0 AND 50"
)


def read_filtered_trips(data_dir, condition):
    return (
        connect_duckdb(data_dir)
        .sql(
            f"FROM ({plain_sql.get_statement('trips_with_borough')}) WHERE {condition}"
        )
        .df()
    )


def get_training_rows_and_predictions(query, spark, data_dir, condition):
    """Return the training rows, and the holdout rows joined to their predictions."""
    trips = read_filtered_trips(data_dir, condition)
    is_holdout = trips.source_month >= str(HOLDOUT_START_MONTH)
    predicted = query(spark, data_dir).toArrow().to_pandas()
    assert sorted(predicted.row_id) == sorted(trips.row_id[is_holdout])
    return trips[~is_holdout], predicted.merge(
        trips, on="row_id", suffixes=("", "_true")
    )


def test_linear_model_matches_reference_fit(spark, data_dir):
    trips = read_filtered_trips(data_dir, VALID_CARD_TRIP_FILTER).assign(
        minutes=lambda df: df.seconds / 60
    )
    columns = ["trip_distance", "minutes", "passenger_count", "tip_amount"]
    expected = [
        (
            group.borough.iloc[0],
            len(group),
            *map(float, brute_force.linear_fit(group[columns].to_numpy())),
        )
        for _, group in trips.groupby("borough", dropna=False)
        if len(group) >= 100
    ]
    assert_same_rows(queries.tip_linear_model(spark, data_dir), expected)


def test_tip_model_beats_mean_baseline(spark, sample_dir):
    train, holdout = get_training_rows_and_predictions(
        queries.predict_tip, spark, sample_dir, VALID_CARD_TRIP_FILTER
    )
    assert (
        holdout.tip_amount.equals(holdout.tip_amount_true)
        and holdout.predicted_tip.between(0, 50).all()
    )
    error = np.linalg.norm(holdout.tip_amount - holdout.predicted_tip)
    baseline_error = np.linalg.norm(holdout.tip_amount - train.tip_amount.mean())
    assert error < 0.8 * baseline_error


def test_no_tip_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    _, holdout = get_training_rows_and_predictions(
        queries.predict_no_tip, spark, sample_dir, VALID_CARD_TRIP_FILTER
    )
    assert (
        holdout.no_tip.equals(holdout.tip_amount == 0)
        and holdout.no_tip_probability.between(0, 1).all()
    )
    no_tip_count = holdout.no_tip.sum()
    mean_rank = holdout.no_tip_probability.rank()[holdout.no_tip].mean()
    roc_auc = (mean_rank - (no_tip_count + 1) / 2) / (len(holdout) - no_tip_count)
    assert roc_auc > 0.73
    assert holdout.no_tip_probability.mean() == pytest.approx(
        holdout.no_tip.mean(), abs=0.02
    )


def test_duration_model_beats_median_baseline(spark, sample_dir):
    train, holdout = get_training_rows_and_predictions(
        queries.predict_trip_duration, spark, sample_dir, VALID_TRIP_FILTER
    )
    assert (
        holdout.actual_seconds.equals(holdout.seconds)
        and holdout.predicted_seconds.between(60, 10_800).all()
    )
    error = (holdout.seconds - holdout.predicted_seconds).abs().mean()
    baseline_error = (holdout.seconds - train.seconds.median()).abs().mean()
    assert error < 0.36 * baseline_error


def test_holdout_amounts_do_not_leak_into_predictions(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.001")
    is_holdout = F.col("source_month") >= HOLDOUT_START_MONTH
    trips = tables.stored_trips.where("tip_amount BETWEEN 0 AND 50")
    amount_columns = ("tip_amount", "total_amount")
    altered = trips.withColumns(
        {
            name: F.when(is_holdout, 33.0).otherwise(F.col(name))
            for name in amount_columns
        }
    )
    original_result, altered_result = (
        predictions.predict_tips(df, tables.taxi_zones, HOLDOUT_START_MONTH)
        for df in (trips, altered)
    )
    assert_same_rows(
        original_result.drop("tip_amount"), altered_result.drop("tip_amount")
    )


@pytest.mark.parametrize(
    "history",
    [
        [],
        [make_trip()],
        [
            make_trip(),
            make_trip(tip_amount=0.0, dolocationid=1, dropoff=timestamp_at(90)),
        ],
    ],
)
def test_predictions_are_bounded_for_unseen_and_invalid_values_with_little_training_data(
    spark, history
):
    invalid_trip = make_trip(
        source_month=HOLDOUT_START_MONTH,
        pulocationid=-5,
        dolocationid=999,
        ratecodeid=INF,
        passenger_count=INF,
    )
    trips = make_stored_trips_df(spark, [*history, invalid_trip])
    zones = make_df(spark, ZONES, [(1, None, None)])
    [(*_, tip)] = collect_rows(
        predictions.predict_tips(trips, zones, HOLDOUT_START_MONTH)
    )
    [(*_, probability)] = collect_rows(
        predictions.predict_no_tip_probability(trips, zones, HOLDOUT_START_MONTH)
    )
    [(*_, seconds)] = collect_rows(
        predictions.predict_durations(trips, HOLDOUT_START_MONTH)
    )
    assert 0 <= tip <= 50 and 0 <= probability <= 1 and 60 <= seconds <= 10_800


def test_zone_clusters_are_compact_and_converged(spark, sample_dir):
    pickups_by_zone = (
        read_filtered_trips(sample_dir, "true")
        .groupby("pulocationid")
        .tpep_pickup_datetime
    )
    profiles = {
        zone: np.bincount(times.dt.hour, minlength=24) / len(times)
        for zone, times in pickups_by_zone
        if len(times) >= 20
    }
    result = collect_rows(queries.cluster_zones_by_rhythm(spark, sample_dir))
    assert {zone: trips for zone, trips, *_ in result} == {
        zone: pickups_by_zone.size()[zone] for zone in profiles
    }

    members = {
        cluster: [row[0] for row in result if row[2] == cluster]
        for _, _, cluster, _ in result
    }
    assert len(members) == 4 and all(
        cluster == min(zones) for cluster, zones in members.items()
    )
    centroids = {
        cluster: np.mean([profiles[zone] for zone in zones], axis=0)
        for cluster, zones in members.items()
    }
    for zone, _, cluster, distance in result:
        assert distance == pytest.approx(math.dist(profiles[zone], centroids[cluster]))
        assert (
            distance
            <= min(
                math.dist(profiles[zone], centroid) for centroid in centroids.values()
            )
            + 1e-9
        )
    points = np.array(list(profiles.values()))
    assert (
        sum(row[3] ** 2 for row in result)
        <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("hours", "clusters"), [([0, 0, 0], [0, 0, 0]), ([0, 5, 0, 5, 9], [0, 1, 0, 1, 4])]
)
def test_fewer_distinct_profiles_give_fewer_clusters(spark, hours, clusters):
    trips = [
        make_trip(pulocationid=zone, pickup=timestamp_at(3600 * hour))
        for zone, hour in enumerate(hours)
        for _ in range(20)
    ]
    result = cluster_zones(
        make_stored_trips_df(spark, [*trips, make_trip(pulocationid=99)])
    )
    assert_same_rows(
        result, [(zone, 20, cluster, 0.0) for zone, cluster in enumerate(clusters)]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, scale):
    daily_counts = connect_duckdb(f"{data_root}/{scale}").sql(
        """SELECT borough, tpep_pickup_datetime::DATE, count(*)
           FROM stored_trips LEFT JOIN taxi_zones ON location_id = pulocationid GROUP BY ALL"""
    )
    counts = {(borough, day): trips for borough, day, trips in daily_counts.fetchall()}
    first_day = queries.FORECAST_DAYS[0]
    last_week_start = date(2025, 11, 24)
    result = collect_rows(queries.forecast_daily_demand(spark, f"{data_root}/{scale}"))

    keys = {
        (borough, first_day + timedelta(n))
        for borough, day in counts
        if day < first_day
        for n in range(31)
    }
    assert_same_rows(
        [row[:3] for row in result], [(*key, counts.get(key, 0)) for key in keys]
    )
    error = sum(abs(actual - forecast) for *_, actual, forecast in result)
    baseline_error = sum(
        abs(
            actual
            - counts.get((borough, last_week_start + timedelta(day.weekday())), 0)
        )
        for borough, day, actual, _ in result
    )
    assert error < 0.9 * baseline_error


def test_forecast_is_robust_to_missing_months_spikes_and_outlier_dates(spark):
    days = [datetime(2024, 1, 1) + timedelta(n) for n in range(56)]
    pickups = [day for day in days for _ in range(20 if day.weekday() == 5 else 10)]
    pickups += (
        [datetime(2024, 3, 1) + timedelta(n) for n in range(31)]
        + [datetime(2009, 1, 1)]
        + [days[-3]] * 300
    )
    trips = make_stored_trips_df(
        spark, [make_trip(pickup=pickup) for pickup in pickups]
    )
    result = forecast_pickups(
        trips, make_df(spark, ZONES, []), date(2024, 4, 5), date(2024, 4, 6)
    )
    assert_same_rows(
        result, [(None, date(2024, 4, 5), 0, 10.0), (None, date(2024, 4, 6), 0, 20.0)]
    )


def test_forecast_captures_yearly_seasonality(spark):
    trips = spark.sql(
        """SELECT 1 AS pulocationid, day AS tpep_pickup_datetime, explode(sequence(1, if(month(day) = 12, 1500, 1000)))
           FROM explode(sequence(TIMESTAMP_NTZ '2024-10-01', TIMESTAMP_NTZ '2025-11-30', INTERVAL 1 DAY)) AS t(day)"""
    )
    result = forecast_pickups(
        trips, make_df(spark, ZONES, []), date(2025, 12, 1), date(2025, 12, 31)
    )
    assert [
        trips for (trips,) in collect_rows(result, "forecast_trips")
    ] == pytest.approx([1500] * 31, rel=0.03)


def test_detects_contextual_anomalies_and_extreme_values(spark):
    rng = random.Random(1)

    def make_random_trip(zone, miles=None, pace=240, fare=None, tip_rate=0.2):
        miles = miles or zone * rng.uniform(0.9, 1.1)
        fare = fare or 3 + 3 * miles
        times = {
            "pickup": timestamp_at(0),
            "dropoff": timestamp_at(pace * miles * rng.uniform(0.8, 1.2)),
        }
        amounts = {"tip_amount": tip_rate * fare, "total_amount": (1 + tip_rate) * fare}
        return make_trip(dolocationid=zone, trip_distance=miles, **times, **amounts)

    anomalies_by_reason = {
        "distance": make_random_trip(2, miles=20),
        "duration": make_random_trip(2, pace=2400),
        "fare": make_random_trip(20, fare=9),
        "tip": make_random_trip(2, tip_rate=1.4),
    }
    invalid_trip = make_trip(
        trip_distance=INF, tip_amount=INF, total_amount=INF, dolocationid=999
    )
    trips = make_stored_trips_df(
        spark,
        [
            *anomalies_by_reason.values(),
            invalid_trip,
            *(make_random_trip(rng.choice([2, 5, 20])) for _ in range(900)),
        ],
    )
    scored = sorted(
        collect_rows(score_trips(trips), "row_id", "anomaly_score", "main_reason")
    )

    assert len(scored) == 905 and all(math.isfinite(score) for _, score, _ in scored)
    assert [reason for *_, reason in scored[:4]] == list(anomalies_by_reason)
    assert (
        min(score for _, score, _ in scored[:5])
        > 6
        > 2 * max(score for _, score, _ in scored[5:])
    )

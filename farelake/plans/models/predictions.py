"""Fit tip regressions, and train on earlier months to predict tips and durations in held-out months."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import trips as trip
from farelake.functions.clock import iso_weekday
from farelake.functions.numbers import clamp
from farelake.operators.glm import CategoricalFeature, Family, Model
from farelake.operators.regression import fit_least_squares
from farelake.plans.boroughs import with_borough
from farelake.schemas import PICKUP, ROUTE

# Large enough that hash collisions among the few common rate codes and boroughs are rare.
_HASH_BUCKETS = 61


def fit_tip_regression(
    trips: DataFrame, zones: DataFrame, min_trips: int = 100
) -> DataFrame:
    """Fit a linear regression of card tips on miles, minutes and passengers for each drop-off borough."""
    features = {
        "per_mile": F.col("trip_distance"),
        "per_minute": trip.duration_seconds() / 60,
        "per_passenger": F.col("passenger_count"),
    }
    typical_trips = with_borough(
        trips.filter(trip.is_typical_card_trip()), zones
    ).withColumns(features)
    fits = fit_least_squares(typical_trips, ["borough"], list(features), "tip_amount")
    return fits.filter(F.col("rows") >= min_trips).withColumnRenamed("rows", "trips")


def predict_tips(trips: DataFrame, zones: DataFrame, holdout_start: date) -> DataFrame:
    """Return ``predicted_tip`` for typical card trips with ``source_month >= holdout_start``."""
    predictions = _predict_card_trips(
        trips, zones, holdout_start, Family.AMOUNT, F.col("tip_amount")
    )
    tip = clamp(F.col("prediction"), 0, trip.MAX_TYPICAL_TIP)
    return predictions.select("row_id", "tip_amount", tip.alias("predicted_tip"))


def predict_no_tip_probability(
    trips: DataFrame, zones: DataFrame, holdout_start: date
) -> DataFrame:
    """Return ``no_tip_probability`` for typical card trips with ``source_month >= holdout_start``."""
    no_tip = F.col("tip_amount") == 0
    predictions = _predict_card_trips(
        trips, zones, holdout_start, Family.CHANCE, no_tip.cast("double")
    )
    return predictions.select(
        "row_id",
        no_tip.alias("no_tip"),
        F.col("prediction").alias("no_tip_probability"),
    )


def predict_durations(trips: DataFrame, holdout_start: date) -> DataFrame:
    """Return ``predicted_seconds`` for typical trips with ``source_month >= holdout_start``.

    Uses features known at pickup.
    """
    model = Model(
        Family.AMOUNT,
        label=trip.duration_seconds(),
        numbers=[F.log(F.col("trip_distance") + 0.1), F.log1p("trip_distance")],
        bands=[_bucketize_distance()],
        categories=[
            *_build_hour_and_rate_features(),
            CategoricalFeature(iso_weekday(F.col(PICKUP)), 7),
        ],
        corrected_by=ROUTE,
    )
    typical_trips = trips.filter(
        trip.has_typical_distance() & trip.has_typical_duration()
    )
    seconds = clamp(
        F.col("prediction"), trip.MIN_TYPICAL_SECONDS, trip.MAX_TYPICAL_SECONDS
    )
    return _fit_and_predict_holdout(model, typical_trips, holdout_start).select(
        "row_id",
        model.label.alias("actual_seconds"),
        seconds.alias("predicted_seconds"),
    )


def _predict_card_trips(
    trips: DataFrame,
    zones: DataFrame,
    holdout_start: date,
    family: Family,
    label: Column,
) -> DataFrame:
    """Predict ``label`` for typical card trips in the held-out months.

    Amount columns are excluded from the features to avoid target leakage: the total includes the tip.
    """
    model = Model(
        family,
        label,
        numbers=[
            F.col("trip_distance") / 10,
            F.log1p("trip_distance"),
            F.log(trip.duration_seconds() / 600),
        ],
        bands=[_bucketize_distance()],
        categories=[
            *_build_hour_and_rate_features(),
            CategoricalFeature(F.xxhash64("borough"), _HASH_BUCKETS),
        ],
        corrected_by=["dolocationid"],
    )
    return _fit_and_predict_holdout(
        model,
        with_borough(trips.filter(trip.is_typical_card_trip()), zones),
        holdout_start,
    )


def _fit_and_predict_holdout(
    model: Model, trips: DataFrame, holdout_start: date
) -> DataFrame:
    is_holdout = F.col("source_month") >= holdout_start
    return model.learn_and_predict(trips.filter(~is_holdout), trips.filter(is_holdout))


def _build_hour_and_rate_features() -> list[CategoricalFeature]:
    return [
        CategoricalFeature(F.hour(PICKUP), 24),
        CategoricalFeature(F.xxhash64("ratecodeid"), _HASH_BUCKETS),
    ]


def _bucketize_distance() -> Column:
    return F.floor(3 * F.log1p("trip_distance"))

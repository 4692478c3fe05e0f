"""Model queries over a directory of tables. The latest months are held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.models import anomalies, forecast, predictions, rhythms
from farelake.sources.tables import Tables

FIRST_HELD_OUT_MONTH = date(2025, 10, 1)
FORECAST_DAYS = (date(2025, 12, 1), date(2025, 12, 31))


def tip_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-mile, per-minute and per-passenger card tip coefficients for each borough."""
    tables = Tables(spark, data_dir)
    return predictions.fit_tip_regression(tables.stored_trips, tables.taxi_zones)


def predict_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual card tips for the held-out months."""
    tables = Tables(spark, data_dir)
    return predictions.predict_tips(
        tables.stored_trips, tables.taxi_zones, FIRST_HELD_OUT_MONTH
    )


def predict_no_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of no tip for card trips in the held-out months."""
    tables = Tables(spark, data_dir)
    return predictions.predict_no_tip_probability(
        tables.stored_trips, tables.taxi_zones, FIRST_HELD_OUT_MONTH
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual trip durations for the held-out months."""
    return predictions.predict_durations(
        Tables(spark, data_dir).stored_trips, FIRST_HELD_OUT_MONTH
    )


def cluster_zones_by_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return rhythms.cluster_zones(Tables(spark, data_dir).stored_trips)


def forecast_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per borough for the last stored month."""
    tables = Tables(spark, data_dir)
    return forecast.forecast_pickups(
        tables.stored_trips, tables.taxi_zones, *FORECAST_DAYS
    )


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stored trips for anomalous combinations of route, time, distance and amounts, with the main reason."""
    return anomalies.score_trips(Tables(spark, data_dir).stored_trips)

"""Trip timing metrics: travel times, concurrency, waits after drop-off and shareable trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import MICROS_PER_SECOND, from_micros, to_micros
from farelake.functions.trips import (
    duration_seconds,
    has_typical_distance,
    has_typical_duration,
)
from farelake.operators import timeline
from farelake.operators.quantiles import Quantile, compute_exact_quantiles
from farelake.schemas import DROPOFF, PICKUP, ROUTE, TRIP_COLUMNS

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def compute_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration and median speed per route, excluding outliers."""
    typical_trips = (
        trips.filter(has_typical_duration() & has_typical_distance())
        .withColumn("seconds", duration_seconds())
        .withColumn("mph", F.col("trip_distance") / (F.col("seconds") / _HOUR_SECONDS))
    )
    quantiles = {
        "median_seconds": Quantile("seconds", 0.5),
        "p90_seconds": Quantile("seconds", 0.9),
        "median_mph": Quantile("mph", 0.5),
    }
    return compute_exact_quantiles(typical_trips, ROUTE, quantiles, count_as="trips")


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per date and the time it was first reached.

    Trips with a non-positive duration or lasting more than a day are excluded as meter errors.
    """
    seconds = duration_seconds()
    intervals = trips.filter((seconds > 0) & (seconds <= _DAY_SECONDS)).select(
        to_micros(F.col(PICKUP)).alias("start"), to_micros(F.col(DROPOFF)).alias("end")
    )
    peaks = timeline.compute_peak_concurrency(
        intervals, _DAY_SECONDS * MICROS_PER_SECOND
    )
    peak_at = from_micros(F.col("at"))
    return peaks.select(peak_at.cast("date"), "peak", peak_at).toDF(
        "trip_date", "peak_trips", "peak_at"
    )


def compute_waits_after_dropoff(
    trips: DataFrame, max_wait_seconds: int = _HOUR_SECONDS
) -> DataFrame:
    """Per zone, count drop-offs followed by a same-zone pickup within ``max_wait_seconds`` and average the wait."""
    events = trips.withColumns(
        {name: to_micros(F.col(name)) for name in (PICKUP, DROPOFF)}
    ).selectExpr(
        f"stack(2, dolocationid, {DROPOFF}, false, pulocationid, {PICKUP}, true) AS (dolocationid, at, is_offer)"
    )
    waits = timeline.compute_time_to_next_event(
        events, ["dolocationid"], max_wait_seconds * MICROS_PER_SECOND
    )
    matched_count = F.sum(F.when(F.isnotnull("wait"), F.col("events")))
    return waits.groupBy("dolocationid").agg(
        F.sum("events").alias("dropoffs"),
        F.zeroifnull(matched_count).alias("matched_dropoffs"),
        (
            F.sum(F.col("wait") / MICROS_PER_SECOND * F.col("events")) / matched_count
        ).alias("avg_wait_seconds"),
    )


def count_shareable_trips(trips: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Per pickup zone, count paid trips that started within ``within_seconds`` of another on the same route.

    Pairs are counted without being materialized. Rows are deduplicated so that duplicates do not match each other.
    """
    departures = trips.filter(F.col("total_amount") > 0).select(
        *TRIP_COLUMNS, to_micros(F.col(PICKUP)).alias("at")
    )
    return (
        timeline.count_neighbours(departures, ROUTE, within_seconds * MICROS_PER_SECOND)
        .groupBy("pulocationid")
        .agg(
            F.expr("sum(events) AS trips"),
            F.expr("sum(if(has_neighbour, events, 0)) AS trips_with_partner"),
            F.expr("sum(pairs) AS partner_pairs"),
        )
    )

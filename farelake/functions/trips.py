"""Derived trip columns, trip filters and the tip aggregates used by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.clock import month_of, calendar_months_between, seconds_between
from farelake.schemas import DROPOFF, PICKUP

CARD_PAYMENT = 1

# Outlier thresholds: trips outside these bounds are not representative of typical trips.
MIN_TYPICAL_SECONDS = 60
MAX_TYPICAL_SECONDS = 10_800
MAX_TYPICAL_MILES = 100
MAX_TYPICAL_TIP = 50


def duration_seconds() -> Column:
    """Return the seconds from pickup to drop-off. Faulty meters can produce zero or negative durations."""
    return seconds_between(F.col(PICKUP), F.col(DROPOFF))


def pickup_month() -> Column:
    """Return the first day of the pickup month."""
    return month_of(F.col(PICKUP))


def months_late(time_column: str = PICKUP) -> Column:
    """Return the calendar months from ``time_column`` to ``source_month``; negative if the trip postdates its file."""
    return calendar_months_between(F.col(time_column), F.col("source_month"))


def rate_code() -> Column:
    """Cast the rate code from double to integer. Fractional values such as 1.5 are invalid and become null."""
    raw_code = F.col("ratecodeid")
    return F.when(raw_code == F.rint(raw_code), raw_code.try_cast("long"))


def paid_by_card() -> Column:
    """Check whether the trip was paid by card. Tips are only recorded reliably for card payments."""
    return F.col("payment_type") == CARD_PAYMENT


def has_typical_duration() -> Column:
    """Check whether the duration is between one minute and three hours, inclusive."""
    return duration_seconds().between(MIN_TYPICAL_SECONDS, MAX_TYPICAL_SECONDS)


def has_typical_distance() -> Column:
    """Check whether the distance is positive and at most 100 miles."""
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_TYPICAL_MILES)


def is_typical_card_trip() -> Column:
    """Check for a card trip with a typical tip, distance and duration. Tip models are trained on these trips."""
    has_typical_tip = F.col("tip_amount").between(0, MAX_TYPICAL_TIP)
    return (
        paid_by_card()
        & has_typical_tip
        & has_typical_distance()
        & has_typical_duration()
    )


def tip_totals() -> list[Column]:
    """Return the ``trips`` and ``tip_sum`` aggregates. Unlike means, these are additive and can be merged later."""
    return [F.count("*").alias("trips"), F.sum("tip_amount").alias("tip_sum")]


def merged_tip_totals() -> list[Column]:
    """Return aggregates that merge partial results from :func:`tip_totals`."""
    return [F.sum("trips").alias("trips"), F.sum("tip_sum").alias("tip_sum")]


def mean_tip() -> Column:
    """Compute the trip-weighted ``avg_tip`` from the totals; null if there are no trips."""
    return F.try_divide("tip_sum", "trips").alias("avg_tip")

"""Forecast daily pickups per borough.

The latest month's citywide level is scaled by the change between the same months a year earlier, then
distributed over days by weekday. Each borough is allocated its recent share, adjusted for its own weekly
seasonality. Days in a missing month contain only a few out-of-period trips and are excluded from training.
"""

from calendar import monthrange, weekday
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from itertools import accumulate
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.plans.boroughs import add_zone_labels
from farelake.runtime.scratch import materialize
from farelake.schemas import PICKUP

_RECENT_DAYS = 28
# Daily totals that differ from the weighted median by more than this factor are treated as feed gaps or errors.
_OUTLIER_FACTOR = 5
# Shrinkage prior: seasonal and borough weekday effects gain weight as their trip counts grow past this value.
_PRIOR_TRIPS = 2000

_Month = tuple[int, int]


class _CityModel:
    """Level, weekday factors and annual seasonality fitted to citywide daily totals."""

    def __init__(self, totals: Mapping[date, int]) -> None:
        median_trips = _trip_weighted_median(totals.values())
        self.totals = {
            day: trips
            for day, trips in sorted(totals.items())
            if median_trips / _OUTLIER_FACTOR <= trips <= median_trips * _OUTLIER_FACTOR
        }
        self.recent_days = self._days_in(
            _get_year_months(list(self.totals)[-_RECENT_DAYS:])
        )
        by_weekday = [
            [trips for day, trips in self.totals.items() if day.weekday() == n]
            for n in range(7)
        ]
        self._weekday_means = [fmean(counts or [median_trips]) for counts in by_weekday]
        self.weekday_shares = [
            sum(counts) / max(1, sum(self.totals.values())) for counts in by_weekday
        ]

    def per_recent_trip(self, days: list[date]) -> list[float]:
        """Return each day's forecast divided by the total trip count over ``recent_days``."""
        recent_trips = sum(self.totals[day] for day in self.recent_days)
        if not recent_trips:
            return [0.0 for _ in days]
        level = self._level(self.recent_days) * self._season(days)
        return [
            level * self._weekday_means[day.weekday()] / recent_trips for day in days
        ]

    def _days_in(self, months: set[_Month]) -> list[date]:
        return [day for day in self.totals if (day.year, day.month) in months]

    def _level(self, days: list[date]) -> float:
        """Return the weekday-adjusted demand level for the given days."""
        return sum(self.totals[day] for day in days) / sum(
            self._weekday_means[day.weekday()] for day in days
        )

    def _weekday_mix(self, days: list[date]) -> float:
        """Return mean daily trips at level 1 over the full months containing ``days``.

        This captures calendar effects, such as a month having five Fridays instead of four.
        """
        return fmean(
            self._weekday_means[weekday(*month, day + 1)]
            for month in _get_year_months(days)
            for day in range(monthrange(*month)[1])
        )

    def _season(self, days: list[date]) -> float:
        """Return the seasonal factor from last year's month-to-month change in daily trips, shrunk towards 1."""
        target_days = self._days_in(_get_year_months(days, years_back=1))
        base_days = self._days_in(_get_year_months(self.recent_days, years_back=1))
        if not target_days or not base_days:
            return 1.0
        last_year_ratio = (
            self._level(target_days)
            * self._weekday_mix(target_days)
            / (self._level(base_days) * self._weekday_mix(base_days))
        )
        level_ratio = (
            last_year_ratio
            * self._weekday_mix(self.recent_days)
            / self._weekday_mix(days)
        )
        sample_size = min(
            sum(self.totals[day] for day in period)
            for period in (target_days, base_days)
        )
        return 1 + (level_ratio - 1) * sample_size / (sample_size + _PRIOR_TRIPS)


def forecast_pickups(
    trips: DataFrame, zones: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``forecast_trips`` and ``actual_trips`` per borough and date, training only on earlier pickups."""
    pickup_date = F.col("pickup_date")
    per_zone = trips.groupBy(
        "pulocationid", F.col(PICKUP).cast("date").alias("pickup_date")
    ).count()
    daily = materialize(
        add_zone_labels(per_zone, zones, "pulocationid")
        .groupBy("borough", pickup_date)
        .agg(F.sum("count").alias("trips"))
    )
    # Collects only one row per calendar day, regardless of the number of trips and boroughs.
    city_model = _CityModel(
        dict(
            daily.filter(pickup_date < start_date)
            .groupBy(pickup_date)
            .sum("trips")
            .collect()
        )
    )
    horizon = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]

    def sum_trips_on(days: Iterable[date]) -> Column:
        date_literals = ", ".join(f"DATE '{day}'" for day in days) or "NULL"
        return F.expr(f"sum(if(pickup_date IN ({date_literals}), trips, 0))")

    weekday_totals = [
        sum_trips_on(day for day in city_model.totals if day.weekday() == n)
        for n in range(7)
    ]
    borough_stats = (
        daily.groupBy("borough")
        .agg(
            F.min(pickup_date).alias("first_seen"),
            sum_trips_on(city_model.recent_days).alias("recent"),
            sum_trips_on(city_model.totals).alias("learned"),
            F.array(*weekday_totals).alias("weekly"),
            F.array(*[sum_trips_on([day]) for day in horizon]).alias("actual"),
        )
        .filter(F.col("first_seen") < start_date)
    )
    expected_trips = (
        F.col("learned") * F.lit(city_model.weekday_shares)[F.weekday(pickup_date)]
    )
    weekday_factor = (F.col("weekly")[F.weekday(pickup_date)] + _PRIOR_TRIPS) / (
        expected_trips + _PRIOR_TRIPS
    )
    forecast = (
        F.col("recent")
        * F.lit(city_model.per_recent_trip(horizon))[F.col("offset")]
        * weekday_factor
    )
    return (
        borough_stats.select(
            "*", F.posexplode("actual").alias("offset", "actual_trips")
        )
        .withColumn("pickup_date", F.date_add(F.lit(start_date), "offset"))
        .select(
            "borough", pickup_date, "actual_trips", forecast.alias("forecast_trips")
        )
    )


def _get_year_months(days: Iterable[date], years_back: int = 0) -> set[_Month]:
    return {(day.year - years_back, day.month) for day in days}


def _trip_weighted_median(counts: Iterable[int]) -> int:
    """Return the median daily total weighted by trip count, which is robust to many near-empty dates."""
    sorted_counts = sorted(counts)
    half = sum(sorted_counts) / 2
    return next(
        (
            count
            for count, cumsum in zip(sorted_counts, accumulate(sorted_counts))
            if cumsum >= half
        ),
        0,
    )

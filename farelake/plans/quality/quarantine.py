"""Quarantine trips that are complete but fail plausibility checks."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import duration_seconds, months_late
from farelake.plans.boroughs import aggregate_tips_by_borough
from farelake.runtime.filesystem import Location
from farelake.sources.publishing import OverwriteMode, publishing, write_parquet

MAX_TRIP_SECONDS = 24 * 3600
MAX_TRIP_MILES = 200
MAX_SOURCE_MONTH_OFFSET = 2


class QuarantineResult(NamedTuple):
    """Quarantine output. Each input trip appears in exactly one of the two tables."""

    accepted: DataFrame
    quarantined: DataFrame


def build_quality_checks() -> dict[str, Column]:
    """Return the failure condition of each data quality check, keyed by flag column name."""
    seconds = duration_seconds()
    miles = F.col("trip_distance")
    tip = F.col("tip_amount")
    return {
        "bad_duration": (seconds <= 0) | (seconds > MAX_TRIP_SECONDS),
        "bad_distance": (miles <= 0) | (miles > MAX_TRIP_MILES),
        "bad_amount": (tip < 0) | (tip > F.col("total_amount")),
        "bad_date": F.abs(months_late()) > MAX_SOURCE_MONTH_OFFSET,
    }


def is_implausible() -> Column:
    """Return a predicate that is true if the trip fails any quality check."""
    return F.greatest(*build_quality_checks().values())


def quarantine(trips: DataFrame, target: str) -> QuarantineResult:
    """Publish the ``accepted`` and ``quarantined`` tables together under ``target`` and read them back.

    Quarantined rows keep all columns and gain one flag per check, so they can be repaired or restored.
    """
    spark = trips.sparkSession
    implausible = is_implausible()
    tables = QuarantineResult(
        trips.filter(~implausible),
        trips.filter(implausible).withColumns(build_quality_checks()),
    )._asdict()
    with publishing(spark, target, OverwriteMode.EVERYTHING) as staging_dir:
        for name, df in tables.items():
            write_parquet(df, staging_dir / name)
    target_dir = Location(spark, target)
    return QuarantineResult(
        *[
            spark.read.schema(df.schema).parquet((target_dir / name).pattern)
            for name, df in tables.items()
        ]
    )


def measure_quarantine_impact(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each borough's mean tip with and without implausible trips, and the difference."""
    totals = aggregate_tips_by_borough(trips, zones, plausible=~is_implausible())
    return (
        totals.groupBy("borough")
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr("sum(if(plausible, 0, trips)) AS quarantined_trips"),
            F.expr("sum(tip_sum) / sum(trips) AS avg_tip_all"),
            F.expr("max(tip_sum / trips) FILTER (WHERE plausible) AS avg_tip_accepted"),
        )
        .withColumn("shift", F.col("avg_tip_accepted") - F.col("avg_tip_all"))
    )

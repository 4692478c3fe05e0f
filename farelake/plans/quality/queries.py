"""Data quality queries over the tables in a data directory. Cleaned tables are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.quality import repeats
from farelake.plans.quality.curation import curate
from farelake.plans.quality.quarantine import (
    measure_quarantine_impact,
    build_quality_checks,
    quarantine,
)
from farelake.runtime.scratch import new_scratch_path
from farelake.sources.tables import Tables


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the trip store and return each retained trip's occurrence count."""
    trips = Tables(spark, data_dir).stored_trips
    deduplicated = repeats.write_distinct_trips(
        trips, new_scratch_path(spark, "distinct-trips")
    )
    return deduplicated.select("row_id", "source_month", "copies")


def group_near_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate rows that record the same trip with slightly different timestamps."""
    return repeats.find_near_duplicate_groups(Tables(spark, data_dir).stored_trips)


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip with a negative total to the charge it reverses, if any."""
    return repeats.pair_reversals(Tables(spark, data_dir).stored_trips)


def quarantine_implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the store into accepted and quarantined trips, and return the quarantined rows' failure flags."""
    result = quarantine(
        Tables(spark, data_dir).stored_trips, new_scratch_path(spark, "screened")
    )
    return result.quarantined.select("row_id", "source_month", *build_quality_checks())


def quarantine_bias_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how excluding implausible trips would change each borough's mean tip."""
    tables = Tables(spark, data_dir)
    return measure_quarantine_impact(tables.stored_trips, tables.taxi_zones)


def curate_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a store without duplicates, reversed charges or implausible trips, and return each row's outcome."""
    trips = Tables(spark, data_dir).stored_trips
    curated, removed = curate(
        trips, new_scratch_path(spark, "curated"), new_scratch_path(spark, "removals")
    )
    outcomes = removed.select("row_id", "source_month", "outcome", "related_row_id")
    return outcomes.union(
        curated.selectExpr("row_id", "source_month", "'kept'", "NULL")
    )

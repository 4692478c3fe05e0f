"""Inspection, cleaning and ingestion queries over a directory of tables. Stores are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.cleaning import clean, conform
from farelake.operators.unions import union_all
from farelake.plans.loading import audit, inspection
from farelake.plans.loading.corrections import apply_corrections
from farelake.plans.loading.drift import compute_value_drift
from farelake.plans.loading.end_to_end import load_and_rank_boroughs
from farelake.plans.loading.ingest import backfill, ingest
from farelake.runtime.scratch import new_scratch_path
from farelake.schemas import MONTHLY_TRIPS
from farelake.sources.landing import TableLandingSource
from farelake.sources.publishing import write_parquet
from farelake.sources.store import ListedTripStore, TripStore
from farelake.sources.tables import LISTED_STORE_FOLDER, Tables

BACKFILL_LATEST_YEAR = 2025
BACKFILL_EARLIEST_YEAR = 2022


def inspect_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each landed column per month: data type, row and non-null counts, and whether ingestion keeps it."""
    return inspection.profile_columns(
        Tables(spark, data_dir).raw_trips, ["source_month"]
    )


def preview_raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each landed month, limited to the columns that ingestion keeps."""
    return inspection.preview_kept(Tables(spark, data_dir).raw_trips, ["source_month"])


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each landed column."""
    return inspection.estimate_distinct_values(Tables(spark, data_dir).raw_trips)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month schema changes in the landed files."""
    return inspection.detect_schema_changes(Tables(spark, data_dir).landed_files)


def value_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column distribution drift between each landed month and the store."""
    tables = Tables(spark, data_dir)
    return compute_value_drift(
        [tables.raw_trips, tables.legacy_trips], tables.stored_trips
    )


def conform_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the all-string legacy months to the store schema; invalid values become null and their rows are kept."""
    return conform(
        Tables(spark, data_dir).legacy_trips, carry=["row_id", "source_month"]
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the complete trips from all landed months, regardless of source schema."""
    tables = Tables(spark, data_dir)
    return union_all(
        clean(
            df.withColumn("origin", F.lit(origin)),
            carry=["origin", "row_id", "source_month"],
        )
        for origin, df in [("raw", tables.raw_trips), ("legacy", tables.legacy_trips)]
    )


def dropped_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize why cleaning drops rows, per month and column."""
    tables = Tables(spark, data_dir)
    return audit.summarize_drop_causes([tables.raw_trips, tables.legacy_trips])


def cleaning_bias_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping incomplete rows biases each borough's mean tip."""
    tables = Tables(spark, data_dir)
    return audit.measure_cleaning_bias(tables.raw_trips, tables.taxi_zones)


def ingest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed months missing from the store and report each month's status."""
    tables = Tables(spark, data_dir)
    results = ingest(_landing(tables), _open_listed_store(tables))
    return results.select(
        "source_month", "status", "rows_read", "rows_kept", "rows_dropped", "tip_sum"
    )


def backfill_to_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store, newest month first, until it reaches its size budget."""
    tables = Tables(spark, data_dir)
    results = backfill(
        _landing(tables),
        _open_listed_store(tables),
        BACKFILL_LATEST_YEAR,
        BACKFILL_EARLIEST_YEAR,
    )
    return results.select(
        "source_month",
        "status",
        "bytes_before",
        F.zeroifnull("rows_kept").alias("rows_written"),
    )


def reload_corrected_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite redelivered months in a copy of the store and count the changes."""
    tables = Tables(spark, data_dir)
    store = TripStore(spark, new_scratch_path(spark, "store"))
    write_parquet(
        tables.stored_trips.select(MONTHLY_TRIPS.names),
        store.location,
        partition_by=["source_month"],
    )
    return apply_corrections(store, tables.raw_trips)


def landing_to_borough_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in an empty warehouse: load, compact, build the lookup and rank the boroughs."""
    tables = Tables(spark, data_dir)
    return load_and_rank_boroughs(
        _landing(tables), tables.zone_csv_records, new_scratch_path(spark, "warehouse")
    )


def _landing(tables: Tables) -> TableLandingSource:
    return TableLandingSource(
        tables.landed_files, [tables.raw_trips, tables.legacy_trips]
    )


def _open_listed_store(tables: Tables) -> ListedTripStore:
    path = new_scratch_path(tables.spark, "store")
    return ListedTripStore(tables.spark, path, tables.store_files, LISTED_STORE_FOLDER)

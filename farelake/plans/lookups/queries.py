"""Lookup queries over a directory of tables. Outputs are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.lookups import labelling, zones
from farelake.runtime.scratch import new_scratch_path
from farelake.sources.lookups import ZONES_DOCUMENT, Lookups
from farelake.sources.tables import Tables


def lookup_csv_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the zone CSV to the id-keyed JSON document that the tip reports read."""
    json_path = f"{new_scratch_path(spark, 'lookups')}/{ZONES_DOCUMENT}"
    return zones.convert_zone_csv(Tables(spark, data_dir).zone_csv_records, json_path)


def upsert_zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest zone CSV into the zone table and return the diff."""
    tables = Tables(spark, data_dir)
    return zones.upsert_zones(
        tables.taxi_zones, tables.zone_csv_records, new_scratch_path(spark, "zones")
    )


def load_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the zone, payment type and rate code JSON documents into typed rows."""
    return labelling.union_lookups(Lookups(Tables(spark, data_dir).lookup_docs))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored trip's tip with its zone, payment type and rate labels."""
    tables = Tables(spark, data_dir)
    return labelling.label_trips(
        tables.stored_trips, Lookups(tables.lookup_docs)
    ).select(
        "row_id",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        "payment_label",
        "rate_label",
        "tip_amount",
    )


def unmatched_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids and codes in the store that have no matching lookup entry."""
    tables = Tables(spark, data_dir)
    return labelling.find_unmatched_codes(
        tables.stored_trips, Lookups(tables.lookup_docs)
    )

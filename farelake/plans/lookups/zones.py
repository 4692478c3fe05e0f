"""Update the zone lookups used by reports from a new version of the zone CSV."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.runtime.filesystem import Location
from farelake.runtime.scratch import materialize
from farelake.runtime.session import create_local_dataframe
from farelake.schemas import ZONES
from farelake.sources.lookups import (
    read_document,
    write_zone_document,
    parse_zone_csv,
    parse_zone_document,
    build_zone_table,
)
from farelake.sources.publishing import recover, replace_table


def convert_zone_csv(records: DataFrame, json_path: str) -> DataFrame:
    """Write CSV records as an id-keyed JSON document, then read it back and return its entries."""
    write_zone_document(parse_zone_csv(records), json_path)
    entries = parse_zone_document(read_document(records.sparkSession, json_path))
    return entries.selectExpr("key AS location_key", "borough", "zone_name")


def diff_zones(zones: DataFrame, records: DataFrame) -> DataFrame:
    """Return the merged labels, previous labels and merge action for every id in the table or the CSV.

    CSV labels take precedence, even when null. Ids missing from the CSV are ``retained`` because old trips use them.
    """
    labels = F.struct("borough", "zone_name")
    existing = zones.select("location_id", labels.alias("old"))
    incoming = build_zone_table(parse_zone_csv(records)).select(
        "location_id", labels.alias("new")
    )
    return existing.join(incoming, "location_id", "full").selectExpr(
        "location_id",
        "coalesce(new, old).borough AS borough",
        "coalesce(new, old).zone_name AS zone_name",
        "old.borough AS old_borough",
        "old.zone_name AS old_zone_name",
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new IS NULL THEN 'retained'
                WHEN old = new THEN 'unchanged'
                ELSE 'updated' END AS action""",
    )


def upsert_zones(zones: DataFrame, records: DataFrame, target_path: str) -> DataFrame:
    """Write the merged zone table to ``target_path`` and return the :func:`diff_zones` result."""
    # Materialize the diff first, since ``zones`` may be read from the table being replaced.
    changes = materialize(diff_zones(zones, records))
    replace_table(changes.select(ZONES.names), target_path)
    return changes


def update_zone_table(records: DataFrame, table_path: str) -> DataFrame:
    """Run :func:`upsert_zones` in place, treating a missing table as empty."""
    spark = records.sparkSession
    location = Location(spark, table_path)
    recover(location)
    zones = (
        spark.read.schema(ZONES).parquet(location.pattern)
        if location.exists()
        else create_local_dataframe(spark, [], ZONES)
    )
    return upsert_zones(zones, records, table_path)

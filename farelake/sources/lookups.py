"""Lookup tables stored as ID-keyed JSON documents or as a quoted CSV file of zones.

Both formats are first parsed into *entries*: a string ``key``, its labels, and the entry's ``position`` in the
file, which is used to resolve duplicate keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.casting import digits_as_integer
from farelake.functions.quoted_csv import csv_field, csv_records
from farelake.runtime.filesystem import Location
from farelake.sources.publishing import OverwriteMode, publishing

ZONES_DOCUMENT = "zones.json"
PAYMENT_TYPES_DOCUMENT = "payment_types.json"
RATE_CODES_DOCUMENT = "rate_codes.json"


@dataclass(frozen=True)
class Lookups:
    """Typed lookup tables parsed from JSON documents stored as ``doc_name`` and ``json_text`` rows."""

    documents: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Lookups:
        """Load lookups from the JSON files in a folder."""
        return cls(read_document(spark, folder))

    @property
    def zones(self) -> DataFrame:
        """The zone lookup, with columns ``location_id``, ``borough`` and ``zone_name``."""
        return build_zone_table(parse_zone_document(self._named(ZONES_DOCUMENT)))

    @property
    def payment_types(self) -> DataFrame:
        """The payment type lookup, with columns ``code`` and ``label``."""
        return build_code_table(self._named(PAYMENT_TYPES_DOCUMENT))

    @property
    def rate_codes(self) -> DataFrame:
        """The rate code lookup, with columns ``code`` and ``label``."""
        return build_code_table(self._named(RATE_CODES_DOCUMENT))

    def _named(self, doc_name: str) -> DataFrame:
        return self.documents.filter(F.col("doc_name") == doc_name)


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file as a row of ``doc_name`` and ``json_text``."""
    text_df = spark.read.text(Location(spark, path).pattern, wholetext=True)
    return text_df.selectExpr("_metadata.file_name AS doc_name", "value AS json_text")


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone table from an ID-keyed JSON file."""
    return build_zone_table(parse_zone_document(read_document(spark, path)))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a quoted UTF-8 CSV file as rows of ``record_no`` and ``record_text``."""
    location = Location(spark, path)
    if location.is_folder():
        raise ValueError(
            f"{path} is a folder, but records only have an order within one file"
        )
    text_df = spark.read.text(location.pattern, wholetext=True)
    return text_df.select(
        F.posexplode(csv_records(F.col("value"))).alias("record_no", "record_text")
    )


def parse_zone_csv(records: DataFrame) -> DataFrame:
    """Parse the first three fields of each record into a zone entry. The header is parsed as a regular entry."""
    record = F.col("record_text")
    fields = [
        csv_field(record, index).alias(name)
        for index, name in enumerate(["key", "borough", "zone_name"])
    ]
    return records.filter(record != "").select(
        F.col("record_no").alias("position"), *fields
    )


def parse_zone_document(document: DataFrame) -> DataFrame:
    """Parse zone entries from a JSON object that maps keys to ``{"borough", "zone"}``."""
    entries = _parse_json_entries(document, "struct<borough: string, zone: string>")
    return entries.selectExpr(
        "position", "key", "value.borough", "value.zone AS zone_name"
    )


def build_zone_table(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by ``location_id``, dropping keys that are not all digits, such as a header row's."""
    return _deduplicate_by_integer_key(entries).withColumnRenamed("key", "location_id")


def build_code_table(document: DataFrame) -> DataFrame:
    """Build a table with one row per ``code`` from a JSON object that maps keys to labels."""
    return _deduplicate_by_integer_key(_parse_json_entries(document, "string")).toDF(
        "code", "label"
    )


def write_zone_document(entries: DataFrame, path: str) -> None:
    """Publish zone entries as a single JSON file with one member per line, keeping the last entry per string key.

    Entry order is preserved because readers use it to resolve numerically equal keys such as ``9`` and ``009``.
    """
    entry = F.create_map("key", F.struct("borough", F.col("zone_name").alias("zone")))
    member = F.regexp_replace(
        F.to_json(entry, {"ignoreNullFields": "false"}), r"\A\{|\}\z", ""
    )
    members = _keep_last_per_key(entries).select(
        F.lit(1).alias("section"), "position", member.alias("line")
    )
    braces = entries.sparkSession.sql("VALUES (0, 0L, '{'), (2, 0L, '}')")
    # A single file requires a single task, but lines are streamed. The first member is line 1, after the opening brace.
    comma = F.when((F.col("section") == 1) & (F.col("line_no") > 1), ",")
    document = (
        members.union(braces)
        .repartition(1)
        .sortWithinPartitions("section", "position")
        .withColumn("line_no", F.monotonically_increasing_id())
        .select(F.concat_ws("", comma, "line"))
    )
    with publishing(
        entries.sparkSession, path, OverwriteMode.EVERYTHING
    ) as staging_path:
        parts_dir = staging_path.parent / "parts"
        document.write.text(parts_dir.uri)
        next(parts_dir.glob("part-*")).move_to(staging_path)


def _parse_json_entries(document: DataFrame, value_type: str) -> DataFrame:
    entries = F.from_json(
        "json_text", f"map<string, {value_type}>", {"mode": "FAILFAST"}
    )
    # A document is a single row, so coalesce(1) costs nothing and avoids a downstream shuffle.
    return document.coalesce(1).select(
        F.posexplode(entries).alias("position", "key", "value")
    )


def _deduplicate_by_integer_key(entries: DataFrame) -> DataFrame:
    valid_entries = entries.withColumn("key", digits_as_integer(F.col("key"))).filter(
        "key IS NOT NULL"
    )
    return _keep_last_per_key(valid_entries).drop("position")


def _keep_last_per_key(entries: DataFrame) -> DataFrame:
    entry = F.struct(*[name for name in entries.columns if name != "key"])
    return (
        entries.groupBy("key")
        .agg(F.max_by(entry, "position").alias("last"))
        .select("key", "last.*")
    )

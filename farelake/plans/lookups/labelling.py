"""Enrich trips with lookup labels and find unmatched ids and codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import rate_code
from farelake.operators.joins import join_lookup
from farelake.operators.unions import union_all
from farelake.sources.lookups import (
    PAYMENT_TYPES_DOCUMENT,
    RATE_CODES_DOCUMENT,
    ZONES_DOCUMENT,
    Lookups,
)


def union_lookups(lookups: Lookups) -> DataFrame:
    """Union the three lookups into one table of ``doc_name``, ``code``, ``label`` and, for zones, ``borough``."""
    null_borough = F.lit(None).cast("string")
    tables = {
        ZONES_DOCUMENT: lookups.zones.selectExpr(
            "location_id AS code", "zone_name AS label", "borough"
        ),
        PAYMENT_TYPES_DOCUMENT: lookups.payment_types.withColumn(
            "borough", null_borough
        ),
        RATE_CODES_DOCUMENT: lookups.rate_codes.withColumn("borough", null_borough),
    }
    return union_all(
        df.select(F.lit(name).alias("doc_name"), "*") for name, df in tables.items()
    )


def label_trips(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Add pickup and drop-off borough and zone, ``payment_label`` and ``rate_label``; null where unmatched."""
    zones = lookups.zones
    lookup_tables = [
        zones.toDF("pulocationid", "pickup_borough", "pickup_zone"),
        zones.toDF("dolocationid", "dropoff_borough", "dropoff_zone"),
        lookups.payment_types.toDF("payment_type", "payment_label"),
        lookups.rate_codes.toDF("_rate_code", "rate_label"),
    ]
    labelled = trips.withColumn("_rate_code", rate_code())
    for lookup in lookup_tables:
        labelled = join_lookup(labelled, lookup, lookup.columns[:1])
    return labelled.drop("_rate_code")


def find_unmatched_codes(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the codes missing from each column's lookup, with their trip count and first and last month."""
    zone_ids = lookups.zones.selectExpr("location_id AS code")
    lookup_by_column = {
        "pulocationid": zone_ids,
        "dolocationid": zone_ids,
        "payment_type": lookups.payment_types,
        "ratecodeid": lookups.rate_codes,
    }
    columns = list(lookup_by_column)
    # Grouping sets count all four columns in one scan; only one of them is non-null in each output row.
    per_value = trips.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias("trips"),
        F.min("source_month").alias("first_month"),
        F.max("source_month").alias("last_month"),
    )
    observed_codes = per_value.select(
        F.coalesce(*[F.when(F.col(name).isNotNull(), name) for name in columns]).alias(
            "column_name"
        ),
        F.coalesce(*[F.col(name).cast("double") for name in columns]).alias("code"),
        F.coalesce("pulocationid", "dolocationid", "payment_type", rate_code()).alias(
            "key"
        ),
        "trips",
        "first_month",
        "last_month",
    )
    known_codes = union_all(
        df.select(F.lit(name).alias("column_name"), F.col("code").alias("key"))
        for name, df in lookup_by_column.items()
    )
    return observed_codes.join(known_codes, ["column_name", "key"], "anti").drop("key")

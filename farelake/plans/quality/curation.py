"""Build a curated trip store and an audit table of the removed rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.errors import VerificationError
from farelake.operators.joins import join_lookup
from farelake.plans.quality.quarantine import is_implausible
from farelake.plans.quality.repeats import find_duplicates, pair_reversals
from farelake.runtime.filesystem import Location, require_disjoint_paths
from farelake.runtime.scratch import materialize, materialize_with_count
from farelake.sources.publishing import OverwriteMode, publishing, write_parquet


class CurationResult(NamedTuple):
    """Curation output. Each input trip appears in exactly one of the two tables."""

    kept: DataFrame
    removed: DataFrame


def curate(trips: DataFrame, store_path: str, removals_path: str) -> CurationResult:
    """Remove duplicates, reversed charges and implausible trips, and publish the kept and removed rows separately.

    Each check applies only to rows that passed the previous one. Removed rows keep all columns and gain an
    ``outcome``: ``repeat``, with the first occurrence as ``related_row_id``; ``reversal`` or ``cancelled``, with
    the other row of the pair; or ``implausible``. Nothing is published unless the combined monthly row counts
    match the input. Curation is idempotent: rerunning it on the kept trips removes nothing.
    """
    spark = trips.sparkSession
    require_disjoint_paths(spark, store_path, removals_path)
    classified = materialize(_classify_trips(trips))
    is_kept = F.isnull("outcome")
    tables = CurationResult(
        classified.filter(is_kept).select(trips.columns), classified.filter(~is_kept)
    )

    def read_outputs(*locations: Location) -> CurationResult:
        return CurationResult(
            *[
                spark.read.schema(df.schema).parquet(loc.pattern)
                for df, loc in zip(tables, locations)
            ]
        )

    with (
        publishing(spark, store_path, OverwriteMode.EVERYTHING) as staged_store,
        publishing(spark, removals_path, OverwriteMode.EVERYTHING) as staged_removals,
    ):
        for df, staging_dir in zip(tables, (staged_store, staged_removals)):
            write_parquet(df, staging_dir, partition_by=["source_month"])
        _verify_monthly_counts(trips, read_outputs(staged_store, staged_removals))
    return read_outputs(Location(spark, store_path), Location(spark, removals_path))


def _classify_trips(trips: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``related_row_id`` columns, both null for kept trips."""
    duplicates, duplicate_count = materialize_with_count(find_duplicates(trips))
    deduplicated = join_lookup(
        trips, duplicates, ["row_id"], "anti", max_lookup_rows=duplicate_count
    )
    pairs = pair_reversals(deduplicated).filter("charge_row_id IS NOT NULL")
    unpivot_expr = "stack(2, reversal_row_id, 'reversal', charge_row_id, charge_row_id, 'cancelled', reversal_row_id)"
    duplicate_outcomes = duplicates.selectExpr(
        "row_id", "'repeat' AS outcome", "first_row_id AS related_row_id"
    )
    classified = join_lookup(
        trips,
        materialize(duplicate_outcomes.union(pairs.selectExpr(unpivot_expr))),
        ["row_id"],
    )
    return classified.withColumn(
        "outcome", F.coalesce("outcome", F.when(is_implausible(), "implausible"))
    )


def _verify_monthly_counts(trips: DataFrame, outputs: CurationResult) -> None:
    deltas = trips.selectExpr("source_month", "-1 AS rows")
    for table in outputs:
        deltas = deltas.union(table.selectExpr("source_month", "1"))
    if (
        mismatch := deltas.groupBy("source_month")
        .agg(F.sum("rows").alias("rows"))
        .filter("rows != 0")
        .first()
    ):
        raise VerificationError(
            f"the outputs are off by {mismatch.rows} rows in {mismatch.source_month}"
        )

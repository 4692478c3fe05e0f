"""Trip deduplication, near-duplicate detection and charge reversal matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import MICROS_PER_SECOND, to_micros
from farelake.operators.joins import join_lookup
from farelake.operators.ordered import rank_within_group
from farelake.operators.proximity import group_by_proximity
from farelake.runtime.scratch import materialize_with_count
from farelake.schemas import DROPOFF, PICKUP, ROUTE, TRIP_COLUMNS
from farelake.sources.publishing import replace_table


def write_distinct_trips(trips: DataFrame, target: str) -> DataFrame:
    """Deduplicate trips, publish them with a ``copies`` count and read the table back.

    Duplicates match on all ten trip columns; the row with the lowest ``row_id`` is kept with all its columns.
    Partial aggregation combines duplicates before the shuffle, however many there are.
    """
    non_key_cols = [
        name for name in trips.columns if name not in (*TRIP_COLUMNS, "row_id")
    ]
    deduplicated = trips.groupBy(TRIP_COLUMNS).agg(
        F.min("row_id").alias("row_id"),
        *[F.min_by(name, "row_id").alias(name) for name in non_key_cols],
        F.count("*").alias("copies"),
    )
    return replace_table(deduplicated.select(*trips.columns, "copies"), target)


def find_duplicates(trips: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``first_row_id`` for each row that matches an earlier one on all ten trip columns."""
    duplicate_keys, key_count = materialize_with_count(
        trips.groupBy(TRIP_COLUMNS)
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    matches = join_lookup(
        trips.select("row_id", *TRIP_COLUMNS),
        duplicate_keys,
        TRIP_COLUMNS,
        "inner",
        max_lookup_rows=key_count,
    )
    return matches.filter("row_id != first_row_id").select("row_id", "first_row_id")


def find_near_duplicate_groups(
    trips: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Transitively group rows with the same route and total whose pickup and drop-off times are both within tolerance.

    Returns ``row_id``, ``group_id`` (the group's lowest ``row_id``) and ``group_size`` for rows with a near-duplicate.
    """
    group_keys = [*ROUTE, "total_amount"]
    points = trips.select(
        F.col("row_id").alias("id"),
        *group_keys,
        to_micros(F.col(PICKUP)).alias("x"),
        to_micros(F.col(DROPOFF)).alias("y"),
    )
    return group_by_proximity(
        points, group_keys, tolerance_seconds * MICROS_PER_SECOND
    ).withColumnRenamed("id", "row_id")


def pair_reversals(trips: DataFrame) -> DataFrame:
    """Match each trip with a negative total to the charge it reverses, or null if no unmatched charge remains.

    A charge matches if the timestamps and route are equal and the total is exactly negated. Within a group,
    the k-th reversal is paired with the k-th charge in ``row_id`` order, so no charge is matched twice.
    """
    match_keys = [PICKUP, DROPOFF, *ROUTE, "amount"]
    transactions = trips.withColumn("amount", F.abs("total_amount")).select(
        "row_id", "total_amount", *match_keys
    )
    reversals, reversal_count = materialize_with_count(
        transactions.filter("total_amount < 0")
    )
    # Few charges are ever reversed, so semi-join first and rank only the candidates.
    reversal_keys = reversals.select(match_keys).distinct()
    charges = join_lookup(
        transactions.filter("total_amount > 0"),
        reversal_keys,
        match_keys,
        "semi",
        max_lookup_rows=reversal_count,
    )
    ranked = rank_within_group(
        reversals.unionByName(charges),
        [*match_keys, "total_amount"],
        ["row_id"],
        "place",
    )
    return (
        ranked.groupBy(*match_keys, "place")
        .agg(
            F.expr("max(row_id) FILTER (WHERE total_amount < 0) AS reversal_row_id"),
            F.expr("max(row_id) FILTER (WHERE total_amount > 0) AS charge_row_id"),
        )
        .filter("reversal_row_id IS NOT NULL")
        .selectExpr("reversal_row_id", "-amount AS total_amount", "charge_row_id")
    )

"""Stratified samples of an exact size, drawn without sorting or shuffling the table.

Every row gets a seeded hash of its id, and each stratum's sample is its rows with the lowest hashes. Row
counts per hash range show which buckets are included in full; only the boundary bucket, which contains
the cutoff, has to be sorted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.joins import join_lookup
from farelake.operators.ordered import rank_within_group
from farelake.runtime.scratch import materialize

_HASH_BUCKET_BITS = 10


def stratified_sample(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    sample_size: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size(rows in stratum)`` rows from each stratum, uniformly and without replacement.

    Adds ``stratum_rows``. The same ids and seed give the same sample, regardless of partitioning or row order.
    """
    id_hash = F.xxhash64(F.lit(seed), id_column)
    # Wrap the keys in a struct to make the joins null-safe.
    hashed = df.withColumns(
        {
            "_stratum": F.struct(*keys),
            "_lot": id_hash,
            "_range": F.shiftright(id_hash, 64 - _HASH_BUCKET_BITS),
        }
    )
    stratum_window = Window.partitionBy("_stratum")
    target_size = F.least(sample_size(F.col("stratum_rows")), F.col("stratum_rows"))
    preceding_count = F.sum("count").over(stratum_window.orderBy("_range")) - F.col(
        "count"
    )
    cutoffs = materialize(
        hashed.groupBy("_stratum", "_range")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn("_still_wanted", target_size - preceding_count)
        .filter(F.col("_still_wanted").between(1, F.col("count")))
        .select(
            "_stratum",
            "stratum_rows",
            "_still_wanted",
            F.col("_range").alias("_last_range"),
        )
    )

    candidates = materialize(
        join_lookup(hashed, cutoffs, ["_stratum"], "inner").filter(
            "_range <= _last_range"
        )
    )
    full_buckets = candidates.filter("_range < _last_range")
    ranked = rank_within_group(
        candidates.filter("_range = _last_range"), keys, ["_lot", id_column], "_place"
    )
    columns = [*df.columns, "stratum_rows"]
    return full_buckets.select(columns).union(
        ranked.filter("_place < _still_wanted").select(columns)
    )

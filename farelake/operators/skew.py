"""Detect data skew by finding the hot keys that would overload a task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.runtime.session import create_local_dataframe, get_shuffle_partitions

KEY_HASH = "_key_hash"
SALT_COUNT = "_shares"

# Keys with fewer rows are not worth splitting, even in a small table.
MIN_HOT_ROWS = 5_000
SAMPLE_ONE_IN = 50

_SALT_BUCKETS_PER_PARTITION = 4


def sample_rows(df: DataFrame) -> DataFrame:
    """Take a random sample for :func:`find_hot_keys`. Columns are only computed for the sampled rows."""
    return df.sample(1 / SAMPLE_ONE_IN, seed=0)


def sample_by_unique_key(df: DataFrame, unique_key: Sequence[str]) -> DataFrame:
    """Take a sample for :func:`find_hot_keys` by hashing the columns of a unique key.

    If ``df`` is the result of grouping by those columns, Spark pushes the filter below the aggregation.
    """
    return df.filter(F.pmod(F.xxhash64(*unique_key), F.lit(SAMPLE_ONE_IN)) == 0)


def find_hot_keys(
    sample: DataFrame, key_hash: Column, min_rows: int | None = None
) -> DataFrame | None:
    """Return :data:`KEY_HASH` and :data:`SALT_COUNT` for keys that exceed one salt bucket, or None if none do.

    A salt bucket holds a quarter of a shuffle partition's rows, so at most four keys per partition can be hot
    regardless of table size, and the result has a broadcast hint. Counts are estimated from a sample, so
    use the result only for load balancing, never to decide which rows are included. For wide rows, set
    ``min_rows`` below the default :data:`MIN_HOT_ROWS`.
    """
    num_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        sample.sparkSession
    )
    counts = sample.rollup(key_hash.alias(KEY_HASH)).agg(
        (F.count("*") * SAMPLE_ONE_IN).alias("rows")
    )
    # The rollup's grand total, which has a null key, is always among the largest counts.
    top_counts = dict(counts.orderBy(F.desc("rows")).take(num_buckets + 1))
    bucket_size = max(min_rows or MIN_HOT_ROWS, top_counts.pop(None, 0) / num_buckets)
    hot_keys = [
        {KEY_HASH: key, SALT_COUNT: math.ceil(count / bucket_size)}
        for key, count in top_counts.items()
        if count > bucket_size
    ]
    return (
        F.broadcast(
            create_local_dataframe(
                sample.sparkSession, hot_keys, f"{KEY_HASH} bigint, {SALT_COUNT} int"
            )
        )
        if hot_keys
        else None
    )

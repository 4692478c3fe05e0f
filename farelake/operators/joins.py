"""Join a large table to a lookup table: broadcast small lookups, otherwise salt skewed keys."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from farelake.functions.columns import hashable
from farelake.operators.skew import KEY_HASH, SALT_COUNT, find_hot_keys, sample_rows

_SALT = "_salt"
_STREAM_SALT_BUCKETS = 64
_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    max_lookup_rows: int | None = None,
) -> DataFrame:
    """Equi-join facts to a lookup table without sending all rows of a hot key to one task.

    A lookup within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, so the facts are not shuffled.
    Its size is measured unless ``max_lookup_rows`` already shows that it fits. Above the threshold, hot keys
    are salted with a hash of the whole row, so facts with many duplicates should include a unique id.
    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if fits_broadcast(lookup, max_lookup_rows):
        return facts.join(F.broadcast(lookup), list(on), how)
    return join_skewed(facts, lookup, on, how)


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    sample: DataFrame | None = None,
    min_hot_rows: int | None = None,
) -> DataFrame:
    """Join like :func:`join_lookup` but skip the broadcast size check, for lookups that grow with the facts.

    Hot keys are detected by sampling the facts, or from a cheaper ``sample`` of their join keys if provided.
    """
    if facts.isStreaming:
        # A stream cannot be sampled up front, so every key is treated as hot.
        sides = [
            side.withColumn(SALT_COUNT, F.lit(_STREAM_SALT_BUCKETS))
            for side in (facts, lookup)
        ]
        return _salted_join(*sides, on, how)

    # Equal keys must have the same hash on both sides, even if one side is int and the other bigint.
    key_schema = facts.select(*on).union(lookup.select(*on)).schema
    key_hash = F.xxhash64(*[F.col(key.name).cast(key.dataType) for key in key_schema])
    hot_keys = find_hot_keys(
        sample_rows(facts) if sample is None else sample, key_hash, min_hot_rows
    )
    if hot_keys is None:
        return facts.join(lookup, list(on), how)
    sides = [
        side.join(hot_keys, key_hash == F.col(KEY_HASH), "left").drop(KEY_HASH)
        for side in (facts, lookup)
    ]
    return _salted_join(*sides, on, how)


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Return True if the estimated uncompressed size is within the session's broadcast threshold."""
    threshold = _broadcast_threshold(df.sparkSession)
    if threshold <= 0:
        return False
    fixed_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)
    variable_bytes = [
        size for size in map(_variable_bytes, df.schema) if size is not None
    ]
    if (
        max_rows is not None
        and not variable_bytes
        and max_rows * fixed_bytes <= threshold
    ):
        return True
    total_bytes = df.agg(F.sum(sum(variable_bytes, F.lit(fixed_bytes)))).first()[0]
    return (total_bytes or 0) <= threshold


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column:
    """Build an equi-join condition that treats null keys as equal."""
    return reduce(and_, [left[key].eqNullSafe(right[key]) for key in keys])


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with each fact in one of its key's :data:`SALT_COUNT` buckets and lookup rows replicated to all."""
    salt_count = F.coalesce(SALT_COUNT, F.lit(1))
    # The salt is a row hash rather than a random number, so partitioning is deterministic across task retries.
    salted_facts = facts.withColumn(
        _SALT, F.pmod(F.xxhash64(*map(hashable, facts.schema)), salt_count)
    )
    salted_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted_facts.drop(SALT_COUNT)
        .join(salted_lookup.drop(SALT_COUNT), [*on, _SALT], how)
        .drop(_SALT)
    )


def _variable_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return _FIELD_BYTES * F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return None


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)

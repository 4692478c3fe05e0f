"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and would skip empty strings.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _LOG_REGISTERS
    )

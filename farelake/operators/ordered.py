"""Running aggregates and ranks within groups of any size.

A window sends each group to a single task. That is fine for most groups, but those with hot keys are first
range partitioned on the grouping *and* ordering columns, so that each spans many buckets. Every bucket is
aggregated independently and then combined with the partial aggregates of the other buckets.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelake.operators.skew import KEY_HASH, find_hot_keys, sample_by_unique_key
from farelake.runtime.scratch import materialize

_GROUP = "_group"
_BUCKET = "_slice"
_PREFIX_AGG = "_carry"


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate of a column over the group's preceding rows. If there are none, sum is 0 and min/max are null."""

    function: Literal["sum", "min", "max"]
    column: str

    def over(self, window: WindowSpec, column: str) -> Column:
        """Aggregate over the rows of the window that precede the current row."""
        value = F.call_function(self.function, column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(value) if self.function == "sum" else value

    def combine(self, bucket_agg: Column, prefix_agg: Column) -> Column:
        """Merge the aggregate within a bucket with the aggregate of the preceding buckets."""
        if self.function == "sum":
            return bucket_agg + prefix_agg
        return (
            F.least(bucket_agg, prefix_agg)
            if self.function == "min"
            else F.greatest(bucket_agg, prefix_agg)
        )


@dataclass(frozen=True)
class GroupAggregate:
    """An aggregate of a column over all rows of the group."""

    function: Literal["sum", "min", "max"]
    column: str

    def over(self, window: WindowSpec, column: str) -> Column:
        """Aggregate over the entire window partition."""
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.call_function(self.function, column).over(unbounded_window)

    def combine(self, bucket_agg: Column, prefix_agg: Column) -> Column:
        """Return ``prefix_agg``, which for a group aggregate already covers every bucket."""
        return prefix_agg


def add_ordered_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, PrecedingAggregate | GroupAggregate],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add the named aggregates to every row, like a window partitioned by ``keys`` and sorted by ``order_by``.

    ``order_by`` must be unique within a group. Null keys are grouped like any other value, and empty ``keys``
    puts all rows in one group. Hot keys are detected by sampling ``df``, or from a cheaper ``sample`` of
    its keys if provided.
    """
    if not keys:
        return _aggregate_by_range_bucket(df, keys, order_by, aggregates)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    window_exprs = {
        name: agg.over(group_window, agg.column) for name, agg in aggregates.items()
    }
    group_hash = F.xxhash64(*keys)
    hot_keys = find_hot_keys(
        sample_by_unique_key(df, [*keys, *order_by]) if sample is None else sample,
        group_hash,
    )
    if hot_keys is None:
        return df.withColumns(window_exprs)
    is_hot = group_hash == F.col(KEY_HASH)
    unskewed = df.join(hot_keys, is_hot, "anti").withColumns(window_exprs)
    return unskewed.unionByName(
        _aggregate_by_range_bucket(
            df.join(hot_keys, is_hot, "semi"), keys, order_by, aggregates
        )
    )


def add_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each integer column ``c`` in ``columns``, add ``c_before`` (the sum of preceding rows) and ``c_total``."""
    sums = {}
    for column in columns:
        sums |= {
            f"{column}_before": PrecedingAggregate("sum", column),
            f"{column}_total": GroupAggregate("sum", column),
        }
    return add_ordered_aggregates(df, keys, order_by, sums)


def rank_within_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the row's zero-based rank within its group, and ``group_size``."""
    counted = add_running_sums(
        df.withColumn("_one", F.lit(1)), keys, order_by, ["_one"]
    )
    return counted.drop("_one").withColumnsRenamed(
        {"_one_before": rank_col, "_one_total": "group_size"}
    )


def _aggregate_by_range_bucket(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, PrecedingAggregate | GroupAggregate],
) -> DataFrame:
    # Wrapping the keys in a struct makes the join null-safe and supports an empty key list.
    group_key = F.struct(F.lit(True).alias("present"), *keys)
    # Range bounds come from a random sample, so materialize the buckets to keep both reads consistent.
    bucketed = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {_GROUP: group_key, _BUCKET: F.spark_partition_id()}
        )
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_BUCKET)
    prefix_struct = F.struct(
        *[agg.over(group_window, name).alias(name) for name, agg in aggregates.items()]
    )
    prefix_aggs = (
        bucketed.groupBy(_GROUP, _BUCKET)
        .agg(
            *[
                F.call_function(agg.function, agg.column).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        .select(_GROUP, _BUCKET, prefix_struct.alias(_PREFIX_AGG))
    )
    bucket_window = Window.partitionBy(_GROUP, _BUCKET).orderBy(*order_by)
    # Safe to broadcast: prefix_aggs has at most one row per bucket plus one per hot key.
    return (
        bucketed.withColumns(
            {
                name: agg.over(bucket_window, agg.column)
                for name, agg in aggregates.items()
            }
        )
        .join(F.broadcast(prefix_aggs), [_GROUP, _BUCKET])
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col(_PREFIX_AGG)[name])
                for name, agg in aggregates.items()
            }
        )
        .drop(_GROUP, _BUCKET, _PREFIX_AGG)
    )

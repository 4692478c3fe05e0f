"""Streaming jobs that maintain pickup demand. Trips are aggregated by event time, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farelake.functions.clock import month_of
from farelake.operators.months import get_distinct_months
from farelake.operators.timeline import sessionize
from farelake.runtime.scratch import cached
from farelake.schemas import PICKUP
from farelake.streaming.event_time import (
    overlaps_batch,
    get_window_start,
    filter_trips_in_time_range,
)
from farelake.streaming.sinks import (
    EVENT_MONTH_COLUMN,
    StreamingTable,
    for_each_aggregated_batch,
)

HOURLY_DEMAND_SCHEMA = (
    "pulocationid int, hour_start timestamp_ntz, trips bigint, passengers double"
)
SESSIONS_SCHEMA = "pulocationid int, first_pickup timestamp_ntz, last_pickup timestamp_ntz, trips bigint"


def keep_hourly_demand(raw: DataFrame, table: str) -> DataStreamWriter:
    """Maintain pickup and passenger totals per zone and clock hour."""
    sink = StreamingTable(table, EVENT_MONTH_COLUMN)
    keys = ["pulocationid", "hour_start"]
    merge_exprs = [F.sum(name).alias(name) for name in ("trips", "passengers")]

    def aggregate_by_hour(trips: DataFrame) -> DataFrame:
        return (
            trips.groupBy(
                "pulocationid",
                get_window_start(F.col(PICKUP), 3600).alias("hour_start"),
            )
            .agg(
                F.count("*").alias("trips"),
                F.sum("passenger_count").alias("passengers"),
            )
            .withColumn(EVENT_MONTH_COLUMN, month_of(F.col("hour_start")))
        )

    trips = filter_trips_in_time_range(raw, PICKUP, months_after=0)
    return for_each_aggregated_batch(
        trips, aggregate_by_hour, lambda totals: sink.add(totals, keys, merge_exprs)
    )


def maintain_pickup_sessions(
    raw: DataFrame, table: str, gap_seconds: int = 1800
) -> DataStreamWriter:
    """Maintain pickup sessions per zone, including open ones. A gap longer than ``gap_seconds`` ends a session.

    Spark's session windows send all of a zone's trips to one task and emit a session only after a watermark
    closes it. Instead, each batch is pre-aggregated into tumbling windows of ``gap_seconds``, whose trips always
    share a session. These windows are merged with nearby stored sessions. Sessions are partitioned by end month,
    and only the partitions that gain or lose a session are rewritten.
    """
    sink = StreamingTable(table, EVENT_MONTH_COLUMN)
    end_month = month_of(F.col("last_pickup"))

    def aggregate_by_window(trips: DataFrame) -> DataFrame:
        return (
            trips.groupBy(
                "pulocationid",
                get_window_start(F.col(PICKUP), gap_seconds).alias("slot"),
            )
            .agg(
                F.min(PICKUP).alias("first_pickup"),
                F.max(PICKUP).alias("last_pickup"),
                F.count("*").alias("trips"),
            )
            .withColumn(EVENT_MONTH_COLUMN, end_month)
            .drop("slot")
        )

    def merge_sessions(windows: DataFrame) -> None:
        existing = sink.current(windows)
        is_candidate = overlaps_batch(
            windows, "first_pickup", "last_pickup", gap_seconds
        )
        intervals = (
            existing.filter(is_candidate)
            .selectExpr("*", "false AS is_new")
            .union(windows.selectExpr("*", "true"))
        )
        merged = (
            sessionize(
                intervals, ["pulocationid"], "first_pickup", "last_pickup", gap_seconds
            )
            .groupBy("pulocationid", "session")
            .agg(
                F.min("first_pickup").alias("first_pickup"),
                F.max("last_pickup").alias("last_pickup"),
                F.sum("trips").alias("trips"),
                F.when(F.bool_or("is_new"), F.collect_set(EVENT_MONTH_COLUMN)).alias(
                    "changed_months"
                ),
            )
        )
        with cached(merged):
            changed_months = get_distinct_months(merged, F.explode("changed_months"))
            all_sessions = existing.filter(~is_candidate).union(
                merged.withColumn(EVENT_MONTH_COLUMN, end_month).select(
                    existing.columns
                )
            )
            sink.rewrite_partitions(
                all_sessions.filter(F.col(EVENT_MONTH_COLUMN).isin(changed_months)),
                emptied=changed_months,
            )

    return for_each_aggregated_batch(
        filter_trips_in_time_range(raw, PICKUP, months_after=0),
        aggregate_by_window,
        merge_sessions,
    )

"""Operators for events that are close in time, implemented without self-joins.

Timestamps are integers, usually microseconds. Events with the same timestamp are pre-aggregated before any
shuffle. They are then scanned in order per key and short time bucket, so a hot key is spread over many
tasks. A burst that skews even a single time bucket is range partitioned like any other hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import floor_div
from farelake.operators.ordered import PrecedingAggregate, add_ordered_aggregates
from farelake.operators.skew import sample_rows
from farelake.runtime.scratch import materialize

_BUCKET_WIDTH_FACTOR = 24


def compute_time_to_next_event(
    events: DataFrame, keys: Sequence[str], max_wait: int
) -> DataFrame:
    """Run a forward as-of join of requests to offers, both in one table of ``keys``, ``at`` and ``is_offer``.

    Returns one row per key and request timestamp: ``events``, the number of requests, and ``wait``, the time
    to the first strictly later offer. ``wait`` is null if there is no such offer within ``max_wait``.
    """
    counts = materialize(
        events.groupBy(*keys, "at").agg(
            F.count_if(~F.col("is_offer")).alias("events"),
            F.bool_or("is_offer").alias("is_offer"),
        )
    ).withColumn("stretch", floor_div(F.col("at"), max_wait))
    # A request's matching offer is either in the same time bucket or the first offer in the next one.
    first_offers = (
        counts.filter("is_offer")
        .groupBy(*keys, "is_offer", (F.col("stretch") - 1).alias("stretch"))
        .agg(F.min("at").alias("at"), F.lit(0).alias("events"))
    )
    timeline = counts.unionByName(first_offers).selectExpr(
        "*", "-at AS countdown", "if(is_offer, at, NULL) AS offer"
    )
    aggregates = {"next_offer": PrecedingAggregate("min", "offer")}
    with_next_offer = add_ordered_aggregates(
        timeline, [*keys, "stretch"], ["countdown"], aggregates, sample_rows(counts)
    )
    wait = F.col("next_offer") - F.col("at")
    return with_next_offer.select(
        *keys, "at", "events", F.when(wait <= max_wait, wait).alias("wait")
    ).filter("events > 0")


def count_neighbours(events: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Count nearby events, returning one row per ``keys`` and timestamp ``at``. Duplicate rows count once.

    ``events`` counts the events at that timestamp, and ``has_neighbour`` says whether they have another event
    within ``max_gap``. ``pairs`` counts the pairs within ``max_gap`` whose earlier event is at this timestamp.
    """
    bucket_width = max_gap * _BUCKET_WIDTH_FACTOR
    event_time = F.col("at")
    # Timestamps near a bucket boundary are replicated to the adjacent bucket.
    buckets = F.sequence(
        floor_div(event_time - max_gap, bucket_width),
        floor_div(event_time + max_gap, bucket_width),
    )
    # Each event opens an interval of length max_gap. End markers are odd, so they sort after starts on ties.
    start_marker = "2 * at"
    end_marker = f"2 * (at + {max_gap}) + 1"
    markers = (
        events.distinct()
        .groupBy(*keys, "at")
        .agg(F.count("*").alias("events"))
        .withColumn("stretch", F.explode(buckets))
        .selectExpr(
            "*",
            f"stack(2, {start_marker}, events, {end_marker}, -events) AS (mark, change)",
        )
    )
    sample = (
        sample_rows(events)
        .select(*keys, event_time)
        .distinct()
        .withColumn("stretch", F.explode(buckets))
    )
    aggregates = {
        "open": PrecedingAggregate("sum", "change"),
        "last_mark": PrecedingAggregate("max", "mark"),
    }
    # When an interval ends, those still open are its later neighbours. If the previous marker is its own
    # start, no other interval started or ended in between, so it has no neighbours at other timestamps.
    return (
        add_ordered_aggregates(
            markers, [*keys, "stretch"], ["mark"], aggregates, sample
        )
        .filter(
            (F.col("change") < 0)
            & (F.col("stretch") == floor_div(event_time, bucket_width))
        )
        .selectExpr(
            *keys,
            "at",
            "events",
            f"events > 1 OR last_mark != {start_marker} AS has_neighbour",
            "events * (events - 1) div 2 + events * (open - events) AS pairs",
        )
    )


def compute_peak_concurrency(intervals: DataFrame, period: int) -> DataFrame:
    """Return one row per period overlapped by any interval from ``start`` to a later ``end`` (exclusive).

    ``peak`` is the maximum number of concurrent intervals in the period, and ``at`` is when it is first reached.
    """
    # Split intervals at period boundaries so that each period can be processed independently.
    overlapped_periods = F.sequence(
        floor_div(F.col("start"), period), floor_div(F.col("end") - 1, period)
    )
    deltas = (
        intervals.select("start", "end", F.explode(overlapped_periods).alias("period"))
        .selectExpr(
            "period",
            f"stack(2, greatest(start, period * {period}), 1, end, -1) AS (at, change)",
        )
        .filter(f"at < (period + 1) * {period}")
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumn("period", floor_div(F.col("at"), period))
    )
    sampled_timestamps = (
        sample_rows(intervals).selectExpr("explode(array(start, end)) AS at").distinct()
    )
    sample = sampled_timestamps.withColumn("period", floor_div(F.col("at"), period))
    concurrency = (F.col("open") + F.col("change")).alias("level")
    earliest_peak = F.max(F.struct(concurrency, (-F.col("at")).alias("earliness")))
    return (
        add_ordered_aggregates(
            deltas,
            ["period"],
            ["at"],
            {"open": PrecedingAggregate("sum", "change")},
            sample,
        )
        .groupBy("period")
        .agg(earliest_peak.alias("best"))
        .selectExpr("best.level AS peak", "-best.earliness AS at")
    )


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Add a ``session`` number to timestamp intervals. A gap longer than ``gap_seconds`` starts a new session.

    Intervals may overlap. Pre-aggregate events into time buckets so that the time range bounds the rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    gap = F.col(start_col) - F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = gap > F.make_dt_interval(secs=F.lit(gap_seconds))
    return intervals.withColumn("session", starts_session).withColumn(
        "session", F.count_if("session").over(window)
    )

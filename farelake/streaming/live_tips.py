"""Streaming jobs that maintain tip metrics. Trips are aggregated before anything is stored."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farelake.functions.clock import month_of
from farelake.functions.trips import (
    mean_tip,
    merged_tip_totals,
    months_late,
    tip_totals,
)
from farelake.operators.cleaning import clean
from farelake.plans.boroughs import aggregate_tips_by_borough, add_zone_labels
from farelake.schemas import DROPOFF
from farelake.streaming.event_time import get_window_start, filter_trips_in_time_range
from farelake.streaming.sinks import (
    EVENT_MONTH_COLUMN,
    StreamingTable,
    for_each_batch,
    for_each_aggregated_batch,
)

RANKING_SCHEMA = "borough string, trips bigint, avg_tip double"
SLIDING_TIPS_SCHEMA = (
    "borough string, period_start timestamp_ntz, trips bigint, avg_tip double"
)
LATEST_TRIPS_SCHEMA = "dolocationid int, trips_seen bigint, last_row_id bigint, last_dropoff timestamp_ntz, last_tip double"

_SLIDE_SECONDS = 6 * 3600
_SLIDES_PER_WINDOW = 4


def maintain_borough_ranking(
    raw: DataFrame, zones: DataFrame, table: str
) -> DataStreamWriter:
    """Publish the borough tip ranking after every batch.

    The state holds totals per zone, so a corrected zone table applies to past trips too.
    """
    sink = StreamingTable(table)

    def publish_ranking(zone_totals: DataFrame) -> None:
        borough_totals = (
            add_zone_labels(zone_totals, zones)
            .groupBy("borough")
            .agg(*merged_tip_totals())
        )
        sink.replace(
            borough_totals.select("borough", "trips", mean_tip()).orderBy(
                F.desc("avg_tip")
            )
        )

    return for_each_batch(
        clean(raw).groupBy("dolocationid").agg(*tip_totals()),
        "complete",
        publish_ranking,
    )


def maintain_sliding_window_tips(
    raw: DataFrame, zones: DataFrame, table: str
) -> DataStreamWriter:
    """Maintain each borough's trip count and mean tip over 24-hour windows that slide every six hours."""
    sink = StreamingTable(table, EVENT_MONTH_COLUMN)
    keys = ["borough", "period_start"]
    merge_exprs = [
        *merged_tip_totals(),
        (F.sum("tip_sum") / F.sum("trips")).alias("avg_tip"),
    ]

    def aggregate_by_window(trips: DataFrame) -> DataFrame:
        return (
            aggregate_tips_by_borough(
                trips, zones, step=get_window_start(F.col(DROPOFF), _SLIDE_SECONDS)
            )
            .withColumn("back", F.explode(F.lit(list(range(_SLIDES_PER_WINDOW)))))
            .withColumn(
                "period_start",
                get_window_start(F.col("step"), _SLIDE_SECONDS, F.col("back")),
            )
            .select(
                *keys,
                "trips",
                "tip_sum",
                month_of(F.col("period_start")).alias(EVENT_MONTH_COLUMN)
            )
        )

    trips = filter_trips_in_time_range(raw, DROPOFF, months_after=1)
    return for_each_aggregated_batch(
        trips, aggregate_by_window, lambda totals: sink.add(totals, keys, merge_exprs)
    )


def keep_latest_trips(raw: DataFrame, table: str) -> DataStreamWriter:
    """Maintain the latest drop-off per zone, regardless of arrival order.

    Trips dated after their source month are excluded; otherwise a trip from a meter set years ahead would
    remain the latest indefinitely.
    """
    trip = F.struct(F.col(DROPOFF).alias("dropoff"), "row_id", "tip_amount")
    latest_trips = (
        clean(raw, carry=["row_id", "source_month"])
        .filter(months_late() >= 0)
        .groupBy("dolocationid")
        .agg(F.count("*").alias("trips_seen"), F.max(trip).alias("last"))
        .selectExpr(
            "dolocationid",
            "trips_seen",
            "last.row_id AS last_row_id",
            "last.dropoff AS last_dropoff",
            "last.tip_amount AS last_tip",
        )
    )
    return for_each_batch(
        latest_trips,
        "update",
        partial(StreamingTable(table).upsert, keys=["dolocationid"]),
    )

"""Replay the streaming jobs over a folder of tables. Each query reads back and returns its job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import month_of
from farelake.runtime.scratch import new_scratch_path
from farelake.schemas import MONTHLY_TRIPS, RAW_TRIPS, TRIPS
from farelake.sources.lookups import Lookups
from farelake.sources.tables import Tables
from farelake.streaming import intake, live_demand, live_tips
from farelake.streaming.feeds import Job, replay
from farelake.streaming.sinks import read_table


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and ingest trips into a store as they land, and count stored and rejected rows per month."""
    store_path = new_scratch_path(spark, "store")
    rejects_path = new_scratch_path(spark, "rejects")
    _replay_trips_by_month(
        spark,
        data_dir,
        lambda raw: intake.store_or_reject(raw, store_path, rejects_path),
    )
    stored = read_table(spark, store_path, MONTHLY_TRIPS).selectExpr(
        "source_month", "true AS stored", "tip_amount"
    )
    rejected = read_table(spark, rejects_path, RAW_TRIPS).selectExpr(
        "source_month", "false", "0D"
    )
    return (
        stored.union(rejected)
        .groupBy("source_month")
        .agg(
            F.count_if("stored").alias("rows_stored"),
            F.count_if(~F.col("stored")).alias("rows_rejected"),
            F.sum("tip_amount").alias("tip_sum"),
        )
    )


def stream_deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's complete trips with duplicates removed."""
    table = new_scratch_path(spark, "new-trips")
    _replay_trips_by_month(
        spark, data_dir, lambda raw: intake.append_deduplicated_trips(raw, table)
    )
    return read_table(spark, table, TRIPS)


def stream_drop_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of rows dropped by cleaning per month and vendor, with alerts for high drop rates."""
    table = new_scratch_path(spark, "drop-rates")
    _replay_trips_by_month(
        spark, data_dir, lambda raw: intake.monitor_drop_rates(raw, table)
    )
    return read_table(spark, table, intake.DROP_RATES_SCHEMA)


def stream_compaction_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track files as they appear in the lake, and flag the folders that are due for compaction."""
    table = new_scratch_path(spark, "folders")
    listing = Tables(spark, data_dir).lake_files
    replay(
        listing,
        month_of(F.col("modified_at")),
        lambda files: intake.monitor_folders(files, table),
    )
    return read_table(spark, table, intake.FOLDERS_SCHEMA)


def stream_borough_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borough tip ranking, updated after each batch."""
    table = new_scratch_path(spark, "borough-ranking")
    zones = Lookups(Tables(spark, data_dir).lookup_docs).zones
    _replay_trips_by_month(
        spark,
        data_dir,
        lambda raw: live_tips.maintain_borough_ranking(raw, zones, table),
    )
    return read_table(spark, table, live_tips.RANKING_SCHEMA)


def stream_sliding_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's mean tip over 24-hour windows that slide every six hours."""
    table = new_scratch_path(spark, "sliding-tips")
    zones = Tables(spark, data_dir).taxi_zones
    _replay_trips_by_month(
        spark,
        data_dir,
        lambda raw: live_tips.maintain_sliding_window_tips(raw, zones, table),
    )
    return read_table(spark, table, live_tips.SLIDING_TIPS_SCHEMA)


def stream_latest_trip_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest drop-off in each zone."""
    table = new_scratch_path(spark, "latest-trips")
    _replay_trips_by_month(
        spark, data_dir, lambda raw: live_tips.keep_latest_trips(raw, table)
    )
    return read_table(spark, table, live_tips.LATEST_TRIPS_SCHEMA)


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup and passenger totals per zone and hour, including late-arriving trips."""
    table = new_scratch_path(spark, "hourly-demand")
    _replay_trips_by_month(
        spark, data_dir, lambda raw: live_demand.keep_hourly_demand(raw, table)
    )
    return read_table(spark, table, live_demand.HOURLY_DEMAND_SCHEMA)


def stream_pickup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-based pickup sessions for each zone."""
    table = new_scratch_path(spark, "sessions")
    _replay_trips_by_month(
        spark, data_dir, lambda raw: live_demand.maintain_pickup_sessions(raw, table)
    )
    return read_table(spark, table, live_demand.SESSIONS_SCHEMA)


def _replay_trips_by_month(spark: SparkSession, data_dir: str, job: Job) -> None:
    history = spark.read.schema(RAW_TRIPS).parquet(
        Tables(spark, data_dir).path("raw_trips")
    )
    replay(history, F.col("source_month"), job)

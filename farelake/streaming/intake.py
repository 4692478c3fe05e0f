"""Streaming ingestion jobs: cleaning, deduplication and feed monitoring."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farelake.errors import StoreLayoutError
from farelake.functions.sizes import DEFAULT_BAND, SizeBand
from farelake.functions.trips import pickup_month
from farelake.operators.cleaning import clean, is_complete
from farelake.operators.joins import fits_broadcast
from farelake.operators.months import get_distinct_months
from farelake.plans.files.inventory import filter_parquet_files
from farelake.schemas import DROPOFF, PICKUP, ROUTE
from farelake.sources.store import TripStore
from farelake.streaming.event_time import overlaps_batch
from farelake.streaming.sinks import EVENT_MONTH_COLUMN, StreamingTable, for_each_batch

DROP_RATES_SCHEMA = "source_month date, vendorid int, rows_read bigint, rows_dropped bigint, drop_rate double, is_alert boolean"
FOLDERS_SCHEMA = (
    "folder string, file_count bigint, small_files bigint, large_files bigint, "
    "last_modified timestamp_ntz, is_due boolean"
)


def store_or_reject(
    raw: DataFrame, store_path: str, rejects_path: str
) -> DataStreamWriter:
    """Append complete trips to a trip store, and all other rows, unchanged, to a rejects table."""
    (store := TripStore(raw.sparkSession, store_path)).open_for_writing()
    if store.is_flat():
        raise StoreLayoutError(
            f"{store_path} keeps its months as files, but a stream appends to month folders"
        )
    trips_sink = StreamingTable(store_path, "source_month")
    rejects_sink = StreamingTable(rejects_path)

    def process_batch(batch: DataFrame) -> None:
        trips_sink.append(clean(batch, carry=["source_month"]))
        rejects_sink.append(batch.filter(~is_complete(batch)))

    return for_each_batch(raw, "append", process_batch)


def append_deduplicated_trips(raw: DataFrame, table: str) -> DataStreamWriter:
    """Append each complete trip to a table exactly once, no matter how late its duplicates arrive.

    A state store would have to retain every trip indefinitely. Instead, each batch is deduplicated against
    the target table, reading only the time ranges that the batch covers.
    """
    sink = StreamingTable(table, EVENT_MONTH_COLUMN)

    def process_batch(batch: DataFrame) -> None:
        in_batch_months = (
            F.col(EVENT_MONTH_COLUMN)
            .cast("string")
            .isin(get_distinct_months(batch, F.col(EVENT_MONTH_COLUMN).cast("string")))
        )
        existing = sink.current(batch).filter(
            in_batch_months & overlaps_batch(batch, PICKUP, PICKUP)
        )
        sink.append(
            batch.distinct().join(
                find_duplicate_candidates(existing, batch), batch.columns, "anti"
            )
        )

    return for_each_batch(
        clean(raw).withColumn(EVENT_MONTH_COLUMN, pickup_month()),
        "append",
        process_batch,
    )


def find_duplicate_candidates(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the existing rows that must be shuffled to deduplicate the batch.

    If the batch is small enough to broadcast, a semi join on a hash of trip times and route filters the existing
    rows during the scan. Otherwise all existing rows are returned.
    """
    trip_hash = F.xxhash64(PICKUP, DROPOFF, *ROUTE)
    batch_hashes = batch.select(trip_hash.alias("ride"))
    return (
        existing.join(F.broadcast(batch_hashes), trip_hash == F.col("ride"), "semi")
        if fits_broadcast(batch_hashes)
        else existing
    )


def monitor_drop_rates(
    raw: DataFrame, table: str, min_rows: int = 20, max_drop_rate: float = 0.1
) -> DataStreamWriter:
    """Publish the fraction of incomplete rows per month and vendor, flagging feeds with a high drop rate."""
    drop_rates = (
        raw.groupBy("source_month", "vendorid")
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(~is_complete(raw)).alias("rows_dropped"),
        )
        .withColumn("drop_rate", F.col("rows_dropped") / F.col("rows_read"))
        .withColumn(
            "is_alert",
            (F.col("rows_read") >= min_rows) & (F.col("drop_rate") > max_drop_rate),
        )
    )
    return for_each_batch(drop_rates, "complete", StreamingTable(table).replace)


def monitor_folders(
    listing: DataFrame, table: str, band: SizeBand = DEFAULT_BAND, num_buckets: int = 32
) -> DataStreamWriter:
    """Maintain file counts per folder; ``is_due`` flags the folders that compaction would change.

    Folders are hashed into ``num_buckets`` partitions, so that a batch leaves most of the table unchanged. Use more
    buckets for a lake with millions of folders, and do not change the number once the table exists.
    """
    size = F.col("size_bytes")
    folder_stats = (
        filter_parquet_files(listing)
        .groupBy("folder")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(band.is_small(size)).alias("small_files"),
            F.count_if(band.is_large(size)).alias("large_files"),
            F.max("modified_at").alias("last_modified"),
        )
        .withColumn("is_due", (F.col("small_files") >= 2) | (F.col("large_files") >= 1))
        .withColumn("bucket", F.pmod(F.hash("folder"), F.lit(num_buckets)))
    )
    return for_each_batch(
        folder_stats,
        "update",
        partial(StreamingTable(table, "bucket").upsert, keys=["folder"]),
    )

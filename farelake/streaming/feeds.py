"""Read incoming files as a stream, and run streaming jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farelake.functions.sizes import MIB
from farelake.operators.months import split_months_into_batches
from farelake.runtime.filesystem import Location
from farelake.runtime.scratch import new_scratch_path
from farelake.runtime.session import session_settings
from farelake.sources.publishing import write_parquet

Job = Callable[[DataFrame], DataStreamWriter]

_BYTES_PER_STATE_PARTITION = 2 * MIB


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest first, with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(
        Location(spark, folder).pattern,
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def start_stream(
    writer: DataStreamWriter, checkpoint: str, every: str = "1 minute"
) -> StreamingQuery:
    """Start and return a query that runs on a processing-time trigger until it is stopped."""
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )


def replay(history: DataFrame, month: Column, job: Job, num_batches: int = 3) -> None:
    """Replay historical rows through a streaming job, to rebuild its output or test it.

    Rows are delivered unchanged, in batches of whole months, oldest first. The job is stopped after
    each batch and resumed from its checkpoint, as a scheduled job would be.
    """
    spark = history.sparkSession
    work_dir = Location(spark, new_scratch_path(spark, "replay"))
    pending_dir = work_dir / "waiting"
    input_dir = work_dir / "inbox"
    start_months = [
        months[0] for months in split_months_into_batches(history, month, num_batches)
    ]
    if not start_months:
        return
    batch_no = sum((month >= start_month).cast("int") for start_month in start_months)
    write_parquet(
        history.withColumn("batch_no", batch_no), pending_dir, partition_by=["batch_no"]
    )

    # Every state partition is committed in every batch, so avoid creating hundreds for a small input.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        "spark.sql.shuffle.partitions": min(
            shuffle_partitions,
            pending_dir.size_bytes() // _BYTES_PER_STATE_PARTITION + 2,
        ),
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    with session_settings(spark, settings):
        for i in range(1, len(start_months) + 1):
            (pending_dir / f"batch_no={i}").move_to(input_dir / f"batch-{i}")
            run_available_now(
                job(read_file_stream(spark, input_dir.uri, history.schema)),
                (work_dir / "checkpoint").uri,
            )

"""Run file-level operations (listing, copying, rewriting) in Spark tasks without shuffling the files' rows."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import farelake
from farelake.runtime.filesystem import Location
from farelake.runtime.scratch import new_scratch_path

Record = dict[str, Any]

_RECORDS_PER_BATCH = 10_000
_TASK_WAVES = 2

_applications_with_package: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors via the shared scratch space, once per application."""
    sc = spark.sparkContext
    package_dir = Path(farelake.__file__).parent
    # A package imported from an archive was submitted with --py-files, so the executors already have it.
    if sc.applicationId in _applications_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    archive_location = Location(spark, new_scratch_path(spark, "code") + ".zip")
    archive_location.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_location.uri)
    _applications_with_package.add(sc.applicationId)


def open_folder(uri: str) -> FileSystem:
    """Return a PyArrow file system rooted at a :attr:`Location.uri`, for use inside a task.

    PyArrow supports shared mounts, HDFS, S3 and GCS, using credentials from the executor's environment.
    """
    file_system, path = FileSystem.from_uri(
        quote(uri, safe="/:@").replace("s3a://", "s3://", 1)
    )
    return SubTreeFileSystem(path, file_system)


def flat_map_records(
    df: DataFrame,
    row_count: int,
    func: Callable[[Record], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Distribute about ``row_count`` rows, one per file or folder, across tasks and flat-map ``func`` over them.

    Spark may rerun a task, so ``func`` must be idempotent.
    """
    spark = df.sparkSession
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for record in batch.to_pylist()
            for result in func(record)
        )
        while chunk := list(islice(results, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    # The rows are tiny, so adaptive execution would otherwise coalesce them into a single partition.
    num_partitions = max(
        1, min(row_count, _TASK_WAVES * spark.sparkContext.defaultParallelism)
    )
    return df.repartition(num_partitions).mapInArrow(process_batches, schema)

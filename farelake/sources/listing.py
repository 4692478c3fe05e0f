"""Distributed file listing. Tasks traverse folders breadth-first, so file names never pass through the driver."""

import re
from collections.abc import Iterator
from datetime import UTC

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.paths import file_name, folder_of, is_parquet
from farelake.operators.unions import union_all
from farelake.runtime.filesystem import Location
from farelake.runtime.scratch import materialize_with_metrics
from farelake.runtime.session import create_local_dataframe
from farelake.runtime.workers import Record, flat_map_records, open_folder

# Partition column that compaction uses to separate its outputs.
OUTPUT_COLUMN = "out_name"

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes long, modified_at timestamp_ntz"
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's files with their ``file_path``, ``size_bytes`` and ``modified_at`` (UTC).

    Includes hidden, empty and partially uploaded files. No file is opened. A missing folder gives an empty result.
    """
    location = Location(spark, folder)
    prefix = re.sub(r"\A[^:/]+:(//[^/]*)?", "", get_base_folder(location).uri).rstrip(
        "/"
    )
    return _walk(location, into=".").withColumn(
        "file_path", F.concat(F.lit(f"{prefix}/"), "file_path")
    )


def list_data_files(location: Location) -> DataFrame:
    """List a table's data files: the non-hidden ``*.parquet`` files in its root and partitions.

    ``file_path`` is relative to :func:`get_base_folder`. ``folder`` is the partition path, empty if unpartitioned;
    it excludes any :data:`OUTPUT_COLUMN` partition added by an earlier compaction.
    """
    if not location.exists():
        raise FileNotFoundError(f"no folder at {location.uri}")
    path = F.col("file_path")
    return (
        _walk(location, into=r"\A[^_.].*=")
        .filter(is_parquet(path) & ~file_name(path).rlike(r"\A[_.]"))
        .withColumn(
            "folder",
            F.regexp_replace(folder_of(path), rf"(\A|/){OUTPUT_COLUMN}=[^/]*\z", ""),
        )
    )


def get_base_folder(location: Location) -> Location:
    """Return the location if it is a folder, otherwise its parent."""
    return location if location.is_folder() else location.parent


def _walk(location: Location, into: str) -> DataFrame:
    """List the files at a path, recursing into subfolders whose names match the regex ``into``."""
    spark, uri = location.spark, location.uri
    if not location.is_folder():
        paths = [location] if location.exists() else []
        files = (
            {
                "file_path": f.name,
                "size_bytes": f.size_bytes(),
                "modified_at": f.modified_at(),
            }
            for f in paths
        )
        return create_local_dataframe(spark, files, _ENTRY_SCHEMA).drop("is_folder")

    def list_children(folder: Record) -> Iterator[Record]:
        for child in open_folder(uri).get_file_info(
            FileSelector(folder["file_path"], allow_not_found=True)
        ):
            yield {
                "file_path": child.path,
                "is_folder": not child.is_file,
                "size_bytes": child.size,
                "modified_at": child.mtime
                and child.mtime.astimezone(UTC).replace(tzinfo=None),
            }

    should_recurse = F.col("is_folder") & file_name(F.col("file_path")).rlike(into)
    levels = []
    folders = create_local_dataframe(spark, [{"file_path": ""}], "file_path string")
    folder_count = 1
    while folder_count:
        entries, paths = materialize_with_metrics(
            flat_map_records(folders, folder_count, list_children, _ENTRY_SCHEMA),
            count=F.count_if(should_recurse),
        )
        levels.append(entries.filter(~F.col("is_folder")).drop("is_folder"))
        folders = entries.filter(should_recurse).select("file_path")
        folder_count = paths["count"]
    return union_all(levels)

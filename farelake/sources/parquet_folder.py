"""Scan a folder of Parquet files and tag each row with its source file and row index.

A folder's data consists of its top-level ``*.parquet`` files and those in its ``key=value`` partitions.
Other subfolders, such as archives, are excluded. Top-level and partitioned files are scanned separately
because Spark silently skips the top-level files when scanning a folder that has both.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.paths import PARQUET_SUFFIX
from farelake.runtime.filesystem import Location
from farelake.runtime.session import create_local_dataframe
from farelake.sources.listing import OUTPUT_COLUMN

# Provenance columns: a row's source file and its index within that file.
FILE_COLUMN = "_file"
POSITION_COLUMN = "_position"
PROVENANCE_COLUMNS = (FILE_COLUMN, POSITION_COLUMN)

_DATA_FILE_GLOB = f"[!_.]*{PARQUET_SUFFIX}"
_PARTITION_GLOB = "[!_.]*=*"


def scan_top_level_files(folder: Location, reader: DataFrameReader) -> DataFrame | None:
    """Scan the folder's top-level files, or the path itself if it is a file. Return None if there are no files."""
    if not folder.is_folder():
        return reader.load(folder.pattern) if folder.exists() else None
    # Compaction outputs are partition folders, even though their names end in the Parquet suffix.
    num_outputs = folder.count(f"{OUTPUT_COLUMN}=*{PARQUET_SUFFIX}")
    if folder.count(_DATA_FILE_GLOB) == num_outputs:
        return None
    # Passing the folder path takes a single listing call; the glob is only needed to exclude subfolders.
    path = (
        f"{folder.pattern}/{_DATA_FILE_GLOB}"
        if folder.has("[!_.]*/*")
        else folder.pattern
    )
    df = reader.load(path, pathGlobFilter=_DATA_FILE_GLOB)
    return (
        df.filter(
            ~F.col("_metadata.file_path").rlike(rf"/{OUTPUT_COLUMN}=[^/]*/[^/]*\z")
        )
        if num_outputs
        else df
    )


def scan_partitions(folder: Location, reader: DataFrameReader) -> DataFrame | None:
    """Scan the files in the folder's partitions. Return None if there are no files."""
    if not folder.has(f"{_PARTITION_GLOB}/*"):
        return None
    return reader.option("basePath", folder.uri).load(
        f"{folder.pattern}/{_PARTITION_GLOB}", pathGlobFilter=_DATA_FILE_GLOB
    )


def build_provenance_columns() -> list[Column]:
    """Build the :data:`PROVENANCE_COLUMNS` expressions for a Parquet scan."""
    return [
        F.col("_metadata.file_path").alias(FILE_COLUMN),
        F.col("_metadata.row_index").alias(POSITION_COLUMN),
    ]


def create_empty_scan(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema plus the provenance columns."""
    scan_schema = (
        StructType(list(schema)).add(FILE_COLUMN, "string").add(POSITION_COLUMN, "long")
    )
    return create_local_dataframe(spark, [], scan_schema)


def get_data_schema(df: DataFrame) -> StructType:
    """Return the schema without the provenance columns."""
    return df.drop(*PROVENANCE_COLUMNS).schema


def decode_uri_path(uri: Column) -> Column:
    """Convert a percent-encoded URI reported by Spark to a plain file system path."""
    path = F.regexp_replace(uri, r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))

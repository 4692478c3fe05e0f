"""Read and write scaling experiment timing logs, stored as CSV with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farelake.errors import MissingColumnsError
from farelake.runtime.filesystem import Location
from farelake.schemas import RUN_LOG
from farelake.sources.publishing import OverwriteMode, publishing, recover

_REQUIRED_COLUMNS = ("workers", "run", "total_cores", "time_seconds")
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log file, or a folder of log files with the same header, using the run log schema.

    The header determines which columns are present. A missing ``log_name`` defaults to the file name, and a
    missing ``experiment`` or ``executor_memory`` is null.
    """
    location = Location(spark, path)
    header = _read_header(location)
    if missing := [name for name in _REQUIRED_COLUMNS if name not in header]:
        raise MissingColumnsError(f"the run log {path} lacks {', '.join(missing)}")
    fields_by_name = {field.name: field for field in RUN_LOG}
    schema = StructType(
        [fields_by_name.get(name, StructField(name, StringType())) for name in header]
    )
    runs = spark.read.csv(
        location.pattern,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_DIALECT,
    )
    defaults = {
        name: F.lit(None).cast(field.dataType)
        for name, field in fields_by_name.items()
        if name not in header
    }
    # CSV does not distinguish an empty string from null, and log_name must never be null.
    log_name = (
        F.col("_metadata.file_name")
        if "log_name" in defaults
        else F.coalesce("log_name", F.lit(""))
    )
    return runs.withColumns({**defaults, "log_name": log_name}).select(RUN_LOG.names)


def append_to_run_log(runs: DataFrame, folder: str) -> None:
    """Atomically append rows to a log folder as new files, leaving existing files unchanged."""
    location = Location(runs.sparkSession, folder)
    if location.exists() and not location.is_folder():
        raise ValueError(f"{folder} is a file; logs that grow are folders of CSV files")
    recover(location)
    if location.has("*.csv"):
        runs = runs.select(_read_header(location))
    with publishing(runs.sparkSession, folder, OverwriteMode.NOTHING) as staging_dir:
        runs.write.csv(staging_dir.uri, **_CSV_DIALECT)


def _read_header(location: Location) -> list[str]:
    return location.spark.read.csv(location.pattern, **_CSV_DIALECT).columns

"""Input tables for the reports, each stored as ``NAME.parquet`` in a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake import schemas

# Store root referenced by the ``store_files`` listing and the ``file_path`` column of stored trips.
LISTED_STORE_FOLDER = "/store/trips"


@dataclass(frozen=True)
class Tables:
    """Lazy access to the tables. Each may be a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    @property
    def stored_trips(self) -> DataFrame:
        """Cleaned trips with their ``row_id``, ``source_month`` and ``file_path``."""
        return self._declared("stored_trips", schemas.STORED_TRIPS)

    @property
    def raw_trips(self) -> DataFrame:
        """Landed trips with their original source schema."""
        return self.spark.read.parquet(self.path("raw_trips"))

    @property
    def legacy_trips(self) -> DataFrame:
        """Landed trips from the years when every column was delivered as a string."""
        return self.spark.read.parquet(self.path("legacy_trips"))

    @property
    def landed_files(self) -> DataFrame:
        """One row per landed monthly file, with its size and columns."""
        return self._declared("landed_files", schemas.LANDED_FILES)

    @property
    def store_files(self) -> DataFrame:
        """The recursive file listing of the trip store."""
        return self._declared("store_files", schemas.FILE_LISTING)

    @property
    def lake_files(self) -> DataFrame:
        """The recursive file listing of the whole lake."""
        return self._declared("lake_files", schemas.FILE_LISTING)

    @property
    def lookup_docs(self) -> DataFrame:
        """The keyed JSON documents for zones, payment types and rate codes."""
        return self._declared("lookup_docs", schemas.LOOKUP_DOCUMENTS)

    @property
    def taxi_zones(self) -> DataFrame:
        """The analyst-maintained zone table, one row per ``location_id``."""
        return self._declared("taxi_zones", schemas.ZONES)

    @property
    def zone_csv_records(self) -> DataFrame:
        """The latest zone list, one CSV record per row."""
        return self._declared("zone_csv_records", schemas.CSV_RECORDS)

    @property
    def run_log(self) -> DataFrame:
        """One row per timed run of a scaling experiment."""
        return self._declared("run_log", schemas.RUN_LOG)

    def _declared(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

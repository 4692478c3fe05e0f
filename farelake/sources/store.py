"""The trip store: Snappy Parquet partitioned by ``source_month``, plus a ledger of loads.

A *flat* store writes each month to ``part_YYYY_MM.parquet``, with any extra files named ``part_YYYY_MM_*.parquet``.
Appends and corrections preserve the flat layout, so that any Parquet reader sees all the data. A compacted store
is read-only: new months must be written to the store it was compacted from.
"""

import re
from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from farelake import schemas
from farelake.errors import StoreLayoutError
from farelake.functions.paths import (
    PARQUET_SUFFIX,
    file_name,
    month_in_name,
    monthly_file_name,
)
from farelake.operators.joins import join_lookup
from farelake.operators.ordered import add_running_sums
from farelake.operators.unions import union_all
from farelake.runtime.filesystem import Location
from farelake.runtime.session import create_local_dataframe
from farelake.sources.listing import OUTPUT_COLUMN
from farelake.sources.parquet_folder import (
    FILE_COLUMN,
    POSITION_COLUMN,
    decode_uri_path,
    create_empty_scan,
    build_provenance_columns,
    scan_top_level_files,
    scan_partitions,
)
from farelake.sources.publishing import (
    OverwriteMode,
    publishing,
    recover,
    require_no_pending_commit,
    mark_for_removal,
)

LEDGER_FOLDER = "_ledger/months"

_MONTH_FOLDER_OR_FILE = re.compile(
    r"(?:source_month=|part_)([0-9]{4})[-_](0[1-9]|1[0-2])(?:-01|(?:_.*)?\.parquet)"
)
_FLAT_FILES = "part_[0-9][0-9][0-9][0-9]_[01][0-9]*" + PARQUET_SUFFIX


def format_month_partition(month: date) -> str:
    """Return the partition directory name for a month."""
    return f"source_month={month.isoformat()}"


class TripStore:
    """A trip store at a path that may not exist yet. ``start_flat`` selects the flat layout for an empty store."""

    def __init__(
        self, spark: SparkSession, path: str, start_flat: bool = False
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self._start_flat = start_flat

    def trips(self) -> DataFrame:
        """Read the ten trip columns and ``source_month`` with the declared schema.

        Raises :class:`~farelake.errors.UnfinishedChangeError` rather than expose a partially committed change.
        """
        return self.placed_trips().select(schemas.MONTHLY_TRIPS.names)

    def placed_trips(self) -> DataFrame:
        """Return :meth:`trips` with provenance columns for each row's source file and position."""
        require_no_pending_commit(self.location)
        if not self.location.exists():
            raise FileNotFoundError(f"no trip store at {self.location.uri}")
        scans = [create_empty_scan(self.spark, schemas.MONTHLY_TRIPS)]
        if (
            partitioned_df := scan_partitions(self.location, self._reader())
        ) is not None:
            scans.append(
                partitioned_df.select(
                    *schemas.MONTHLY_TRIPS.names, *build_provenance_columns()
                )
            )
        if (flat_df := scan_top_level_files(self.location, self._reader())) is not None:
            month = F.coalesce(
                "source_month", month_in_name(F.col("_metadata.file_name"))
            )
            scans.append(
                flat_df.select(
                    *schemas.TRIP_COLUMNS,
                    month.alias("source_month"),
                    *build_provenance_columns(),
                )
            )
        return union_all(scans)

    def numbered_trips(self) -> DataFrame:
        """Return :meth:`trips` with each row's ``file_path`` and a ``row_id`` that is sequential across files."""
        trips = self.placed_trips()
        file_offsets = add_running_sums(
            trips.groupBy(FILE_COLUMN).count(), [], [FILE_COLUMN], ["count"]
        ).select(FILE_COLUMN, "count_before")
        return (
            join_lookup(trips, file_offsets, [FILE_COLUMN], "inner")
            .withColumns(
                {
                    "row_id": F.col("count_before") + F.col(POSITION_COLUMN),
                    "file_path": decode_uri_path(F.col(FILE_COLUMN)),
                }
            )
            .select(schemas.STORED_TRIPS.names)
        )

    def ledger(self) -> DataFrame:
        """Read the ledger, which has one row for each time a month was considered for loading."""
        ledger_dir = self.location / LEDGER_FOLDER
        if not ledger_dir.exists():
            return create_local_dataframe(self.spark, [], schemas.LEDGER)
        return self.spark.read.schema(schemas.LEDGER).parquet(ledger_dir.pattern)

    def finished_months(self) -> set[date]:
        """Return the months already loaded: those present in the store or recorded as written in the ledger.

        The ledger retains a month even after its files have been compacted into another folder and expired.
        """
        self.recover()
        children = self.location.glob(f"{{source_month=*,{_FLAT_FILES}}}")
        matches = (_MONTH_FOLDER_OR_FILE.fullmatch(child.name) for child in children)
        existing_months = {
            date(int(match[1]), int(match[2]), 1) for match in matches if match
        }
        written_months = (
            self.ledger().where("status = 'written'").select("source_month").distinct()
        )
        return existing_months | {row.source_month for row in written_months.collect()}

    def size_bytes(self) -> int:
        """Return the logical size of the store's files, excluding the ledger, or 0 if the store does not exist."""
        return self.location.size_bytes() - (self.location / LEDGER_FOLDER).size_bytes()

    def month_weight(self, staged_month: Location, landed_bytes: int) -> int:
        """Return the number of bytes that a newly written month adds to :meth:`size_bytes`."""
        return staged_month.size_bytes()

    def is_flat(self) -> bool:
        """Return True if months are stored as top-level files rather than partition directories."""
        return not self.location.has("source_month=*") and (
            self._start_flat or self.location.has(_FLAT_FILES)
        )

    def open_for_writing(self) -> None:
        """Recover any pending commit and reject a compacted store, whose files may not identify their months."""
        self.recover()
        non_monthly_file_count = self.location.count(
            f"[!_.]*{PARQUET_SUFFIX}"
        ) - self.location.count(_FLAT_FILES)
        if non_monthly_file_count or any(
            self.location.has(f"{prefix}{OUTPUT_COLUMN}=*")
            for prefix in ("", "source_month=*/")
        ):
            raise StoreLayoutError(
                f"{self.location.uri} holds compacted files; write to the store that it was made from"
            )

    def put_months(
        self,
        month_dirs: Mapping[date, Location],
        ledger_entries: Sequence[Mapping[str, Any]] = (),
    ) -> None:
        """Move each month's output into the store, overwriting any existing data for that month.

        The months and the ledger entries are published in a single atomic commit.
        """
        is_flat = self.is_flat()
        with publishing(
            self.spark, self.location.uri, OverwriteMode.PARTITIONS
        ) as staging_dir:
            for month, month_dir in month_dirs.items():
                stem = f"part_{month.year:04d}_{month.month:02d}"
                for old_file in self.location.glob(f"{stem}{{,_*}}{PARQUET_SUFFIX}"):
                    mark_for_removal(staging_dir, old_file.name)
                if is_flat:
                    for index, file in enumerate(
                        month_dir.glob(f"part-*{PARQUET_SUFFIX}")
                    ):
                        file.move_to(
                            staging_dir
                            / (
                                stem
                                + (f"_{index:04d}" if index else "")
                                + PARQUET_SUFFIX
                            )
                        )
                else:
                    month_dir.move_to(staging_dir / format_month_partition(month))
            if ledger_entries:
                buffer = pa.BufferOutputStream()
                pq.write_table(
                    pa.Table.from_pylist(
                        ledger_entries, to_arrow_schema(schemas.LEDGER)
                    ),
                    buffer,
                )
                (
                    staging_dir / f"{LEDGER_FOLDER}/{uuid4().hex}{PARQUET_SUFFIX}"
                ).write_bytes(buffer.getvalue().to_pybytes())

    def recover(self) -> None:
        """Complete any commit left pending by an interrupted job."""
        recover(self.location)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet").schema(schemas.MONTHLY_TRIPS)


class ListedTripStore(TripStore):
    """A store whose existing files are described by an inventory, with a separate path for new months.

    Sizes are those reported by file listings: the inventory total plus the landed size of each new month.
    """

    def __init__(
        self, spark: SparkSession, path: str, inventory: DataFrame, listed_folder: str
    ) -> None:
        super().__init__(spark, path)
        self._inventory = inventory
        self._listed_folder = listed_folder

    def finished_months(self) -> set[date]:
        return super().finished_months() | set(self._listed.months)

    def size_bytes(self) -> int:
        bytes_added = self.ledger().agg(F.sum("bytes_added")).first()[0]
        return (self._listed.size_bytes or 0) + (bytes_added or 0)

    def month_weight(self, staged_month: Location, landed_bytes: int) -> int:
        return landed_bytes

    @cached_property
    def _listed(self) -> Row:
        path = F.col("file_path")
        month = month_in_name(file_name(path))
        is_monthly_file = path == F.concat(
            F.lit(f"{self._listed_folder}/"), monthly_file_name(month)
        )
        return self._inventory.agg(
            F.sum("size_bytes").alias("size_bytes"),
            F.collect_set(F.when(is_monthly_file, month)).alias("months"),
        ).first()

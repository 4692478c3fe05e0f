"""Landing sources for monthly trip data: a folder with one Parquet file per month, or staging tables."""

import re
from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from farelake.errors import SPARK_ERRORS, error_summary
from farelake.functions.clock import from_micros
from farelake.functions.numbers import floor_div
from farelake.operators.cleaning import conform
from farelake.operators.months import get_distinct_months
from farelake.runtime.filesystem import Location
from farelake.runtime.session import session_settings
from farelake.schemas import DROPOFF, PICKUP

_MONTH_IN_NAME = r"([0-9]{4})[-_](0[1-9]|1[0-2])\.parquet$"
_NANOSECONDS = "nanoseconds"


@dataclass(frozen=True)
class LandedMonth:
    """Metadata for a monthly file. If it is unreadable, ``columns`` is None and ``error`` gives the reason."""

    size_bytes: int
    columns: Sequence[str] | None
    error: str = "the file cannot be read"


class LandingSource(ABC):
    """A source of monthly trip files, each with its own schema."""

    @abstractmethod
    def months(self) -> list[date]:
        """Return the months that have landed, newest first."""

    @abstractmethod
    def describe(self, month: date) -> LandedMonth | None:
        """Return a month's metadata without reading its rows, or None if it has not landed."""

    @abstractmethod
    def read(self, month: date) -> list[DataFrame]:
        """Return a readable month's rows, including ``source_month``, as one DataFrame per schema."""


class FolderLandingSource(LandingSource):
    """Files whose names end in ``YYYY-MM.parquet``. Column names are case-insensitive unless ``exact_names`` is set."""

    def __init__(
        self, spark: SparkSession, folder: str, exact_names: bool = False
    ) -> None:
        self._spelling = str if exact_names else str.lower
        self._files: dict[date, list[Location]] = defaultdict(list)
        self._schemas: dict[date, StructType] = {}
        location = Location(spark, folder)
        if not location.is_folder():
            raise FileNotFoundError(f"no landing folder at {folder}")
        for file in location.glob("[!_.]*.parquet"):
            if match := re.search(_MONTH_IN_NAME, file.name):
                self._files[date(int(match[1]), int(match[2]), 1)].append(file)

    def months(self) -> list[date]:
        return sorted(self._files, reverse=True)

    def describe(self, month: date) -> LandedMonth | None:
        if month not in self._files:
            return None
        file, *conflicting_files = self._files[month]
        if conflicting_files:
            return LandedMonth(
                0,
                None,
                f"both {file.name} and {conflicting_files[0].name} claim this month",
            )
        try:
            return LandedMonth(
                file.size_bytes(), list(map(self._spelling, self._schema(month).names))
            )
        except SPARK_ERRORS as error:
            return LandedMonth(file.size_bytes(), None, error_summary(error))

    def read(self, month: date) -> list[DataFrame]:
        return [
            read_landed_file(
                self._files[month][0],
                self._schema(month),
                {"source_month": F.lit(month)},
            )
        ]

    def _schema(self, month: date) -> StructType:
        if month not in self._schemas:
            self._schemas[month] = read_landed_schema(self._files[month][0])
        return self._schemas[month]


class TableLandingSource(LandingSource):
    """Staging tables with a ``source_month`` column, described by a catalog with one row per month.

    All months in a table share one schema, so each table is cast to the stored types only once.
    """

    def __init__(self, catalog: DataFrame, tables: Sequence[DataFrame]) -> None:
        self._catalog = catalog
        self._tables = [
            (conform(df, ["source_month"]), get_distinct_months(df, "source_month"))
            for df in tables
        ]

    def months(self) -> list[date]:
        return sorted(self._described, reverse=True)

    def describe(self, month: date) -> LandedMonth | None:
        return self._described.get(month)

    def read(self, month: date) -> list[DataFrame]:
        return [
            df.filter(F.col("source_month") == month)
            for df, months in self._tables
            if month in months
        ]

    @cached_property
    def _described(self) -> dict[date, LandedMonth]:
        files = self._catalog.select(
            "source_month", "size_bytes", "file_columns.column_name"
        )
        return {
            month: LandedMonth(size, columns)
            for month, size, columns in files.collect()
        }


def read_landed_schema(file: Location) -> StructType:
    """Read a file's schema. Spark lacks nanosecond timestamps, so they appear as longs flagged in field metadata."""
    try:
        return _get_unambiguous_columns(file)
    except SPARK_ERRORS as error:
        if "TIMESTAMP(NANOS" not in str(error):
            raise
    with session_settings(file.spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        schema = _get_unambiguous_columns(file)
    for field in schema:
        if field.name.lower() in (PICKUP, DROPOFF) and isinstance(
            field.dataType, LongType
        ):
            field.metadata = {_NANOSECONDS: True}
    return schema


def read_landed_file(
    file: Location, schema: StructType, extra_columns: Mapping[str, Column]
) -> DataFrame:
    """Read a file with the schema from :func:`read_landed_schema`, add ``extra_columns`` and lowercase all names."""
    nanosecond_columns = [
        field.name for field in schema if field.metadata.get(_NANOSECONDS)
    ]
    timestamp_columns = {
        name: from_micros(floor_div(F.col(name), 1000)) for name in nanosecond_columns
    }
    df = (
        file.spark.read.schema(schema)
        .parquet(file.pattern)
        .withColumns({**extra_columns, **timestamp_columns})
    )
    return df.toDF(*[name.lower() for name in df.columns])


def _get_unambiguous_columns(file: Location) -> StructType:
    """Return the file's schema without columns whose names differ only in case, which Spark cannot resolve."""
    with session_settings(file.spark, {"spark.sql.caseSensitive": "true"}):
        schema = file.spark.read.parquet(file.pattern).schema
    name_counts = Counter(name.lower() for name in schema.names)
    return StructType(
        [field for field in schema if name_counts[field.name.lower()] == 1]
    )

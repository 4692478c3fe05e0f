"""Test data builders and assertion helpers."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from farelake import plain_sql, schemas
from farelake.runtime.filesystem import Location
from farelake.runtime.session import create_local_dataframe

BASE_TIMESTAMP = datetime(2024, 3, 5, 12)
INF = float("inf")
NAN = float("nan")


def timestamp_at(seconds: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` offset by the given number of seconds."""
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def make_trip(**overrides: Any) -> dict[str, Any]:
    """Build a default trip with overrides. ``pickup`` and ``dropoff`` are aliases for the timestamp columns."""
    pickup = overrides.pop("pickup", BASE_TIMESTAMP)
    return {
        "source_month": date(2024, 3, 1),
        "file_path": "/store/trips/part_2024_03.parquet",
        schemas.PICKUP: pickup,
        schemas.DROPOFF: (
            overrides.pop("dropoff")
            if "dropoff" in overrides
            else pickup + timedelta(minutes=10)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        **overrides,
    }


def numbered(trips: Iterable[Mapping[str, Any]]) -> list[dict[str, Any]]:
    """Return the trips with any missing ``row_id`` set to the trip's 1-based position."""
    return [{"row_id": row_id, **row} for row_id, row in enumerate(trips, start=1)]


def make_stored_trips_df(
    spark: SparkSession, trips: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return create_local_dataframe(spark, numbered(trips), schemas.STORED_TRIPS)


def make_raw_trips_df(
    spark: SparkSession, trips: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return create_local_dataframe(spark, numbered(trips), schemas.RAW_TRIPS)


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_dataframe(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )


def write_parquet_file(
    path: Path, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_landing_file(
    folder: Path, month: date, trips: Iterable[Mapping[str, Any]]
) -> Path:
    """Write a monthly landing file in the format delivered by meter vendors."""
    path = folder / f"trips_{month:%Y-%m}.parquet"
    write_parquet_file(path, trips, schemas.RAW_TRIPS[2:])
    return path


class SimulatedCrash(BaseException):
    """Simulates the process being killed, giving the library no chance to clean up."""


@contextmanager
def stopped_after_moves(moves: int) -> Iterator[None]:
    """Allow ``moves`` file or directory moves, then abort the block with a simulated crash before the next one."""
    original_move = Location.move_to
    call_counter = count()

    def move_or_crash(source: Location, target: Location) -> None:
        if next(call_counter) >= moves:
            raise SimulatedCrash
        original_move(source, target)

    with patch.object(Location, "move_to", move_or_crash), suppress(SimulatedCrash):
        yield


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())


def get_file_stats(folder: Path) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of every file under ``folder``, keyed by relative path."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in files
    }


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order but counting duplicates."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(expected_rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result's schema and rows match those of the named reference SQL query."""
    expected = (
        connect_duckdb(data_dir)
        .sql(plain_sql.get_statement(query_name))
        .to_arrow_table()
    )
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(result, _arrow_to_tuples(expected))


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not misalign the compared rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{round(value, 7) + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

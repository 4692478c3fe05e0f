"""Conform trips from any landing schema to the storage schema and identify complete rows."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from farelake.errors import MissingColumnsError
from farelake.functions.casting import lenient_cast
from farelake.schemas import TRIP_COLUMNS, TRIP_TYPES


def missing_trip_columns(columns: Iterable[str]) -> list[str]:
    """Return the trip columns missing from ``columns``, using exact, case-sensitive matching."""
    present = set(columns)
    return [name for name in TRIP_COLUMNS if name not in present]


def require_trip_columns(rows: DataFrame) -> None:
    """Raise :class:`MissingColumnsError` if any of the ten trip columns is missing."""
    if missing := missing_trip_columns(rows.columns):
        raise MissingColumnsError(f"missing trip columns: {', '.join(missing)}")


def select_trip_columns(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the ``carry`` columns and the ten trip columns without casting."""
    require_trip_columns(rows)
    return rows.select(*carry, *TRIP_COLUMNS)


def conform(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the trip columns cast to their storage types, passing the ``carry`` columns through.

    No rows are dropped: NaN and values that cannot be cast become null.
    """
    casts = _build_casts(rows)
    string_columns = [
        name for name, dtype in rows.dtypes if name in casts and dtype == "string"
    ]
    conformed = rows.withColumns(
        {name: cast for name, cast in casts.items() if name not in string_columns}
    )
    # Spark would inline a plain cast into downstream filters, parsing each value twice, and codegen would fuse
    # all ten casts into a method too large for the JVM to compile. A one-row generator per column prevents both.
    for name in string_columns:
        conformed = conformed.withColumn(name, F.explode(F.array(casts[name])))
    return conformed.select(*carry, *TRIP_COLUMNS)


def clean(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Conform the rows and drop those with a null trip column. Duplicates, negatives and infinities are kept."""
    return conform(rows, carry).dropna(subset=TRIP_COLUMNS)


def is_complete(rows: DataFrame) -> Column:
    """Return a non-nullable predicate that is true for the rows :func:`clean` keeps."""
    return reduce(and_, map(F.isnotnull, _build_casts(rows).values()))


def _build_casts(rows: DataFrame) -> dict[str, Column]:
    require_trip_columns(rows)
    schema = rows.schema
    return {name: _cast(name, schema[name].dataType) for name in TRIP_COLUMNS}


@cache
def _cast(name: str, source: DataType) -> Column:
    """Build the cast for a trip column. Cached because a load reuses the same large expressions for every month."""
    return lenient_cast(F.col(name), source, TRIP_TYPES[name])

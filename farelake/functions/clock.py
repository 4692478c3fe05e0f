"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` first interpret the value in the session time zone, which
shifts times that fall in a daylight saving gap. Subtracting two ``timestamp_ntz`` values does not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def _micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, _microsecond())


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return _micros_between(start, end) / MICROS_PER_SECOND


def to_micros(reading: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00."""
    return _micros_between(_epoch(), reading)


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`to_micros`."""
    return _epoch() + _microsecond() * micros


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return from_micros(F.unix_micros(timestamp))


def month_of(reading: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(reading.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def iso_weekday(reading: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(reading.cast("date")) + 1

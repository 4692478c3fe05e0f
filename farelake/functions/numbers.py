"""Arithmetic that behaves the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to the given bounds. NaN becomes the upper bound."""
    return F.least(
        F.greatest(value, F.lit(float(lower_bound))), F.lit(float(upper_bound))
    )


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def nan_as_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN with null so that ``count`` and null checks treat both as missing."""
    return (
        F.nanvl(value, F.lit(None))
        if isinstance(data_type, (DoubleType, FloatType))
        else value
    )

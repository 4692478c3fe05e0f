"""Casts that return null for invalid values instead of failing, overflowing or guessing.

Spark's built-in string casts are both too permissive for trip data (accepting ``1d`` as a double and ``2022`` as a
timestamp) and too strict (rejecting ``12.9`` as an id), so strings are first validated against the patterns below.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from farelake.functions.clock import to_utc_timestamp_ntz
from farelake.functions.numbers import nan_as_null

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INFINITY = r"[+-]?(?i:inf|infinity)"
_ISO_TIMESTAMP = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?)?"
)
_ISO_BASIC_TIMESTAMP = r"(?U)\A\s*+([0-9]{4})([0-9]{2})([0-9]{2}T[0-9]{2})([0-9]{2})([0-9]{2}(?:\.[0-9]++)?)\s*+\z"


def lenient_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast to ``timestamp_ntz``, double or integer; NaN, invalid and out-of-range values become null.

    Integer casts truncate toward zero. Double casts preserve infinities.
    """
    if source_type == target_type:
        return nan_as_null(value, target_type)
    if isinstance(source_type, (StringType, BinaryType)):
        return _parse(value.cast("string"), target_type)
    if isinstance(target_type, TimestampNTZType):
        if isinstance(source_type, TimestampType):
            return to_utc_timestamp_ntz(value)
        if isinstance(source_type, DateType):
            return value.cast(target_type)
    elif isinstance(source_type, (DoubleType, FloatType)) and isinstance(
        target_type, IntegralType
    ):
        # Spark would clamp 2^63 to the maximum bigint. This check also rejects NaN.
        return F.when(value < 2.0**63, value.try_cast(target_type))
    elif isinstance(source_type, (NumericType, BooleanType)):
        return nan_as_null(value, source_type).try_cast(target_type)
    return F.lit(None).cast(target_type)


def digits_as_integer(text: Column) -> Column:
    """Parse a string of ASCII digits as a 64-bit integer; return null on overflow or any other input."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def _parse(text: Column, target_type: DataType) -> Column:
    if isinstance(target_type, TimestampNTZType):
        normalized = F.when(
            text.rlike(_ISO_BASIC_TIMESTAMP),
            F.regexp_replace(text, _ISO_BASIC_TIMESTAMP, "$1-$2-$3:$4:$5"),
        )
        return F.coalesce(
            _extract_if_matches(text, _ISO_TIMESTAMP), normalized
        ).try_cast(target_type)
    if isinstance(target_type, IntegralType):
        return _truncate_decimal(text).try_cast(target_type)
    return _extract_if_matches(text, f"{_DECIMAL}|{_INFINITY}").try_cast(target_type)


def _extract_if_matches(text: Column, pattern: str) -> Column:
    """Return the trimmed string if it matches the pattern, else null.

    Nearly all values take the first branch. Invalid values must not reach the cast, where each one incurs the cost
    of an exception.
    """
    padded_pattern = rf"(?U)\A\s*+({pattern})\s*+\z"
    is_exact_match = text.rlike(rf"\A(?:{pattern})\z")
    return F.when(is_exact_match, text).when(
        text.rlike(padded_pattern), F.regexp_extract(text, padded_pattern, 1)
    )


def _truncate_decimal(text: Column) -> Column:
    """Truncate a decimal string toward zero and return it as a long.

    Uses string operations because a double loses precision on large values and a decimal rounds trailing nines up.
    """
    approx_value = _extract_if_matches(text, _DECIMAL).try_cast("double")
    mantissa = F.regexp_extract(text, r"[0-9.]+", 0)
    exponent = F.nullif(
        F.regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1), F.lit("")
    ).try_cast("int")
    integer_len = F.length(F.substring_index(mantissa, ".", 1)) + F.zeroifnull(exponent)
    sign = F.regexp_extract(text, r"(?U)\A\s*(-?)", 1)
    integer_part = F.concat(
        sign, F.lit("0"), F.rpad(F.replace(mantissa, F.lit(".")), integer_len, "0")
    )
    # Check the approximate magnitude first so that extreme exponents are never expanded into zeros.
    return (
        F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))
        .when(F.abs(approx_value) < 0.5, 0)
        .when(F.abs(approx_value) < 1e19, integer_part.try_cast("long"))
    )

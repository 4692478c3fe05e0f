"""Helpers for input columns with arbitrary names and types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from farelake.functions.numbers import nan_as_null


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def value_or_null(field: StructField) -> Column:
    """Return the column with NaN replaced by null. Empty strings and infinities are preserved."""
    return nan_as_null(quoted_col(field.name), field.dataType)


def hashable(field: StructField) -> Column:
    """Return the column in hashable form. Spark cannot hash maps, so types containing them are serialized to JSON."""
    return (
        F.to_json(quoted_col(field.name))
        if "map<" in field.dataType.simpleString()
        else quoted_col(field.name)
    )

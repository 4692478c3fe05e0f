"""Unions with strict schema validation."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from farelake.errors import SchemaMismatchError


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates. Column names and types must match."""
    first, *others = dfs
    for other in others:
        if schema_diff := set(first.dtypes) ^ set(other.dtypes):
            raise SchemaMismatchError(f"the schemas differ in {sorted(schema_diff)}")
    return reduce(lambda left, right: left.unionByName(right), others, first)

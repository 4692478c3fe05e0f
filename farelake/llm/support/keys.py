"""Assign unique row keys so that per-row results can be joined back to a table."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import unique_column_name
from farelake.llm.support.tasks import (
    prepare_workers,
    materialize_to_scratch,
    with_struct_fields,
)
from farelake.operators.joins import join_lookup


@dataclass(frozen=True)
class KeyedTable:
    """A table in which every row has a unique key."""

    rows: DataFrame
    id_column: str
    key_column: str

    @classmethod
    def of(cls, df: DataFrame, id_column: str = "doc_id") -> Self:
        """Use the ids as keys, falling back to materialized surrogate keys if any id is duplicated or null."""
        prepare_workers(df.sparkSession)
        num_rows, num_distinct_ids = df.agg(
            F.count("*"), F.count_distinct(id_column)
        ).first()
        return (
            cls(df, id_column, id_column)
            if num_rows == num_distinct_ids
            else cls.numbered(df, id_column)
        )

    @classmethod
    def numbered(cls, df: DataFrame, id_column: str = "doc_id") -> Self:
        """Add surrogate keys and materialize the rows so that task retries cannot change the keys."""
        key_column = unique_column_name(df, "key")
        return cls(
            materialize_to_scratch(
                df.withColumn(key_column, F.monotonically_increasing_id())
            ),
            id_column,
            key_column,
        )

    def select(self, **columns: Column) -> DataFrame:
        """Select each row's ``key`` and the given columns."""
        aliased = [column.alias(name) for name, column in columns.items()]
        return self.rows.select(
            F.col(self.key_column).cast("long").alias("key"), *aliased
        )

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join ``results``, which must have at most one row per ``key``. Unmatched rows get nulls."""
        join_key = unique_column_name(self.rows, "match")
        result_column = unique_column_name(self.rows, "found")
        nested_results = results.select(
            F.col("key").alias(join_key),
            F.struct(*results.drop("key").columns).alias(result_column),
        )
        # Build the hash table on the narrow results side to avoid sorting the texts in a sort-merge join.
        joined = self.rows.join(
            nested_results.hint("shuffle_hash"),
            F.col(self.key_column) == F.col(join_key),
            "left",
        )
        temp_columns = {join_key, result_column, self.key_column} - {self.id_column}
        return with_struct_fields(joined, F.col(result_column)).drop(*temp_columns)

    def name_components(self, members: DataFrame) -> DataFrame:
        """Replace ``component`` (its minimum ``key``) with ``component_id`` (its minimum id) and a ``kept`` flag.

        Exactly one row per component is marked as kept, and it has the minimum id. Null ids sort last.
        """
        if self.key_column == self.id_column:
            labelled = {
                "component_id": F.col("component"),
                "kept": F.col("key") == F.col("component"),
            }
            return members.withColumns(labelled).drop("component")
        members = materialize_to_scratch(
            members.join(self.select(id=F.col(self.id_column).cast("long")), "key")
        )
        representatives = members.groupBy("component").agg(
            F.min(F.struct(F.isnull("id"), "id", "key")).alias("head")
        )
        representatives = representatives.select(
            "component",
            F.col("head.id").alias("component_id"),
            F.col("head.key").alias("head"),
        )
        labelled = join_lookup(members, representatives, ["component"]).withColumn(
            "kept", F.col("key") == F.col("head")
        )
        return labelled.drop("component", "id", "head")

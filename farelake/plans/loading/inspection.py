"""Inspect landed data before loading: previews, column profiles and schema drift."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from farelake.functions.columns import quoted_col, value_or_null
from farelake.functions.sketches import distinct_sketch
from farelake.operators.cleaning import select_trip_columns, require_trip_columns
from farelake.operators.months import get_distinct_months
from farelake.operators.profiling import first_rows, per_column
from farelake.runtime.filesystem import Location
from farelake.runtime.session import create_local_dataframe
from farelake.schemas import TRIP_COLUMNS
from farelake.sources.landing import read_landed_schema, read_landed_file

_METADATA_COLUMNS = ("row_id", "source_month")


class Inspection(NamedTuple):
    """Raw preview, trip-column preview and column profile of landed trips."""

    first_rows: DataFrame
    first_rows_kept: DataFrame
    profile: DataFrame


def inspect_files(spark: SparkSession, path: str, rows: int = 5) -> Inspection:
    """Preview and profile a Parquet file using its own schema, with column names lowercased."""
    file = Location(spark, path)
    metadata_columns = {
        "file_name": F.col("_metadata.file_name"),
        "row_id": F.col("_metadata.row_index"),
    }
    raw = read_landed_file(file, read_landed_schema(file), metadata_columns)
    keys = ["file_name"]
    return Inspection(
        preview(raw, keys, rows),
        preview_kept(raw, keys, rows),
        profile_columns(raw, keys),
    )


def preview(raw: DataFrame, keys: Sequence[str], rows: int = 5) -> DataFrame:
    """Return each group's first rows by ``row_id``, numbered as ``row_no``. No columns are cast or dropped."""
    leading_columns = [*keys, "row_no", "row_id"]
    other_columns = [
        quoted_col(name) for name in raw.columns if name not in leading_columns
    ]
    return first_rows(raw, keys, ["row_id"], rows, "row_no").select(
        *leading_columns, *other_columns
    )


def preview_kept(raw: DataFrame, keys: Sequence[str], rows: int = 5) -> DataFrame:
    """Return a :func:`preview` of only the trip columns, all of which are required."""
    return preview(select_trip_columns(raw, carry=[*keys, "row_id"]), keys, rows)


def profile_columns(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Profile each column per group: data type, row and non-null counts, and whether ingestion keeps it."""

    def build_metrics(field: StructField) -> dict[str, Column]:
        return {
            "data_type": F.lit(field.dataType.simpleString()),
            "kept": F.lit(field.name in TRIP_COLUMNS),
            "row_count": F.count("*"),
            "non_null_count": F.count(value_or_null(field)),
        }

    require_trip_columns(raw)
    return per_column(
        raw,
        keys,
        [name for name in _get_data_columns(raw) if name not in keys],
        build_metrics,
    )


def estimate_distinct_values(raw: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each landed column."""

    def build_metrics(field: StructField) -> dict[str, Column]:
        value = value_or_null(field)
        return {
            "non_null_count": F.count(value),
            "distinct_estimate": F.hll_sketch_estimate(distinct_sketch(value)),
        }

    return per_column(raw, [], _get_data_columns(raw), build_metrics)


def detect_schema_changes(landed_files: DataFrame) -> DataFrame:
    """Return the columns ``added``, ``removed`` or ``retyped`` since the previous readable month."""
    readable_files = landed_files.filter(F.col("file_columns").isNotNull()).select(
        "source_month", "file_columns"
    )
    month_pairs = [
        {"previous_month": previous, "source_month": current}
        for previous, current in pairwise(
            get_distinct_months(readable_files, "source_month")
        )
    ]
    schema_pairs = (
        create_local_dataframe(
            landed_files.sparkSession,
            month_pairs,
            "previous_month date, source_month date",
        )
        .join(readable_files.toDF("previous_month", "old"), "previous_month")
        .join(readable_files.toDF("source_month", "new"), "source_month")
        .withColumn(
            "column_name",
            F.explode(
                F.array_compact(F.array_union("old.column_name", "new.column_name"))
            ),
        )
    )

    def find_field(schema_column: str) -> Column:
        return F.get(
            F.filter(
                schema_column, lambda field: field.column_name == F.col("column_name")
            ),
            0,
        )

    old_field = find_field("old")
    new_field = find_field("new")
    change_kind = (
        F.when(old_field.isNull(), "added")
        .when(new_field.isNull(), "removed")
        .when(~old_field.column_type.eqNullSafe(new_field.column_type), "retyped")
    )
    return schema_pairs.select(
        "source_month",
        "previous_month",
        "column_name",
        change_kind.alias("change_kind"),
        old_field.column_type.alias("old_type"),
        new_field.column_type.alias("new_type"),
        F.col("column_name").isin(TRIP_COLUMNS).alias("is_trip_column"),
    ).filter(F.col("change_kind").isNotNull())


def _get_data_columns(raw: DataFrame) -> list[str]:
    return [name for name in raw.columns if name not in _METADATA_COLUMNS]

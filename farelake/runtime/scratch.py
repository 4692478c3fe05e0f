"""Working space on the cluster's shared storage, under ``spark.checkpoint.dir``.

Intermediate results are written there as tables, so they survive the loss of any executor. Each
application gets one folder, which is removed when the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelake.errors import FarelakeError
from farelake.runtime.filesystem import Location, ManagedFolder

_application_folders: dict[str, str] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch space, without creating it."""
    return f"{_get_application_folder(spark)}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space and read it back to truncate lineage and get accurate size statistics."""
    spark = rows.sparkSession
    folder = ManagedFolder(
        Location(spark, _get_application_folder(spark)), f"step-{uuid4().hex}"
    )
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder.uri, mode="append")
    materialized_df = spark.read.schema(rows.schema).parquet(folder.pattern)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the result of :func:`materialize` and aggregates observed during the write, with no extra pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of :func:`materialize` and its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, count=F.count("*"))
    return materialized_df, metrics["count"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = ManagedFolder(
            Location(spark, _get_shared_folder(spark)), f"farelake-{uuid4().hex}"
        )
        folder.remove_at_exit()
        _application_folders[app_id] = folder.uri
    return _application_folders[app_id]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise FarelakeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()

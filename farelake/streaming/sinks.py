"""Parquet table sinks. Spark retries an interrupted micro-batch, so every write is idempotent."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from farelake.operators.joins import null_safe_join_condition
from farelake.runtime.filesystem import Location
from farelake.runtime.scratch import cached
from farelake.runtime.session import create_local_dataframe
from farelake.sources.publishing import (
    OverwriteMode,
    publishing,
    recover,
    replace_table,
    require_no_pending_commit,
    mark_for_removal,
    write_parquet,
)

EVENT_MONTH_COLUMN = "event_month"


def for_each_batch(
    stream: DataFrame, output_mode: str, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that caches each micro-batch for reuse and passes it to ``handler``."""

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            handler(batch)

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def for_each_aggregated_batch(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    handler: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Like :func:`for_each_batch`, but aggregate each micro-batch independently first and cache only the result."""

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(aggregate(batch)) as aggregated:
            handler(aggregated)

    return stream.writeStream.foreachBatch(process_batch)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a streaming job's output table. The result is empty until the first batch is committed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    require_no_pending_commit(location := Location(spark, path))
    if not location.exists():
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(location.pattern).select(schema.names)


class StreamingTable:
    """A table written by a single streaming query, optionally partitioned by a low-cardinality column.

    A batch rewrites only the partitions that it changes. Versions written by this instance are deleted when
    they are replaced, so they do not accumulate in a long-running stream.
    """

    def __init__(self, path: str, partition_column: str | None = None) -> None:
        self._path = path
        self._partition_by = [partition_column] if partition_column else []
        self._own: set[str] = set()

    def current(self, template: DataFrame) -> DataFrame:
        """Recover any pending commit and read the table using the schema of ``template``."""
        recover(Location(template.sparkSession, self._path))
        return read_table(template.sparkSession, self._path, template.schema)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        replace_table(df, self._path, self._partition_by, self._own)

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``updates``, replacing any existing rows that match on ``keys``."""
        existing = self._touched_by(updates)
        merged = existing.join(
            updates, null_safe_join_condition(existing, updates, keys), "anti"
        ).unionByName(updates)
        if self._partition_by:
            self.rewrite_partitions(merged)
        else:
            self.replace(merged)

    def add(
        self, totals: DataFrame, keys: Sequence[str], merge_exprs: Sequence[Column]
    ) -> None:
        """Idempotently merge the current batch's totals into the stored totals, aggregating with ``merge_exprs``."""
        combined = self._touched_by(totals).unionByName(totals)
        self.rewrite_partitions(
            combined.groupBy(*keys, *self._partition_by).agg(*merge_exprs)
        )

    def append(self, df: DataFrame) -> None:
        """Idempotently append the current batch's rows."""
        self._publish_once(df, OverwriteMode.NOTHING)

    def rewrite_partitions(self, df: DataFrame, emptied: Iterable[object] = ()) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``emptied``, once per batch."""
        [column] = self._partition_by
        self._publish_once(
            df, OverwriteMode.PARTITIONS, [f"{column}={value}" for value in emptied]
        )

    def _touched_by(self, updates: DataFrame) -> DataFrame:
        existing = self.current(updates)
        for column in self._partition_by:
            existing = existing.filter(
                F.col(column).isin(
                    [row[0] for row in updates.select(column).distinct().collect()]
                )
            )
        return existing

    def _publish_once(
        self,
        df: DataFrame,
        overwrite_mode: OverwriteMode,
        partitions_to_remove: Sequence[str] = (),
    ) -> None:
        """Commit the rows together with a batch marker, skipping the write if the marker already exists.

        Only the latest batch is ever retried, so one marker per query is enough.
        """
        spark = df.sparkSession
        query_id, batch_id = map(
            spark.sparkContext.getLocalProperty,
            ("sql.streaming.queryId", "streaming.sql.batchId"),
        )
        if query_id is None or batch_id is None:
            raise RuntimeError(
                "a live table can only be changed from inside a streaming batch"
            )
        table_dir = Location(spark, self._path)
        marker_dir = f"_batches/{query_id}"
        recover(table_dir)
        if (table_dir / marker_dir / batch_id).exists():
            return
        with publishing(spark, self._path, overwrite_mode, self._own) as staging_dir:
            write_parquet(df, staging_dir, self._partition_by)
            for name in (*partitions_to_remove, marker_dir):
                mark_for_removal(staging_dir, name)
            (staging_dir / marker_dir / batch_id).make_folder()

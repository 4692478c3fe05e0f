"""Write and read a corpus as a single stream of token ids sharded across binary files.

The files use :mod:`~farelake.llm.plane_format`. Tasks write them directly, so the folder must be on a file
system that pyarrow can access, such as a shared mount, HDFS, S3 or GCS. The Parquet table ``manifest`` in the
folder lists each file and its offset in the stream. It is written last, and unlisted files are ignored.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.plane_format import DOCUMENT_DTYPE, Layout, PlaneReader, PlaneWriter
from farelake.llm.support.arrays import lengths_to_offsets, run_offsets, to_binary
from farelake.llm.support.keys import KeyedTable
from farelake.llm.support.tasks import (
    prepare_workers,
    materialize_to_scratch,
    text_or_empty,
)
from farelake.llm.support.texts import block_slices
from farelake.llm.tokenizing import Encoder, encode_documents
from farelake.operators.ordered import PrecedingAggregate, add_ordered_aggregates
from farelake.runtime.filesystem import Location, ManagedFolder
from farelake.runtime.workers import open_folder

_MANIFEST = "manifest"
_FILES_SCHEMA = "file string, task long, number long, n_documents long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    end_id: int,
    layout: Layout = Layout(),
    tokens_per_file: int = 1 << 27,
) -> DataFrame:
    """Write each document's token ids plus ``end_id`` in ascending ``doc_id`` order and return the manifest.

    Null document ids sort last, and ties are broken by a hash of the text; every row is written.
    A null or empty text produces only ``end_id``, and an empty table produces an empty manifest. Columns other
    than ``doc_id`` are not stored. Files roll over at a document boundary soon after ``tokens_per_file`` tokens.
    The folder must not already exist.
    """
    location = Location(docs.sparkSession, folder)
    target = ManagedFolder(location.parent, location.name)
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory = open_folder(uri)
        partition_id = TaskContext.get().partitionId()
        blocks = _encode_blocks(batches, encoder, end_id)
        for file_index, first_block in enumerate(blocks):
            file_name = f"part-{partition_id:05d}-{file_index:03d}.tokens"
            temp_name = f".{uuid4().hex}.unfinished"
            with directory.open_output_stream(temp_name, compression=None) as stream:
                writer = PlaneWriter(stream, layout)
                for block in chain([first_block], blocks):
                    writer.add(*block)
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
            # The write is idempotent: every task attempt produces the same bytes, so overwriting is safe.
            directory.move(temp_name, file_name)
            counts = {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist(
                [
                    {"file": file_name, "task": partition_id, "number": file_index}
                    | counts
                ]
            )

    # Texts are smaller than their token ids, so sort first and tokenize in the write task.
    keyed_df = KeyedTable.of(docs).select(
        doc_id=F.col("doc_id").cast("long"),
        text=text_or_empty(),
        tie=F.xxhash64(text_or_empty()),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "key"]
    files = materialize_to_scratch(
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _FILES_SCHEMA)
    )
    manifest = add_ordered_aggregates(
        files, [], ["task", "number"], {"start": PrecedingAggregate("sum", "n_tokens")}
    )
    manifest.select("file", "start", "n_tokens", "n_documents").write.parquet(
        (target / _MANIFEST).uri
    )
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per ``file`` with its stream offset ``start``, ``n_tokens`` and ``n_documents``."""
    return spark.read.parquet((Location(spark, folder) / _MANIFEST).pattern)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, its stream offset ``start``, ``n_tokens`` and ``ids``."""
    prepare_workers(spark)
    uri = Location(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory = open_folder(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with directory.open_input_file(entry["file"]) as file:
                yield from _read_document_batches(PlaneReader(file), entry["start"])

    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in block_slices(batch["text"]):
            doc_ids = batch["doc_id"][row_slice]
            ids, offsets = encode_documents(encoder, batch["text"][row_slice], end_id)
            fields = [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(offsets)]
            yield np.rec.fromarrays(fields, dtype=DOCUMENT_DTYPE), ids


def _read_document_batches(
    reader: PlaneReader, file_start: int
) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(reader.documents["n_tokens"])
    for start, stop in pairwise(run_offsets(offsets[:-1] // _TOKENS_PER_BATCH)):
        documents = reader.documents[start:stop]
        batch_offsets = offsets[start : stop + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": file_start + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": to_binary(
                    reader.read(batch_offsets[0], batch_offsets[-1]),
                    batch_offsets - batch_offsets[0],
                ),
            }
        )

"""Copy, merge and split Parquet files, one task per output file.

Each task streams only the rows its output needs, so rows are never shuffled, and every output keeps the
schema of its sources regardless of the other files' schemas.
"""

import posixpath
import shutil
from collections.abc import Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.errors import VerificationError
from farelake.runtime.filesystem import Location
from farelake.runtime.scratch import materialize_with_count, materialize_with_metrics
from farelake.runtime.workers import Record, flat_map_records, open_folder

_FOOTER_SCHEMA = "rows long, columns int, schema string, error string"
_COPY_BUFFER_BYTES = 8 << 20
_ROW_GROUP_BYTES = 64 << 20


def read_footers(files: DataFrame, base_dir: Location) -> tuple[DataFrame, int]:
    """Add each file's ``rows`` and ``columns`` counts and its ``schema``, or an ``error`` if its footer is unreadable.

    Also returns the total row count across all files.
    """
    uri = base_dir.uri

    def add_footer_metadata(file: Record) -> Iterator[Record]:
        yield file | _read_footer(open_folder(uri), file["file_path"])

    schema = f"folder string, file_path string, size_bytes long, {_FOOTER_SCHEMA}"
    return _materialize_with_row_total(
        flat_map_records(files, files.count(), add_footer_metadata, schema)
    )


def write_files(
    jobs: DataFrame, source: Location, target: Location
) -> tuple[DataFrame, int]:
    """Write each job's ``file_path``. Returns the same result as :func:`read_footers` for the written files.

    A job specifies a ``folder`` for reporting, and either a source file to ``copy`` byte for byte, or ``stretches``:
    row ranges (``file_path``, ``first_row``, ``stop_row``) to concatenate into a Snappy-compressed Parquet file.
    """
    source_uri, target_uri = source.uri, target.uri

    def write_file(job: Record) -> Iterator[Record]:
        source_fs = open_folder(source_uri)
        target_fs = open_folder(target_uri)
        path = job["file_path"]
        if parent := posixpath.dirname(path):
            target_fs.create_dir(parent)
        # Safe to retry: a failed task leaves only a hidden temp file, and every successful one writes the same rows.
        temp_path = posixpath.join(parent, f".{uuid4().hex}.unfinished")
        with target_fs.open_output_stream(temp_path, compression=None) as output_stream:
            if job["copy"] is None:
                _write_row_ranges(source_fs, job["stretches"], output_stream)
            else:
                with source_fs.open_input_stream(
                    job["copy"], compression=None
                ) as input_stream:
                    shutil.copyfileobj(input_stream, output_stream, _COPY_BUFFER_BYTES)
        target_fs.move(temp_path, path)
        yield job | {"size_bytes": target_fs.get_file_info(path).size} | _read_footer(
            target_fs, path
        )

    target.make_folder()
    schema = f"folder string, file_path string, size_bytes long, {_FOOTER_SCHEMA}"
    return _materialize_with_row_total(
        flat_map_records(*materialize_with_count(jobs), write_file, schema)
    )


def move_files(
    files: DataFrame, file_count: int, source: Location, target: Location
) -> None:
    """Move files from ``source`` to its sibling folder ``target``. ``file_count`` may be approximate."""
    parent_uri = target.parent.uri
    source_name = source.name
    target_name = target.name

    def move_file(file: Record) -> Sequence[Record]:
        fs = open_folder(parent_uri)
        path = f"{target_name}/{file['file_path']}"
        if fs.get_file_info(path).type == FileType.NotFound:
            fs.create_dir(posixpath.dirname(path))
            fs.move(f"{source_name}/{file['file_path']}", path)
        return ()

    flat_map_records(
        files.select("file_path"), file_count, move_file, "file_path string"
    ).count()


def verify_row_count(rows_read: int, rows_written: int) -> None:
    """Raise :class:`VerificationError` if the source and output row counts differ."""
    if rows_read != rows_written:
        raise VerificationError(f"read {rows_read} rows but wrote {rows_written}")


def _materialize_with_row_total(files: DataFrame) -> tuple[DataFrame, int]:
    files, metrics = materialize_with_metrics(files, rows=F.sum("rows"))
    return files, metrics["rows"] or 0


def _read_footer(fs: FileSystem, path: str) -> Record:
    with fs.open_input_file(path) as file:
        try:
            footer = pq.read_metadata(file)
            schema = footer.schema.to_arrow_schema()
        except (pa.ArrowException, OSError) as error:
            return {"error": str(error)}
    schema_string = ", ".join(f"{field.name}: {field.type}" for field in schema)
    return {"rows": footer.num_rows, "columns": len(schema), "schema": schema_string}


def _open_parquet(fs: FileSystem, path: str) -> pq.ParquetFile:
    # Read legacy INT96 timestamps as microseconds; nanoseconds would overflow outside the years 1678 to 2262.
    return pq.ParquetFile(
        path, filesystem=fs, coerce_int96_timestamp_unit="us", buffer_size=1 << 20
    )


def _write_row_ranges(
    fs: FileSystem, row_ranges: Sequence[Record], output_stream: pa.NativeFile
) -> None:
    with _open_parquet(fs, row_ranges[0]["file_path"]) as file:
        schema = pa.schema(
            [field.with_nullable(True) for field in file.schema_arrow],
            file.schema_arrow.metadata,
        )
        has_int96 = any(column.physical_type == "INT96" for column in file.schema)
    with pq.ParquetWriter(
        output_stream,
        schema,
        compression="snappy",
        use_deprecated_int96_timestamps=has_int96,
    ) as writer:
        buffered_batches, buffered_bytes = [], 0
        for batch in (
            batch
            for row_range in row_ranges
            for batch in _read_row_range(fs, **row_range)
        ):
            buffered_batches.append(batch.cast(schema))
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(buffered_batches))
                buffered_batches, buffered_bytes = [], 0
        if buffered_batches:
            writer.write_table(pa.Table.from_batches(buffered_batches))


def _read_row_range(
    fs: FileSystem, file_path: str, first_row: int, stop_row: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in ``[first_row, stop_row)`` as batches, skipping row groups outside that range."""
    with _open_parquet(fs, file_path) as file:
        offset = 0
        for group_index in range(file.num_row_groups):
            if (
                offset + (row_count := file.metadata.row_group(group_index).num_rows)
                <= first_row
            ):
                offset += row_count
                continue
            for batch in file.iter_batches(row_groups=[group_index], use_threads=False):
                if offset >= stop_row:
                    return
                if offset + len(batch) > first_row:
                    yield batch[max(first_row - offset, 0) : stop_row - offset]
                offset += len(batch)

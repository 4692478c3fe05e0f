"""Tests that token files round-trip token IDs in order and support random access."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import queries
from farelake.llm.plane_format import DOCUMENT_DTYPE, Layout, PlaneReader, PlaneWriter
from farelake.llm.token_files import read_token_files, write_token_files
from farelake.llm.tokenizing import LibraryTokenizer, vocabulary_path
from farelake.runtime.session import session_settings
from tests.helpers import collect_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import assert_rows, documents, numbered


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(vocabulary_path("byte_bpe_50k.json", tokenizer_dir))


def serialize_token_ids(id_lists, layout):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for doc_id, ids in enumerate(id_lists):
        writer.add(
            np.array([(doc_id, True, len(ids))], DOCUMENT_DTYPE), np.array(ids, "<u4")
        )
    writer.finish()
    return stream.getvalue().to_pybytes()


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1))),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_reads_arbitrary_token_ranges(id_lists, block_tokens, plane_bits, data):
    reader = PlaneReader(
        pa.BufferReader(serialize_token_ids(id_lists, Layout(block_tokens, plane_bits)))
    )
    all_ids = [token for ids in id_lists for token in ids]
    start, stop = sorted(data.draw(st.integers(0, len(all_ids))) for _ in range(2))
    assert reader.read(0, len(all_ids)).tolist() == all_ids
    assert reader.read(start, stop).tolist() == all_ids[start:stop]
    assert reader.documents["n_tokens"].tolist() == [len(ids) for ids in id_lists]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_bits_add_minimal_storage_overhead(plane_bits):
    ids = np.random.default_rng(0).integers(0, 2**12, 200_000)
    assert (
        len(serialize_token_ids([ids], Layout(plane_bits=plane_bits)))
        < 1.05 * len(ids) * 12 / 8
    )


def test_corruption_is_detected_and_isolated_to_its_block():
    # Deliberately corrupt the file by flipping one bit.
    content = bytearray(serialize_token_ids([range(300)], Layout(block_tokens=100)))
    content[20] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(content)))
    assert reader.read(100, 300).tolist() == list(range(100, 300))
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="cut short"):
        PlaneReader(pa.BufferReader(bytes(content[:-1])))


def test_edge_case_rows_across_multiple_files(
    spark, tokenizer_file, tmp_path, as_if_large
):
    rows = corpora.make_edge_case_rows()
    output_dir = str(tmp_path / "100% [odd] ids")
    docs_df = corpora.add_conflicting_columns(documents(spark, rows))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        manifest = write_token_files(
            docs_df,
            LibraryTokenizer.load(tokenizer_file),
            output_dir,
            2,
            Layout(1000, 1),
            50,
        )
    assert manifest.count() > 3
    stored_rows = sorted(
        collect_rows(
            read_token_files(spark, output_dir), "start", "n_tokens", "doc_id", "ids"
        )
    )
    starts, counts, doc_ids, ids = zip(*stored_rows)
    assert list(starts) == np.cumsum([0, *counts[:-1]]).tolist()
    assert list(doc_ids) == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    expected = brute_force.tokenize_texts(
        [text for _, text in rows], tokenizer_file, end_id=2
    )
    assert set(zip(doc_ids, ids)) == {
        (doc_id, token_ids.tobytes()) for (doc_id, _), token_ids in zip(rows, expected)
    }


def test_empty_table_and_existing_output_directory(spark, tokenizer_file, tmp_path):
    tokenizer = LibraryTokenizer.load(tokenizer_file)
    output_dir = str(tmp_path / "ids")
    assert write_token_files(numbered(spark, []), tokenizer, output_dir, 2).count() == 0
    assert collect_rows(read_token_files(spark, output_dir)) == []
    with pytest.raises(FileExistsError):
        write_token_files(numbered(spark, ["a"]), tokenizer, output_dir, 2)


def test_query_matches_reference_tokenizer(spark, sample_dir, tokenizer_file):
    doc_ids, texts = zip(
        *sorted(
            collect_rows(
                queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
            )
        )
    )
    encoded = brute_force.tokenize_texts(texts, tokenizer_file, end_id=2)
    counts = [len(ids) for ids in encoded]
    expected = zip(
        doc_ids, np.cumsum([0, *counts]).tolist(), counts, map(zlib.crc32, encoded)
    )
    assert_rows(queries.token_file_round_trip(spark, sample_dir), [], expected)

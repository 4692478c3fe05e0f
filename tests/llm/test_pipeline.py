"""Tests that every pipeline stage is reflected in the packed output. The documents and email address are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelake.llm.queries import PACKING_COLUMNS
from farelake.runtime.scratch import materialize
from tests.helpers import collect_rows, make_df
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    assert_rows,
    documents,
    replace_random_words,
    generate_text,
)


def make_full_documents_df(spark, rows):
    null_string = F.lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": F.lit("web"),
        "n_chars": null_string.cast("long"),
    }
    return documents(spark, rows).withColumns(metadata_columns)


def write_tables(spark, tables_dir, rows):
    make_full_documents_df(spark, rows).write.parquet(f"{tables_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    return str(tables_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer_dir):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(12)}
    rows = [
        (doc_id, f"{text}\nAll rights reserved.")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (20, " | ".join(generate_text(20, 80).split())),
        (21, replace_random_words(clean_texts[3], 0, 1)),
        (22, f"{generate_text(22, 40)} ann@example.com {generate_text(23, 40)}"),
    ]
    clean_texts[22] = rows[-1][1].replace("ann@example.com", "[EMAIL]")
    expected = brute_force.tokenize_texts(
        list(clean_texts.values()), f"{tokenizer_dir}/word_bpe_49k.json", end_id=1
    )
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert_rows(
        packed_df,
        ["doc_id", "ids"],
        [(doc_id, ids.tobytes()) for doc_id, ids in zip(clean_texts, expected)],
    )


@pytest.mark.parametrize(
    "name, documents_left",
    [
        ("quality_rules", 8),
        ("line_dedup", 17),
        ("ngram_jaccard_join", 14),
        ("pii", 17),
        ("best_fit_packing", 17),
    ],
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, documents_left
):
    docs_df = corpora.add_conflicting_columns(
        make_full_documents_df(spark, corpora.make_edge_case_rows())
    )
    result = materialize(
        dict(corpus_pipeline.STAGES)[name](
            spark, docs_df, write_tables(spark, tmp_path, [])
        )
    )
    if name == "best_fit_packing":
        assert result.filter("piece = 0").count() == documents_left
    else:
        assert result.dtypes == docs_df.select(*corpus_pipeline.DOCUMENT_COLUMNS).dtypes
        assert result.count() == documents_left


def test_empty_table(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])),
            *PACKING_COLUMNS,
        )
        == []
    )

"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES_FOLDER TARGET

Each stage takes the session, the previous stage's output and the tables directory. All but the last return the
``documents`` columns, with ``n_chars`` kept in sync with the text; other columns are dropped. Every row is treated
as a document, even if its id is duplicated or null. Null text is treated as empty, other nulls pass through, and
empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.jaccard_join import group_near_duplicates
from farelake.llm.line_dedup import remove_common_lines
from farelake.llm.packing import pack_pieces
from farelake.llm.pii.redaction import redact_personal_data
from farelake.llm.quality import evaluate_quality, train_line_labeller
from farelake.llm.queries import (
    PACKING_COLUMNS,
    SEQUENCE_TOKENS,
    read_table,
    build_training_pieces,
)
from farelake.llm.support.tasks import materialize_to_scratch
from farelake.runtime.scratch import release
from farelake.runtime.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    The line labeller is trained on the documents and labels in ``sf_dir``.
    """
    labeller = train_line_labeller(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return evaluate_quality(docs, labeller).filter("kept").select(*DOCUMENT_COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents. Documents left with no lines are kept with empty text."""
    return _recompute_n_chars(remove_common_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per group of exact or near duplicates. Texts with no words are always kept."""
    return (
        group_near_duplicates(docs, shingle_words=5, min_percent=80)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    return _recompute_n_chars(redact_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in the packed sequences.

    Empty text produces only the end-of-document token.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS).select(
        *PACKING_COLUMNS, "ids"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_common_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = materialize_to_scratch(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "target", help="where to write the packed pieces; it must not exist"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.target
    )

"""Queries that run each text operator on a full table from a data directory and reduce large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.byte_bpe import ByteBpe, detokenize
from farelake.llm.embedding_dedup import group_similar_vectors
from farelake.llm.jaccard_join import group_near_duplicates
from farelake.llm.line_dedup import remove_common_lines
from farelake.llm.packing import split_into_pieces, pack_pieces
from farelake.llm.pii.patterns import STRICT_KINDS
from farelake.llm.pii.redaction import redact_personal_data
from farelake.llm.quality import evaluate_quality, train_line_labeller
from farelake.llm.substring_dedup import remove_repeated_passages
from farelake.llm.suffix_dedup import remove_repeated_bytes
from farelake.llm.token_files import read_token_files, write_token_files
from farelake.llm.tokenizing import LibraryTokenizer, tokenize, vocabulary_path
from farelake.runtime.scratch import new_scratch_path
from farelake.sources.tables import Tables

SEQUENCE_TOKENS = 4096
PACKING_COLUMNS = [
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with word-level BPE, append EOS id 1, and split them to fit a training sequence."""
    tokenizer = LibraryTokenizer.load(vocabulary_path("word_bpe_49k.json"))
    tokenized = tokenize(docs, tokenizer, end_id=1).select("doc_id", "ids")
    return split_into_pieces(tokenized, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 35 words and summarize the result per document."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack document pieces into 4096-token training sequences and return each piece's placement."""
    pieces = build_training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS).select(*PACKING_COLUMNS)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and summarize the result per document."""
    deduped = remove_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=10, min_length=1
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 85 percent on 4-word shingles."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, min_percent=85
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a line labeller on the ``labels`` table and return each document's quality metrics and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = evaluate_quality(
        docs, train_line_labeller(docs, read_table(spark, data_dir, "labels"))
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *metric_columns, "base_failed", "kept", "content_share"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and summarize the result per document."""
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual byte-level BPE vocabulary."""
    codec = ByteBpe.load(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    decoded = detokenize(
        tokenize(read_table(spark, data_dir, "documents"), codec), codec
    )
    digests = [_sha256(name).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return decoded.select("doc_id", "n_tokens", *digests)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files with EOS id 2, then read them back and summarize each document."""
    tokenizer = LibraryTokenizer.load(vocabulary_path("byte_bpe_50k.json"))
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer, output_path, end_id=2
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity of at least 0.9."""
    grouped = group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )
    return grouped.select(
        "vec_id", "n_links", "component_id", F.expr("vec_id <=> component_id AS kept")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest of the strict matches."""
    redacted = redact_personal_data(read_table(spark, data_dir, "documents"))
    strict_spans = F.filter("spans", lambda span: span["strict"])
    counts = [
        _count_spans(kind, strict_spans).alias(f"n_{kind}") for kind in STRICT_KINDS
    ]
    digest = _sha256(_listed(strict_spans)).alias("base_sha256")
    return redacted.select(
        "doc_id", *counts, digest, _listed(F.col("spans")).alias("spans")
    )


def _count_spans(kind: str, spans: Column) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )


def _sha256(content: Column | str) -> Column:
    return F.sha2(content, 256)

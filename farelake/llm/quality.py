"""Score document quality using two base rules and the content share predicted by a line labeller."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.crf import ChainCrf
from farelake.llm.line_features import FEATURES, Lines
from farelake.llm.support.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
    to_structs,
)
from farelake.llm.support.tasks import block_udf, text_or_empty, with_struct_fields

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_EXAMPLES = 5

# Default feature weights, also used to initialize training. Positive weights indicate boilerplate.
_HEURISTIC_WEIGHTS = {
    "bias": -2.0,
    "symbols": 5.0,
    "marks": 3.0,
    "capitals": 3.0,
    "digits": 3.0,
    "repeats": 1.0,
    "stutter": 5.0,
    "duplicate": 3.0,
    "ends_sentence": -1.0,
    "shortness": 2.0,
}
UNTRAINED_LABELLER = ChainCrf(
    np.array([_HEURISTIC_WEIGHTS[name] for name in FEATURES]), np.eye(2) - 1
)

_TRAINING_LINES = 12
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, content_share double, boilerplate_lines array<long>"
)


def evaluate_quality(
    docs: DataFrame, labeller: ChainCrf, min_content_share: float = 0.5
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in 5-grams that repeat within the text. ``base_failed`` is true if there are fewer
    than :data:`MIN_WORDS` words, or if more than :data:`MAX_REPEAT_PERCENT` percent of them are repeated.

    The labeller classifies each non-blank line. ``boilerplate_lines`` holds the positions of the boilerplate
    lines, and ``content_share`` is the fraction of ``word_chars`` in the remaining lines. A document is kept if it
    passes the base rules and its content share is at least ``min_content_share``.

    Null, empty or blank text scores 0 on every metric and fails. Rows are evaluated independently, so duplicate
    rows get the same result.
    """
    return with_struct_fields(
        docs,
        block_udf(
            partial(_evaluate_texts, labeller, min_content_share), _QUALITY_SCHEMA
        )(text_or_empty()),
    )


def train_line_labeller(
    docs: DataFrame, labels: DataFrame, max_documents: int = 2000
) -> ChainCrf:
    """Fit the labeller on a sample of at most ``max_documents`` documents with a ``quality`` of 1 (good) or 0 (bad).

    Lines from good documents are labelled as content and lines from bad ones as boilerplate. Each training sequence
    is spliced from several documents, so that the labeller also sees label transitions within a text.

    Null labels are ignored, and conflicting labels resolve to the lower quality. Documents with fewer than
    :data:`MIN_WORDS` words are excluded, as their label says nothing about their lines. Returns
    :data:`UNTRAINED_LABELLER` if either class has fewer than :data:`MIN_EXAMPLES` examples.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    # Limit again because duplicate doc_ids can fan out the join.
    sample = (
        with_struct_fields(
            docs.select("doc_id", text_or_empty().alias("text")).join(
                F.broadcast(sampled_labels), "doc_id"
            ),
            block_udf(_sample_line_features, "features binary")(F.col("text")),
        )
        .select("doc_id", "quality", "features")
        .filter(F.length("features") > 0)
        .orderBy(F.xxhash64("doc_id", "features"))
        .limit(max_documents)
        .collect()
    )
    is_bad = np.array([row.quality == 0 for row in sample], np.int64)
    if np.bincount(is_bad, minlength=2).min() < MIN_EXAMPLES:
        return UNTRAINED_LABELLER
    features, _ = from_binary(
        pa.array([row.features for row in sample], pa.binary()), np.float64
    )
    features = features.reshape(len(sample), _TRAINING_LINES, len(FEATURES))

    sequence_idx, line_idx = np.ogrid[: len(sample), :_TRAINING_LINES]
    doc_idx = (sequence_idx + line_idx // (1 + sequence_idx % _TRAINING_LINES)) % len(
        sample
    )
    return UNTRAINED_LABELLER.fitted(features[doc_idx, line_idx], is_bad[doc_idx])


def _sample_line_features(texts: pa.Array) -> pa.Array:
    """Return features for a fixed number of evenly spaced lines per text, or none below :data:`MIN_WORDS` words."""
    lines = Lines.of(texts)
    counts = np.where(lines.per_text(lines.words) >= MIN_WORDS, _TRAINING_LINES, 0)
    line_idx = (
        concat_ranges(np.zeros_like(counts), counts)
        * np.repeat(np.diff(lines.offsets), counts)
        // _TRAINING_LINES
    )
    sampled_features = lines.features[np.repeat(lines.offsets[:-1], counts) + line_idx]
    return to_structs(
        features=to_binary(
            sampled_features.ravel(), lengths_to_offsets(counts * len(FEATURES))
        )
    )


def _evaluate_texts(
    labeller: ChainCrf, min_content_share: float, texts: pa.Array
) -> pa.Array:
    lines = Lines.of(texts)
    is_boilerplate = labeller.decode(lines.features, lines.offsets)
    n_words, word_chars, repeat_words = map(
        lines.per_text, (lines.words, lines.word_chars, lines.repeat_words)
    )
    base_failed = (n_words < MIN_WORDS) | (
        100 * repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    content_share = lines.per_text(lines.word_chars * ~is_boilerplate) / np.maximum(
        word_chars, 1
    )
    return to_structs(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=lines.per_text(lines.symbols),
        n_dup_lines=lines.per_text(lines.duplicate),
        n_repeat_words=repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (content_share >= min_content_share),
        content_share=content_share,
        boilerplate_lines=to_lists(
            lines.position[is_boilerplate],
            lengths_to_offsets(lines.per_text(is_boilerplate)),
        ),
    )

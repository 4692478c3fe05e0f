"""Replace PII in documents with placeholders in a single pass, without a shuffle."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farelake.llm.pii.candidates import PREFILTER_PATTERN
from farelake.llm.pii.detector import Detector, default_detector
from farelake.llm.pii.patterns import KINDS, Span, find_strict_spans
from farelake.llm.support.arrays import lengths_to_offsets, parent_indices, to_structs
from farelake.llm.support.tasks import block_udf, text_or_empty, with_struct_fields

_RESULT_SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long, strict: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "strict": pa.bool_(),
        }
    )
)


def redact_personal_data(
    docs_df: DataFrame, detector: Detector | None = None
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]`` and add a ``spans`` column.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets into the original text, and a ``strict``
    flag. Spans are sorted by kind and start. Strict matches are always redacted. Detector candidates are added
    in descending probability order, skipping any that are fully covered by strict matches or overlap a
    previously added candidate. Overlapping spans share a placeholder.

    Text without detected PII is unchanged, and null text becomes an empty string. Rows are processed independently.
    """
    return with_struct_fields(
        docs_df,
        block_udf(partial(_redact, detector or default_detector()), _RESULT_SCHEMA)(
            text_or_empty()
        ),
    )


def _redact(detector: Detector, texts: pa.Array) -> pa.Array:
    split = pc.split_pattern(texts, "\n")
    all_lines = split.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(split).to_numpy())
    line_starts = lengths_to_offsets(pc.utf8_length(all_lines).to_numpy() + 1)
    matched_idx = np.flatnonzero(
        pc.match_substring_regex(all_lines, PREFILTER_PATTERN, ignore_case=True)
    )
    lines = _decode_strings(all_lines.take(matched_idx))
    rows = parent_indices(offsets)[matched_idx]
    char_offsets = line_starts[matched_idx] - line_starts[offsets[rows]]

    spans_by_row = defaultdict(list)
    for row, char_offset, line, candidates in zip(
        rows.tolist(), char_offsets.tolist(), lines, detector.select(lines)
    ):
        strict_spans = find_strict_spans(line)
        for spans, is_strict in (
            (strict_spans, True),
            (_select_additional_spans(len(line), strict_spans, candidates), False),
        ):
            for kind, start, end in spans:
                spans_by_row[row].append(
                    (kind, char_offset + start, char_offset + end, is_strict)
                )

    has_pii = pa.array(np.isin(np.arange(len(texts)), list(spans_by_row)))
    redacted = map(
        _replace_with_placeholders,
        _decode_strings(texts.filter(has_pii)),
        spans_by_row.values(),
    )
    texts = pc.replace_with_mask(texts, has_pii, pa.array(redacted, texts.type))
    sorted_spans = (
        sorted(spans_by_row[row], key=lambda span: (KINDS.index(span[0]), span[1]))
        for row in range(len(texts))
    )
    return to_structs(text=texts, spans=pa.array(sorted_spans, _SPANS_ARROW_TYPE))


def _decode_strings(column: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace") for value in column.cast(pa.binary()).to_pylist()
    ]


def _select_additional_spans(
    line_length: int, strict_spans: Iterable[Span], candidates: Iterable[Span]
) -> Iterator[Span]:
    strict_mask, selected_mask = np.zeros((2, line_length), bool)
    for _, start, end in strict_spans:
        strict_mask[start:end] = True
    for span in candidates:
        if (
            not strict_mask[span.start : span.end].all()
            and not selected_mask[span.start : span.end].any()
        ):
            selected_mask[span.start : span.end] = True
            yield span


def _replace_with_placeholders(
    text: str, spans: Iterable[tuple[str, int, int, bool]]
) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

"""Per-line features used by the quality rules, computed over a batch of texts."""

from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.support.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    run_sums,
)
from farelake.llm.support.hashing import SECOND_BASE, RabinKarp
from farelake.llm.support.texts import WHITE_SPACE, Texts, Words

# Characters typically used for markup or decoration rather than content.
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5

FEATURES = "bias symbols marks capitals digits repeats stutter duplicate ends_sentence shortness".split()

# UTF-8 byte classes. A non-ASCII character is one lead (`foreign`) byte plus continuation (`trailing`) bytes.
_CLASSES = {
    "mark": bytes(range(0x80)),
    "white": WHITE_SPACE.encode(),
    "small": ascii_lowercase.encode(),
    "capital": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "symbol": SYMBOLS.encode(),
    "punctuation": b".,;:?'\"()-",
    "trailing": bytes(range(0x80, 0xC0)),
    "foreign": bytes(range(0xC0, 0x100)),
}
_CLASS_OF_BYTE = np.array(
    [
        max(
            class_id
            for class_id, members in enumerate(_CLASSES.values())
            if byte in members
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Lines:
    """Metrics for lines with at least one word. Text ``i`` spans lines ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    position: np.ndarray
    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    repeat_words: np.ndarray
    duplicate: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on line feeds and compute per-line features. ``texts`` must not contain nulls."""
        split = pc.split_pattern(texts, "\n")
        all_lines = split.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(split).to_numpy())
        lines = Texts.of(all_lines)
        text_idx = parent_indices(offsets)
        words = lines.words()
        nonblank_idx = np.flatnonzero(words.counts)

        flat_idx = (
            parent_indices(lines.offsets) * len(_CLASSES) + _CLASS_OF_BYTE[lines.data]
        )
        histogram = np.bincount(
            flat_idx, minlength=len(all_lines) * len(_CLASSES)
        ).reshape(len(all_lines), -1)
        class_counts = dict(zip(_CLASSES, histogram[nonblank_idx].T))
        n_words = words.counts[nonblank_idx]
        word_chars = (
            sum(class_counts.values())
            - class_counts["white"]
            - class_counts["trailing"]
        )
        word_hashes = words.hashes()
        is_repeated = _in_repeated_window(
            replace(words, offsets=words.offsets[offsets]), word_hashes
        )
        repeat_words = run_sums(is_repeated, words.offsets)[nonblank_idx]
        is_duplicate = np.ones(len(all_lines), bool)
        dedup_keys = (
            text_idx * len(all_lines) + all_lines.dictionary_encode().indices.to_numpy()
        )
        is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False

        features = {
            "bias": np.ones(len(nonblank_idx)),
            "symbols": np.minimum(2 * class_counts["symbol"] / n_words, 1),
            "marks": np.minimum(class_counts["mark"] / n_words, 1),
            "capitals": class_counts["capital"] / (word_chars + 2),
            "digits": class_counts["digit"] / (word_chars + 2),
            "repeats": repeat_words / n_words,
            "stutter": np.minimum(
                2
                * _count_adjacent_repeats(word_hashes, words.offsets)[nonblank_idx]
                / n_words,
                1,
            ),
            "duplicate": is_duplicate[nonblank_idx],
            "ends_sentence": np.isin(
                lines.data[words.stops[words.offsets[1:][nonblank_idx] - 1] - 1],
                list(b'.?!"'),
            ),
            "shortness": 5 / (word_chars + 5),
        }
        # Weight by length: short lines carry less evidence, so neighbouring lines override them more easily.
        length_weight = np.log1p(word_chars) / 4
        return cls(
            offsets=np.searchsorted(nonblank_idx, offsets),
            position=nonblank_idx - offsets[text_idx[nonblank_idx]],
            words=n_words,
            word_chars=word_chars,
            symbols=class_counts["symbol"],
            repeat_words=repeat_words,
            duplicate=is_duplicate[nonblank_idx],
            features=np.column_stack(
                [length_weight * features[name] for name in FEATURES]
            ),
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum a per-line metric for each text."""
        return run_sums(values, self.offsets)


def _count_adjacent_repeats(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each line that equal the preceding word."""
    return np.diff(offsets) - np.diff(
        np.searchsorted(run_offsets(parent_indices(offsets), word_hashes), offsets)
    )


def _in_repeated_window(words: Words, word_hashes: np.ndarray) -> np.ndarray:
    """Flag words in any n-gram of :data:`REPEAT_WORDS` words that repeats within its text, ignoring line breaks."""
    text_idx, starts = words.windows(REPEAT_WORDS)
    hashes = RabinKarp(word_hashes).windows(REPEAT_WORDS)[starts] + text_idx.astype(
        np.uint64
    ) * np.uint64(SECOND_BASE)
    order = np.argsort(hashes)
    run_lengths = np.diff(run_offsets(hashes[order]))
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        starts[order[np.repeat(run_lengths > 1, run_lengths)], None]
        + np.arange(REPEAT_WORDS)
    ] = True
    return is_repeated

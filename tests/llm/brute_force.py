"""Brute-force reference implementations of the text operators, for inputs that fit in memory."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from tokenizers import Tokenizer

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: Sequence, width: int) -> list[Sequence]:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def find_repeated_positions(
    sequences: Sequence[Sequence], width: int
) -> list[set[int]]:
    """Return each sequence's positions covered by an n-gram that occurs more than once across all sequences."""
    counts = Counter(
        window for sequence in sequences for window in windows(sequence, width)
    )
    return [
        {
            position
            for start, window in enumerate(windows(sequence, width))
            if counts[window] > 1
            for position in range(start, start + width)
        }
        for sequence in sequences
    ]


def positions_to_intervals(positions: set[int]) -> list[dict[str, int]]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    stops = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "stop": stop} for start, stop in zip(starts, stops)]


def without_common_lines(
    texts: Sequence[str | None], min_documents: int
) -> list[list[str]]:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_TABLE)

    docs = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(key for lines in docs for key in set(map(normalize, lines)))
    return [
        [
            line
            for line in lines
            if not normalize(line) or doc_freq[normalize(line)] < min_documents
        ]
        for lines in docs
    ]


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    lowercase_words = tuple(words((text or "").translate(ASCII_LOWERCASE_TABLE)))
    return (
        set(windows(lowercase_words, min(width, len(lowercase_words))))
        if lowercase_words
        else set()
    )


def find_jaccard_pairs(sets: Sequence[set], min_percent: int) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= min_percent * (len(a) + len(b) - overlap)
    ]


def find_cosine_pairs(
    vectors: Sequence[Sequence[float | None] | None], threshold: float
) -> list[tuple[int, int]]:
    valid_vectors = [
        (index, vector, math.sqrt(math.sumprod(vector, vector)))
        for index, vector in enumerate(vectors)
        if vector
        and all(value is not None and math.isfinite(value) for value in vector)
        and any(vector)
    ]
    return [
        (i, j)
        for (i, a, norm_a), (j, b, norm_b) in combinations(valid_vectors, 2)
        if len(a) == len(b) and math.sumprod(a, b) / (norm_a * norm_b) >= threshold
    ]


def component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each row's connected component, or None if there is none."""
    components = [{row} for row in range(len(ids))]
    for i, j in edges:
        if components[i] is not components[j]:
            components[i] |= components[j]
            for row in components[j]:
                components[row] = components[i]
    return [
        min((ids[row] for row in rows if ids[row] is not None), default=None)
        for rows in components
    ]


def tokenize_texts(
    texts: Sequence[str | None], tokenizer_file: str, end_id: int
) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        for text in texts
    ]


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    text, tokens = text or "", tuple(words(text))
    lines = [line for line in text.split("\n") if words(line)]
    n_repeated = len(find_repeated_positions([tokens], 5)[0])
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def find_strict_pii(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def luhn_checksum(value: str) -> int:
        return (
            sum(
                sum(get_digits(str(digit * (1 + i % 2))))
                for i, digit in enumerate(get_digits(value)[::-1])
            )
            % 10
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(get_digits(value)) <= 19
            and luhn_checksum(value) == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]

"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import collect_rows, make_df

Row = tuple[int | None, str | None]

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sta", "vé", "ßo", "ña", "ti", "on", "er"]

# Names that collide with the operators' temporary or output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "_key",
    "_result",
    "_found",
    "_match",
    "_lines",
    "Kept",
    "removed",
    "n_words",
    "ids",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, grouped into sentences and paragraphs."""
    rng = random.Random(seed)
    parts, is_sentence_start = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word replacements to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Build rows with null, empty, blank and very long texts, unusual whitespace, and duplicate, null or extreme IDs."""
    shared_passage = generate_text(1, 90)
    duplicate_text = generate_text(2, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "ONE"),
        (6, "no\xa0break\N{EM SPACE}here \x1c \N{TAXI} \x00 É é\n\n"),
        (7, f"{generate_text(3, 40)} {shared_passage} {generate_text(4, 10)}"),
        (8, f"{shared_passage.replace(' ', '  ')}\t{generate_text(5, 50)}"),
        (9, f"{generate_text(6, 30_000)}\n{shared_passage}"),
        (10, duplicate_text),
        (10, duplicate_text),
        (10, generate_text(7, 60)),
        (None, replace_random_words(duplicate_text, 1, 1)),
        (None, generate_text(8, 60)),
        (None, None),
        (-(2**63), "ab " * 700),
        (2**63 - 1, "x" * 3000),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def assert_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    """Assert that column names are unique and the conflicting columns, except ``overwritten``, are unchanged."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    preserved = [
        f"`{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in overwritten
    ]
    assert set(collect_rows(result, *preserved)) == {("mine",) * len(preserved)}


def assert_rows(
    result: DataFrame, columns: Sequence[str], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match exactly on ``columns``, ignoring order but counting duplicates."""
    assert Counter(map(repr, collect_rows(result, *columns))) == Counter(
        map(repr, expected)
    )

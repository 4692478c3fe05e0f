"""Tests for line deduplication: lines shared by many documents are removed from all of them."""

from farelake.llm import queries
from farelake.llm.line_dedup import remove_common_lines
from tests.helpers import assert_matches_sql, collect_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import assert_rows, documents, numbered


def test_line_matching_ignores_ascii_case_and_surrounding_whitespace(spark):
    texts = [
        "Menu\nfirst\n\nÉté",
        " MENU\r\nsecond\n\nété",
        "menu \nthird\nthird",
        "menu",
    ]
    assert_rows(
        remove_common_lines(numbered(spark, texts), min_documents=2),
        ["text", "n_lines", "dropped"],
        [
            ("first\n\nÉté", 4, [0]),
            ("second\n\nété", 4, [0]),
            ("menu \nthird\nthird", 3, []),
            ("", 1, [0]),
        ],
    )


def test_only_ascii_letters_are_lowercased(spark):
    texts = ["5 K", "5 k", "5 \N{KELVIN SIGN}", "CAFé", "café", "cafÉ"]
    result = remove_common_lines(numbered(spark, texts), min_documents=2)
    assert_rows(result, ["text"], [("",)] * 4 + [("5 \N{KELVIN SIGN}",), ("cafÉ",)])


def test_threshold_is_inclusive_and_short_lines_are_preserved(spark):
    result = remove_common_lines(
        numbered(spark, ["ten\nnine\néé"] * 9 + ["ten\néé"]), min_length=3
    )
    assert_rows(result, ["text"], [("nine\néé",)] * 9 + [("éé",)])


def test_handles_edge_case_rows_and_skewed_lines(spark, at_any_size):
    rows = (
        corpora.make_edge_case_rows()
        + [(100 + n, f"hot\nline {n % 150}\n{n}") for n in range(200)]
        + [(99, "hot\n" * 20_000)]
    )
    retained_lines = brute_force.without_common_lines([text for _, text in rows], 2)
    expected = [
        (doc_id, "\n".join(lines), (text or "").count("\n") + 1 - len(lines))
        for (doc_id, text), lines in zip(rows, retained_lines)
    ]
    assert_rows(
        remove_common_lines(documents(spark, rows), 2),
        ["doc_id", "text", "n_dropped"],
        expected,
    )


def test_handles_empty_table_and_conflicting_columns(spark):
    assert collect_rows(remove_common_lines(numbered(spark, [])), "n_dropped") == []
    conflicting_df = corpora.add_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a")])
    )
    corpora.assert_columns_preserved(remove_common_lines(conflicting_df))


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(queries.line_dedup(spark, sample_dir), "line_dedup", sample_dir)

"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import unique_column_name
from farelake.llm.support.keys import KeyedTable
from farelake.llm.support.tasks import materialize_to_scratch, text_or_empty
from farelake.llm.support.texts import WHITE_SPACE
from farelake.operators.joins import join_lookup

_HASH_COLUMNS = ["high", "low"]


def remove_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove every occurrence of lines that appear in at least ``min_documents`` documents.

    Text is split on line feeds. Lines are compared by 128-bit hash after trimming ASCII whitespace and
    lowercasing A-Z. Lines shorter than ``min_length`` code points after trimming are always kept.

    Returns the input rows with the remaining lines as ``text``, plus ``n_lines`` (the original count),
    ``n_dropped`` and ``dropped`` (zero-based positions of the removed lines). Null or empty text is one empty
    line. A line repeated within a document counts once, while duplicate rows count as separate documents.
    """
    keyed = KeyedTable.of(docs)
    lines = materialize_to_scratch(
        keyed.select(text=text_or_empty())
        .select("key", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length(F.left("line", F.lit(min_length))) >= min_length)
        .withColumn("line", _ascii_lower(F.col("line")))
        .select(
            "key",
            "position",
            F.xxhash64("line").alias("high"),
            F.xxhash64(F.lit(1), "line").alias("low"),
        )
    )
    common_hashes = materialize_to_scratch(
        lines.groupBy(*_HASH_COLUMNS)
        .agg(F.count_distinct("key").alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .select(*_HASH_COLUMNS)
    )
    dropped_positions = (
        join_lookup(lines, common_hashes, _HASH_COLUMNS, "semi")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("position")).alias("dropped"))
    )
    annotated_docs = keyed.attach(dropped_positions)
    lines_column = unique_column_name(annotated_docs, "lines")
    return (
        annotated_docs.withColumn(
            "dropped", F.coalesce("dropped", F.array().cast("array<int>"))
        )
        .withColumn(lines_column, F.split(text_or_empty(), "\n"))
        .withColumns(
            {
                "text": _reassemble(F.col(lines_column), F.col("dropped")),
                "n_lines": F.size(lines_column).cast("long"),
                "n_dropped": F.size("dropped").cast("long"),
            }
        )
        .drop(lines_column)
    )


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but would also change non-ASCII letters."""
    is_ascii = F.length(line) == F.octet_length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )


def _reassemble(lines: Column, dropped_positions: Column) -> Column:
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.concat_ws(
        "\n", F.transform(retained_positions, lambda position: F.get(lines, position))
    )

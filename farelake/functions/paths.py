"""String expressions for file names and paths. Paths are treated literally, without decoding or normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PARQUET_SUFFIX = ".parquet"


def is_parquet(path: Column) -> Column:
    """Check for a ``.parquet`` suffix, which excludes checksum files, partial uploads and ``.PARQUET``."""
    return path.endswith(PARQUET_SUFFIX)


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Return the part of the path before the last slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def parquet_stem(name: Column) -> Column:
    """Return a Parquet file name without its final extension."""
    return F.left(name, F.length(name) - len(PARQUET_SUFFIX))


def folder_with_ancestors(folder: Column) -> Column:
    """Return a directory and its ancestors, excluding the root: ``/a/b`` gives ``[/a, /a/b]``."""
    depths = F.sequence(F.lit(1), F.size(F.split(folder, "/")))
    prefixes = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", folder, F.lit("/"), depth),
    )
    return F.array_remove(prefixes, "")


def month_in_name(name: Column) -> Column:
    """Parse the month from a file name starting with ``part_YYYY_MM``; return null for other names."""
    year_and_month = F.regexp_extract(name, r"\Apart_([0-9]{4}_(?:0[1-9]|1[0-2]))", 1)
    return F.translate(year_and_month, "_", "-").try_cast("date")


def monthly_file_name(month: Column) -> Column:
    """Format a month as ``part_YYYY_MM.parquet``."""
    return F.format_string(
        f"part_%04d_%02d{PARQUET_SUFFIX}", F.year(month), F.month(month)
    )


def numbered_file_name(number: Column) -> Column:
    """``part_0000.parquet``, with more digits when four are too few."""
    digits = number.cast("string")
    return F.concat(
        F.lit("part_"),
        F.repeat(F.lit("0"), 4 - F.length(digits)),
        digits,
        F.lit(PARQUET_SUFFIX),
    )

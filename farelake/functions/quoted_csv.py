"""Extract fields from quoted CSV by position.

Spark's CSV reader returns null for both empty and missing fields. Zone labels need to distinguish
the two, so the zone list is parsed with a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+[^,\r\n]*+'


def csv_records(text: Column) -> Column:
    """Split CSV text into non-empty records, in order. Line breaks inside quotes are preserved."""
    return F.regexp_extract_all(text, F.lit(rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"), 0)


def csv_field(record: Column, position: int) -> Column:
    """Return the field at a zero-based position, unquoted and untrimmed, or null if the record has too few fields."""
    prefix_pattern = rf"\A(?:{_FIELD},){{{position}}}"
    pattern = rf'{prefix_pattern}(?:"({_INSIDE_QUOTES})"?+)?+([^,\r\n]*+)'
    quoted_part = F.replace(
        F.regexp_extract(record, pattern, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        record.rlike(prefix_pattern),
        F.concat(quoted_part, F.regexp_extract(record, pattern, 2)),
    )

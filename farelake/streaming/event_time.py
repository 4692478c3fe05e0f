"""Event-time processing without watermarks.

Months are loaded in any order, often newest first, and a meter's clock may be off by years. Any watermark would
therefore drop trips. Jobs that group by time keep no state in Spark: each micro-batch is aggregated
independently and merged into the affected month partitions of the result table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import MICROS_PER_SECOND, from_micros, to_micros
from farelake.functions.numbers import floor_div
from farelake.functions.trips import months_late
from farelake.operators.cleaning import clean
from farelake.streaming.sinks import EVENT_MONTH_COLUMN

_MONTHS_BEFORE = 1


def filter_trips_in_time_range(
    raw: DataFrame, time_column: str, months_after: int
) -> DataFrame:
    """Return complete trips dated from one month before their source month to ``months_after`` months after it.

    Trips outside this range are treated as misdated.
    """
    return clean(raw, carry=["source_month"]).filter(
        months_late(time_column).between(-months_after, _MONTHS_BEFORE)
    )


def get_window_start(
    timestamp: Column, window_seconds: int, windows_back: Column | int = 0
) -> Column:
    """Return the start of the tumbling window containing the timestamp, shifted back by ``windows_back`` windows."""
    window_micros = window_seconds * MICROS_PER_SECOND
    return from_micros(
        (floor_div(to_micros(timestamp), window_micros) - windows_back) * window_micros
    )


def overlaps_batch(
    batch: DataFrame, start_column: str, end_column: str, margin_seconds: int = 0
) -> Column:
    """Build a predicate for rows whose interval overlaps the batch's time range in any of its event months.

    Each range is padded by ``margin_seconds`` on both sides. The bounds are literals, so a scan can use Parquet
    statistics to skip non-matching files.
    """
    margin = F.make_dt_interval(secs=F.lit(margin_seconds))
    # Collect the bounds as strings, which can represent even the dates from a meter reset to year 1.
    bounds = (F.min(start_column) - margin).cast("string"), (
        F.max(end_column) + margin
    ).cast("string")
    ranges = (
        batch.groupBy(EVENT_MONTH_COLUMN)
        .agg(*bounds)
        .drop(EVENT_MONTH_COLUMN)
        .collect()
    )
    predicates = [
        f"{end_column} >= TIMESTAMP_NTZ '{low}' AND {start_column} <= TIMESTAMP_NTZ '{high}'"
        for low, high in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")

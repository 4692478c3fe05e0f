"""List and batch the months in a table. The calendar bounds their number, so they are safe to collect."""

from datetime import date

from pyspark.sql import Column, DataFrame


def get_distinct_months(df: DataFrame, month_col: Column | str) -> list[date]:
    """Return the distinct values of a month column, oldest first."""
    return sorted(row[0] for row in df.select(month_col).distinct().collect())


def split_months_into_batches(
    df: DataFrame, month_col: Column | str, batches: int
) -> list[list[date]]:
    """Split the sorted months into at most ``batches`` contiguous batches of roughly equal size."""
    months = get_distinct_months(df, month_col)
    month_batches = [
        months[len(months) * i // batches : len(months) * (i + 1) // batches]
        for i in range(batches)
    ]
    return [batch for batch in month_batches if batch]

"""Tip analysis: rankings, distributions, trends and incremental totals."""

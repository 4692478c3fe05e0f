"""Data quality checks for complete but invalid stored trips: duplicates, near-duplicates, reversals and bad values."""

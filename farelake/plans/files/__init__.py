"""Data file maintenance for the tables: file inventory, missing file detection and compaction."""

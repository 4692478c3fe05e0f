"""Shared utilities for the text operators: array helpers, row keys, Python tasks and corpus-wide counting."""

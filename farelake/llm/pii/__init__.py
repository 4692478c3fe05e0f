"""Detect and redact PII using strict patterns, then gradient-boosted trees over loosely matched candidates."""

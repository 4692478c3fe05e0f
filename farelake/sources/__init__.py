"""Readers and writers for tables, landed files, the trip store, lookups, run logs and scratch space."""

"""Spark runtime utilities: session configuration, file system access and scratch space."""

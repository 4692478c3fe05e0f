"""Structured Streaming jobs that update tables incrementally as files land.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``. The ``feeds`` module reads a
landing folder as a stream and runs a writer, either until all available data is processed or indefinitely.
"""

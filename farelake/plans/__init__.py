"""Batch jobs and reports, one package per subject area.

In each package, the ``queries`` module binds the jobs to a directory of tables, and the ``.sql`` files
hold the equivalent reference queries that the tests compare against.
"""

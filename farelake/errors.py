"""Exceptions raised by farelake jobs, and helpers for handling Spark errors."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exception types Spark raises for any job failure.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class FarelakeError(Exception):
    """Base class for farelake errors."""


class MissingColumnsError(FarelakeError):
    """An input is missing required columns."""


class SchemaMismatchError(FarelakeError):
    """Files that should form one table have different schemas."""


class UnfinishedChangeError(FarelakeError):
    """A table has an incomplete commit, so reading it could miss rows."""


class StoreLayoutError(FarelakeError):
    """The job does not support writing to the store's layout."""


class VerificationError(FarelakeError):
    """The written output does not match the input, so it was not published."""


class NotConvergedError(FarelakeError):
    """An iterative job failed to converge."""


def is_unreadable_file(error: Exception) -> bool:
    """Return whether the error came from reading an input file rather than, for example, writing output."""
    return "[FAILED_READ_FILE" in str(error)


def error_summary(error: Exception) -> str:
    """Return a one-line error message without the Java stack trace."""
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (message or type(error).__name__).strip().splitlines()[0]

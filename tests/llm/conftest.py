"""Fixtures for the text operator tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from farelake.runtime.session import session_settings


@pytest.fixture(scope="package")
def spark(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the shared session with fewer shuffle partitions, since these inputs are tiny."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield spark


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Return the directory containing the public tokenizers' vocabulary files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]

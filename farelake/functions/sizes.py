"""Byte units, the storage budget and the target file size range."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 1024**2
GIB = 1024**3
DEFAULT_BUDGET_BYTES = 30 * GIB


@dataclass(frozen=True)
class SizeBand:
    """The range of file sizes that need no compaction. Both bounds are inclusive."""

    min_bytes: int = 128 * MIB
    max_bytes: int = 256 * MIB

    def __post_init__(self) -> None:
        if not 0 < self.min_bytes <= self.max_bytes:
            raise ValueError(
                f"{self.min_bytes} to {self.max_bytes} bytes is not a band of file sizes"
            )

    def is_small(self, size: Column) -> Column:
        """Check whether the size is below ``min_bytes``."""
        return size < self.min_bytes

    def is_large(self, size: Column) -> Column:
        """Check whether the size is above ``max_bytes``."""
        return size > self.max_bytes

    def classify(self, size: Column) -> Column:
        """Classify the size as ``small``, ``ok`` or ``large``."""
        return (
            F.when(self.is_small(size), "small")
            .when(self.is_large(size), "large")
            .otherwise("ok")
        )


DEFAULT_BAND = SizeBand()

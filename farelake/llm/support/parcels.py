"""Shuffle many small records in Spark without per-row overhead.

A corpus has a fingerprint for every word, so records are batched into *messages*: rows of ``bucket`` and
``records``, where ``records`` is a compressed numpy array of everything one block of text sends to that bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from farelake.llm.support.arrays import run_offsets
from farelake.runtime.session import get_shuffle_partitions

MESSAGE_SCHEMA = "bucket int, records binary"

# Maximum messages per block. Beyond this, messages would be too small to benefit from batching.
FAN_OUT = 2048

Receiver = Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]]


class RecordShuffler:
    """Shuffles records of one dtype to the bucket (0 to ``buckets - 1``) given by their ``to`` field.

    With more than :data:`FAN_OUT` buckets, records are first routed to a bucket range and then split in further hops.
    """

    def __init__(self, dtype: np.dtype, buckets: int) -> None:
        self.dtype = dtype
        self.buckets = buckets
        self._range_widths = [1]
        while self._range_widths[0] * FAN_OUT < buckets:
            self._range_widths.insert(0, self._range_widths[0] * FAN_OUT)

    def pack(self, records: np.ndarray, hop: int = 0) -> pa.RecordBatch:
        """Serialize records into :data:`MESSAGE_SCHEMA` rows, preserving their order within each message."""
        destinations = records["to"] // self._range_widths[hop]
        order = np.argsort(
            destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
            kind="stable",
        )
        destinations = destinations[order]
        offsets = run_offsets(destinations)
        record_bytes = (
            records.view(np.uint8).reshape(-1, self.dtype.itemsize).take(order, axis=0)
        )
        # Transpose the records into byte planes so that slowly changing fields compress to almost nothing.
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(record_bytes[start:stop].T.tobytes())
            for start, stop in pairwise(offsets.tolist())
        ]
        return pa.record_batch(
            {
                "bucket": pa.array(destinations[offsets[:-1]], pa.int32()),
                "records": pa.array(payloads, pa.binary()),
            }
        )

    def deliver(
        self, messages: DataFrame, receiver: Receiver, schema: str
    ) -> DataFrame:
        """Shuffle messages and apply ``receiver`` to each bucket's records, passed as chunks in arbitrary order."""
        for hop in range(1, len(self._range_widths)):
            messages = self._forward(messages, hop)

        def process_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from receiver(self._unpack(batch["records"]) for batch in batches)

        # Buckets are few and equally sized, so round-robin assignment balances tasks where hash partitioning would not.
        num_partitions = get_shuffle_partitions(messages.sparkSession)
        return (
            messages.repartitionById(num_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(process_bucket, schema)
        )

    def _forward(self, messages: DataFrame, hop: int) -> DataFrame:
        def split_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (self.pack(self._unpack(batch["records"]), hop) for batch in batches)

        return (
            messages.hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(split_messages, MESSAGE_SCHEMA)
        )

    def _unpack(self, payloads: pa.Array | pa.ChunkedArray) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        byte_planes = [
            np.frombuffer(decompress(payload), np.uint8).reshape(
                self.dtype.itemsize, -1
            )
            for payload in payloads.to_numpy(zero_copy_only=False)
        ]
        return (
            np.ascontiguousarray(np.concatenate(byte_planes, axis=1).T)
            .view(self.dtype)
            .ravel()
        )

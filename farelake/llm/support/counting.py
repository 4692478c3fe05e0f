"""Count fingerprints across a corpus and map the repeated ones back to their documents.

Each block of text first pre-aggregates its own fingerprints. One occurrence per block sends a *request* to the
bucket that aggregates that fingerprint; the others wait in the block's origin bucket (``home``) for the *response*.
This avoids skew: a fingerprint that makes up a third of the corpus loads its bucket no more than one that occurs
once per block. Buckets respond to such hot fingerprints while still reading their input, so memory use does not
grow with the corpus either.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.support.arrays import run_offsets, run_sums
from farelake.llm.support.hashing import FIRST_BASE
from farelake.llm.support.parcels import MESSAGE_SCHEMA, RecordShuffler
from farelake.llm.support.texts import block_slices
from farelake.runtime.session import get_shuffle_partitions

TEXT_BYTES_PER_BUCKET = 4 << 20
# Counts saturate at this value. Exact counts above it are not needed.
HIGHEST_COUNT = 1 << 19

_ASKS, _WAITS, _TALLY = range(3)
_RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("key", "<i8"),
        ("place", "<u4"),
        ("count", "<u4"),
        ("to", "<u4"),
        ("home", "<u4"),
        ("role", "u1"),
    ]
)


@dataclass(frozen=True)
class Occurrences:
    """The fingerprints in a block of texts, each with its text index (``text``) and position in that text (``place``).

    ``route`` selects the aggregation bucket. If it is a second hash of the same content, a fingerprint only has to
    be unique within its bucket, so the collision probability does not grow with the corpus.
    """

    fingerprint: np.ndarray
    route: np.ndarray
    text: np.ndarray
    place: np.ndarray | int = 0


@dataclass(frozen=True)
class Repeats:
    """The occurrences in a batch of complete documents whose fingerprint has a corpus-wide ``count`` >= 2.

    ``documents`` holds the sorted document keys, and ``sizes`` the total number of fingerprints in each document.
    """

    fingerprint: np.ndarray
    key: np.ndarray
    place: np.ndarray
    count: np.ndarray
    documents: np.ndarray
    sizes: np.ndarray


def find_repeats(
    texts: DataFrame,
    extract: Callable[[pa.Array], Occurrences],
    build_output: Callable[[Repeats], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Fingerprint ``key``, ``text`` rows with ``extract`` and convert the repeats to rows with ``build_output``."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffler = RecordShuffler(
        _RECORD_DTYPE,
        max(
            4 * get_shuffle_partitions(texts.sparkSession),
            text_bytes // TEXT_BYTES_PER_BUCKET,
        ),
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in block_slices(batch["text"]):
                block = batch[row_slice]
                yield shuffler.pack(
                    _build_count_requests(
                        extract(block["text"]),
                        block["key"].to_numpy(),
                        shuffler.buckets,
                    )
                )

    # Sort by key so that a retried task produces the same blocks as the attempt whose output was lost.
    requests = (
        texts.select("key", "text")
        .sortWithinPartitions("key")
        .mapInArrow(emit_requests, MESSAGE_SCHEMA)
    )
    responses = shuffler.deliver(
        requests,
        lambda chunks: map(shuffler.pack, _build_count_responses(chunks)),
        MESSAGE_SCHEMA,
    )
    return shuffler.deliver(
        responses,
        lambda chunks: [build_output(_resolve_repeats(_concat_records(chunks)))],
        schema,
    )


def _build_count_requests(
    occurrences: Occurrences, keys: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Build one record per occurrence in a block, followed by one per document with its fingerprint count."""
    records = np.zeros(len(occurrences.text) + len(keys), _RECORD_DTYPE)
    records["to"] = records["home"] = (
        int(keys[0]) * FIRST_BASE % 2**64 * num_buckets
    ) >> 64
    occurrence_records, doc_totals = np.split(records, [len(occurrences.text)])
    doc_totals["role"], doc_totals["key"], doc_totals["count"] = (
        _TALLY,
        keys,
        np.bincount(occurrences.text, minlength=len(keys)),
    )

    order = np.argsort(occurrences.fingerprint)
    runs = run_offsets(occurrences.fingerprint[order])
    counts = np.zeros(len(occurrence_records), np.uint32)
    counts[order[runs[:-1]]] = np.diff(runs)
    (
        occurrence_records["fingerprint"],
        occurrence_records["key"],
        occurrence_records["place"],
    ) = (occurrences.fingerprint, keys[occurrences.text], occurrences.place)
    occurrence_records["count"] = counts
    occurrence_records["role"] = np.where(counts > 0, _ASKS, _WAITS)
    occurrence_records["to"] = np.where(
        counts > 0,
        occurrences.route % np.uint64(num_buckets),
        occurrence_records["home"],
    )
    return records


def _build_count_responses(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Aggregate a bucket's counts and route its records to their origin, dropping fingerprints that occur once."""
    buffer = []
    buffer_limit = 4 * HIGHEST_COUNT
    hot_fingerprints = np.empty(0, np.uint64)
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) > buffer_limit:
            records = _concat_records(buffer)
            totals = _lookup_counts(records, hot_fingerprints)
            is_saturated = totals == HIGHEST_COUNT
            hot_fingerprints = np.union1d(
                hot_fingerprints, records["fingerprint"][is_saturated]
            )
            yield _route_to_origin(records, totals, is_saturated)
            buffer = [records[~is_saturated]]
            buffer_limit = max(buffer_limit, 2 * len(buffer[0]))
    records = _concat_records(buffer)
    totals = _lookup_counts(records, hot_fingerprints)
    yield _route_to_origin(records, totals, totals != 1)


def _lookup_counts(records: np.ndarray, hot_fingerprints: np.ndarray) -> np.ndarray:
    """Return the fingerprint count so far for each request record, and 0 for all other records."""
    request_idx = np.flatnonzero(records["role"] == _ASKS)
    order = np.argsort(fingerprints := records["fingerprint"][request_idx])
    request_idx = request_idx[order]
    fingerprints = fingerprints[order]
    runs = run_offsets(fingerprints)
    sums = np.minimum(run_sums(records["count"][request_idx], runs), HIGHEST_COUNT)
    sums[np.isin(fingerprints[runs[:-1]], hot_fingerprints)] = HIGHEST_COUNT
    totals = np.zeros(len(records), np.uint32)
    totals[request_idx] = np.repeat(sums, np.diff(runs))
    return totals


def _route_to_origin(
    records: np.ndarray, totals: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    records = records.take(np.flatnonzero(mask))
    totals = totals[mask]
    records["to"], records["count"] = records["home"], np.where(
        totals > 0, totals, records["count"]
    )
    return records


def _concat_records(chunks: Iterable[np.ndarray]) -> np.ndarray:
    # View as raw bytes so that numpy copies whole records instead of one field at a time.
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        _RECORD_DTYPE
    )


def _resolve_repeats(records: np.ndarray) -> Repeats:
    """Propagate each response's count to the pending occurrences of the same fingerprint."""
    is_doc_total = records["role"] == _TALLY
    doc_totals = records.take(np.flatnonzero(is_doc_total))
    occurrences = records.take(np.flatnonzero(~is_doc_total))
    doc_totals = doc_totals.take(np.argsort(doc_totals["key"]))
    occurrences = occurrences.take(np.argsort(occurrences["fingerprint"]))
    runs = run_offsets(occurrences["fingerprint"])
    counts = np.repeat(
        np.maximum.reduceat(occurrences["count"].astype(np.int64), runs[:-1]),
        np.diff(runs),
    )
    positions = occurrences["place"].astype(np.int64)
    sizes = doc_totals["count"].astype(np.int64)
    return Repeats(
        occurrences["fingerprint"].copy(),
        occurrences["key"].copy(),
        positions,
        counts,
        doc_totals["key"].copy(),
        sizes,
    )

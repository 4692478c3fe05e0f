"""Byte-level BPE encoding with a hierarchical-bitmap rank queue, and decoding of token ids to bytes.

The symbols of the pre-tokens form a linked list. Each adjacent pair found in the vocabulary is queued in the
bucket for its rank, and find-first-set on a bitmap of the buckets gives the next rank to merge. A merge makes
its neighbours' entries stale; these are skipped when popped. Merging never rescans a pre-token, so a single
million-byte pre-token costs about as much as a million bytes of short ones.
"""

from base64 import b64decode
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from heapq import heappop, heappush
from itertools import accumulate
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from farelake.llm.support.arrays import (
    from_binary,
    lengths_to_offsets,
    run_offsets,
    to_binary,
)
from farelake.llm.support.tasks import block_udf, prepare_workers
from farelake.llm.tokenizing import TOKEN_ID_DTYPE, WordCache

# Pre-tokens: English contractions; runs of letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTES_PER_QUEUE = 1 << 15


@dataclass(frozen=True)
class ByteBpe:
    """An encoder for :func:`~farelake.llm.tokenizing.tokenize` that produces the same token ids as tiktoken.

    Special tokens are not supported. Null or empty text encodes to no ids and decodes to empty bytes.
    """

    rank_file: bytes

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a file with one base64 token and its rank per line. The contents are serialised with the tasks."""
        return cls(Path(path).read_bytes())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        return _word_cache(self.rank_file).encode(texts)

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode each row's token ids to bytes. Out-of-vocabulary ids raise an error."""
        ids, offsets = from_binary(column, TOKEN_ID_DTYPE)
        tokens = _tokens_by_rank(self.rank_file).take(ids)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = from_binary(tokens)
        return to_binary(data, token_offsets[offsets])


def detokenize(df: DataFrame, codec: ByteBpe) -> DataFrame:
    """Decode the ``ids`` column into a binary ``decoded`` column. Null ``ids`` are treated as empty."""
    prepare_workers(df.sparkSession)
    return df.withColumn("decoded", block_udf(codec.decode, "binary")(F.col("ids")))


class RankQueue:
    """A priority queue with one bucket of positions per rank. A tree of 64-bit words tracks non-empty buckets."""

    def __init__(self, ranks: int) -> None:
        self.buckets: defaultdict[int, list[int]] = defaultdict(list)
        self._levels: list[list[int]] = []
        while ranks > 1 or not self._levels:
            ranks = -(-ranks // 64)
            self._levels.append([0] * ranks)

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position. Buckets are min-heaps because pairs of equal rank must merge left to right."""
        bucket = self.buckets[rank]
        if not bucket:
            for words in self._levels:
                rank, bit = divmod(rank, 64)
                words[rank] |= 1 << bit
        heappush(bucket, position)

    def lowest(self) -> int | None:
        """Return the lowest queued rank, or ``None`` if empty, using find-first-set from the root down."""
        if not self._levels[-1][0]:
            return None
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        return rank

    def release(self, rank: int) -> None:
        """Mark a drained bucket as empty in the bitmap."""
        for words in self._levels:
            rank, bit = divmod(rank, 64)
            words[rank] &= ~(1 << bit)
            if words[rank]:
                break


def merge_pre_tokens(
    pre_tokens: Sequence[bytes], ranks: Mapping[bytes, int], queue: RankQueue
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the concatenated ids and id count per pre-token. Leaves the shared queue empty."""
    data = b"".join(pre_tokens)
    get_rank = ranks.get
    push = queue.push
    offsets = [0, *accumulate(map(len, pre_tokens))]
    # Symbols are indexed by start offset. `pair_ranks` holds the rank of each symbol merged with the next one.
    next_pos = list(range(1, len(data) + 2))
    prev_pos = list(range(-1, len(data)))
    tokens: list[int] = [-1] * len(data)
    pair_ranks: list[int | None] = [None] * len(data)
    for start, stop, pre_token in zip(offsets, offsets[1:], pre_tokens):
        prev_pos[stop] = -1
        if pre_token in ranks:
            tokens[start] = ranks[pre_token]
            continue
        for position in range(start, stop):
            tokens[position] = ranks[data[position : position + 1]]
            if (
                position + 1 < stop
                and (rank := get_rank(data[position : position + 2])) is not None
            ):
                pair_ranks[position] = rank
                push(rank, position)

    while (rank := queue.lowest()) is not None:
        bucket = queue.buckets[rank]
        has_lower_rank = False
        while bucket and not has_lower_rank:
            left = heappop(bucket)
            if pair_ranks[left] != rank:
                continue
            right = next_pos[left]
            before, after = prev_pos[left], next_pos[right]
            (
                tokens[left],
                tokens[right],
                pair_ranks[left],
                pair_ranks[right],
                next_pos[left],
            ) = (rank, -1, None, None, after)
            if prev_pos[after] >= 0:
                prev_pos[after] = left
                pair_ranks[left] = new_rank = get_rank(data[left : next_pos[after]])
                if new_rank is not None:
                    push(new_rank, left)
                    has_lower_rank = new_rank < rank
            if before >= 0:
                pair_ranks[before] = new_rank = get_rank(data[before:after])
                if new_rank is not None:
                    push(new_rank, before)
                    has_lower_rank = has_lower_rank or new_rank < rank
        if not bucket:
            queue.release(rank)

    ids = np.array(tokens, np.int64)
    starts = np.flatnonzero(ids >= 0)
    return ids[starts].astype(TOKEN_ID_DTYPE), np.diff(np.searchsorted(starts, offsets))


def _encode_pieces(
    ranks: Mapping[bytes, int], rank_count: int, pieces: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    # This regex engine classifies letters the same way as tiktoken's; Python's engines use other Unicode versions.
    matches = list(
        map(Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str, pieces)
    )
    pre_tokens = [
        match.encode() for piece_matches in matches for match, _ in piece_matches
    ]
    batch_offsets = run_offsets(
        lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))[:-1]
        // _BYTES_PER_QUEUE
    )
    queue = RankQueue(rank_count)
    merged = [
        merge_pre_tokens(pre_tokens[start:stop], ranks, queue)
        for start, stop in zip(batch_offsets, batch_offsets[1:])
    ]
    ids, counts = map(np.concatenate, zip(*merged))
    return (
        ids,
        lengths_to_offsets(counts)[
            lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
        ],
    )


def _parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    return {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, rank_file.splitlines()))
    }


@lru_cache(maxsize=1)
def _word_cache(rank_file: bytes) -> WordCache:
    ranks = _parse_ranks(rank_file)
    return WordCache(partial(_encode_pieces, ranks, max(ranks.values()) + 1))


@lru_cache(maxsize=1)
def _tokens_by_rank(rank_file: bytes) -> pa.Array:
    by_rank = {rank: token for token, rank in _parse_ranks(rank_file).items()}
    return pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())

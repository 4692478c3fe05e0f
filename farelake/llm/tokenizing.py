"""Tokenize texts, using a per-worker cache to avoid re-encoding repeated words.

In a DataFrame column, each text's token ids are packed into a byte string of little-endian uint32 values.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from farelake.errors import FarelakeError
from farelake.llm.support.arrays import (
    from_binary,
    lengths_to_offsets,
    to_binary,
    to_structs,
)
from farelake.llm.support.tasks import block_udf, text_or_empty, with_struct_fields
from farelake.llm.support.texts import Texts

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 64 << 20

_PIECES_PER_CALL = 256
_VALIDATION_TEXT = "It's a plain trial, of the  New York kind.\n\nÜber 1234 (or so)... e.g.\tthis \n one. "


class Encoder(Protocol):
    """Interface for encoding a column of texts as token ids."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FarelakeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def tokenize(docs: DataFrame, encoder: Encoder, end_id: int | None = None) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` columns, both including ``end_id`` if given. Null texts are treated as empty."""

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encode_documents(encoder, texts, end_id)
        return to_structs(ids=to_binary(ids, offsets), n_tokens=np.diff(offsets))

    return with_struct_fields(
        docs, block_udf(encode, "ids binary, n_tokens long")(text_or_empty())
    )


def encode_documents(
    encoder: Encoder, texts: pa.Array, end_id: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts with :meth:`Encoder.encode`, appending ``end_id`` to each if given."""
    ids, offsets = encoder.encode(texts)
    if end_id is None:
        return ids, offsets
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class WordCache:
    """An :class:`Encoder` that splits texts at word boundaries and caches the token ids of each piece.

    The result matches encoding the whole text, provided no token spans one of these boundaries.
    """

    def __init__(
        self, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    ) -> None:
        self._encode_pieces = encode_pieces
        self._pieces = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        block = Texts.of(texts)
        boundaries = _word_ends(block)
        pieces = to_binary(block.data, boundaries).dictionary_encode()
        ids, offsets = from_binary(
            self._look_up(pieces.dictionary).take(pieces.indices), TOKEN_ID_DTYPE
        )
        return ids, offsets[np.searchsorted(boundaries, block.offsets)]

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(distinct_pieces), -1)
        slots[input_indices[hits]] = hits
        if len(misses := np.flatnonzero(slots < 0)):
            slots[misses] = len(self._pieces) + np.arange(len(misses))
            pieces = distinct_pieces.take(misses)
            strings = [
                piece.decode(errors="replace")
                for piece in pieces.to_numpy(zero_copy_only=False)
            ]
            ids = to_binary(*self._encode_pieces(strings))
            self._pieces, self._ids = pa.concat_arrays(
                [self._pieces, pieces]
            ), pa.concat_arrays([self._ids, ids])
        token_ids = self._ids.take(slots)
        # Evict the newer half, since frequent words tend to be cached early.
        while self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            older_half = slice(len(self._pieces) // 2)
            self._pieces, self._ids = self._pieces[older_half], self._ids[older_half]
        return token_ids


@dataclass(frozen=True)
class LibraryTokenizer:
    """An encoder backed by the ``tokenizers`` library. Special tokens in the input are encoded as plain text.

    The definition is serialized with the tasks, so executors do not need the tokenizer file.
    """

    definition: str

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a tokenizer from a JSON file, rejecting it if it does not split texts at word boundaries."""
        tokenizer = cls(Path(path).read_text(encoding="utf-8"))
        _library_cache(tokenizer.definition)
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        return _library_cache(self.definition).encode(texts)


@lru_cache(maxsize=1)
def _library_cache(definition: str) -> WordCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = WordCache(partial(_encode_with_library, tokenizer))
    if (
        cache.encode(pa.array([_VALIDATION_TEXT]))[0].tolist()
        != tokenizer.encode(_VALIDATION_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError("this tokenizer does not encode a text word by word")
    return cache


def _encode_with_library(
    tokenizer: Tokenizer, pieces: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = [], []
    for start in range(0, len(pieces), _PIECES_PER_CALL):
        batch = pieces[start : start + _PIECES_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(encoding.ids)
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
        )
    return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), lengths_to_offsets(
        np.concatenate(counts)
    )


def _word_ends(texts: Texts) -> np.ndarray:
    """Return split offsets: text boundaries, a space or line feed after non-whitespace, and "," or "." after a-z."""
    data = texts.data
    maybe_whitespace = np.zeros(len(data) + 2, bool)
    maybe_whitespace[:-2] = data <= 0x20
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    maybe_whitespace[1:-1] |= data == 0xC2
    maybe_whitespace[2:] |= (data >= 0xE1) & (data <= 0xE3)
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (after == ord(" ")) | (after == ord("\n"))
    ) & ~maybe_whitespace[: len(before)]
    is_boundary[1:-1] |= (
        ((after == ord(",")) | (after == ord(".")))
        & (before >= ord("a"))
        & (before <= ord("z"))
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)

"""File format for token ids, stored as compressed bit or byte planes. All numbers are little-endian.

=============  =========================================================================================
planes         One zstandard frame per plane for each block of ids, least significant first. Every block
               but the last holds ``block_tokens`` ids. Ids are always 32-bit, since the all-zero planes
               of a small vocabulary compress to a few bytes.
chunk index    The 64-bit start offset of every frame, followed by the end offset of the last frame.
documents      One record per document, in order: id, id validity flag and token count.
footer         Token count, document count, ``block_tokens``, ``plane_bits`` and the file signature.
=============  =========================================================================================
"""

import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from farelake.llm.tokenizing import TOKEN_ID_DTYPE

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

_SIGNATURE = b"IDPLANE1"
_FOOTER = struct.Struct("<QQII8s")
_OFFSET_DTYPE = np.dtype("<u8")


@dataclass(frozen=True)
class Layout:
    """Block size in tokens and plane width in bits (1 or 8)."""

    block_tokens: int = 1 << 16
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.block_tokens < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                "a block needs at least one id, and a plane has 1 or 8 bits"
            )

    @property
    def planes(self) -> int:
        """The number of planes in a block."""
        return 8 * TOKEN_ID_DTYPE.itemsize // self.plane_bits

    def shuffle(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a block of ids into one row of bytes per plane."""
        planes = ids.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def unshuffle(self, planes: np.ndarray, n_tokens: int) -> np.ndarray:
        """Reconstruct a block of ``n_tokens`` ids from its planes."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1, count=n_tokens), axis=0, bitorder="little"
            )
        return np.stack(list(planes), axis=1).view(TOKEN_ID_DTYPE).ravel()


class PlaneWriter:
    """Appends documents to a stream, buffering token ids until a block is full."""

    def __init__(self, stream: pa.NativeFile, layout: Layout) -> None:
        self.n_tokens = self.n_documents = 0
        self._stream, self._layout = stream, layout
        self._compress = zstandard.ZstdCompressor(write_checksum=True).compress
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._chunk_index = [0]
        self._documents: list[bytes] = []

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append :data:`DOCUMENT_DTYPE` records and their token ids."""
        self._documents.append(documents.tobytes())
        self.n_documents += len(documents)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._pending, ids])
        block_size = self._layout.block_tokens
        *blocks, self._pending = np.split(
            ids, range(block_size, len(ids) + 1, block_size)
        )
        for block in blocks:
            self._write_block(block)

    def finish(self) -> None:
        """Flush the last block, then write the chunk index, document index and footer."""
        if len(self._pending):
            self._write_block(self._pending)
        self._stream.write(
            np.array(self._chunk_index, _OFFSET_DTYPE).tobytes()
            + b"".join(self._documents)
        )
        footer_fields = (
            self.n_tokens,
            self.n_documents,
            self._layout.block_tokens,
            self._layout.plane_bits,
        )
        self._stream.write(_FOOTER.pack(*footer_fields, _SIGNATURE))

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in self._layout.shuffle(ids):
            self._chunk_index.append(
                self._chunk_index[-1] + self._stream.write(self._compress(plane))
            )


class PlaneReader:
    """Provides random access to a file's token ids, decompressing only the blocks in the requested range."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_SIGNATURE):
            raise ValueError("this is no token file, or it was cut short")
        self.n_tokens, n_documents, block_tokens, plane_bits, _ = _FOOTER.unpack(footer)
        self.layout = Layout(block_tokens, plane_bits)
        docs_offset = footer_offset - n_documents * DOCUMENT_DTYPE.itemsize
        index_bytes = (
            -(-self.n_tokens // block_tokens) * self.layout.planes + 1
        ) * _OFFSET_DTYPE.itemsize
        self.documents = np.frombuffer(
            file.read_at(footer_offset - docs_offset, docs_offset), DOCUMENT_DTYPE
        )
        self._chunk_index = np.frombuffer(
            file.read_at(index_bytes, docs_offset - index_bytes), _OFFSET_DTYPE
        ).tolist()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, relative to this file."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"the file has {self.n_tokens} ids, not those from {start} to {stop}"
            )
        block_size = self.layout.block_tokens
        blocks = [
            self._read_block(block_idx)
            for block_idx in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *blocks])[
            start % block_size :
        ][: stop - start]

    def _read_block(self, block_idx: int) -> np.ndarray:
        block_size = self.layout.block_tokens
        n_planes = self.layout.planes
        offsets = self._chunk_index[
            block_idx * n_planes : (block_idx + 1) * n_planes + 1
        ]
        chunk = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        decompress = zstandard.ZstdDecompressor().decompress
        content = b"".join(
            decompress(chunk[start - offsets[0] : stop - offsets[0]])
            for start, stop in pairwise(offsets)
        )
        n_tokens = min(block_size, self.n_tokens - block_idx * block_size)
        return self.layout.unshuffle(
            np.frombuffer(content, np.uint8).reshape(n_planes, -1), n_tokens
        )

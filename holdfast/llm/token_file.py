"""Token file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Token ids are mapped to codes in descending frequency order, and each code is split into bytes.
Level 0 stores the lowest byte of every code, level 1 the next byte of codes that have one, and so
on. Each level has a continuation bitmap, and an entry's rank (the number of set bits before it) is
its index in the next level. The rank directory stores the rank of every 512th entry, so random
access to any token takes only a few small reads.

Layout, all little-endian::

    header      "HDAC", version u32, documents u64, symbols u64, entry counts of 4 levels u64
    documents   per document: id i64, has_id u8, end token offset i64
    symbols     per code: its token id, i32
    4 levels    one byte per entry; 64 bytes of bitmap per block; rank directory, i64 per block
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.llm.batches import sizes_to_offsets

MAGIC = b"HDAC"
VERSION = 1
LEVELS = 4
BLOCK_BITS = 512

_HEADER = struct.Struct(f"<4sIQQ{LEVELS}Q")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "u1"), ("end", "<i8")])


def write_token_file(
    sink: pa.NativeFile,
    doc_ids: pa.Array,
    n_tokens: np.ndarray,
    id_arrays: Sequence[np.ndarray],
) -> None:
    """Write documents whose concatenated token ids are split across one or more ``id_arrays``."""
    id_limit = max(int(ids.max(initial=0)) for ids in id_arrays) + 1
    counts = sum(np.bincount(ids, minlength=id_limit) for ids in id_arrays)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(id_limit, np.uint32)
    id_to_code[symbols] = np.arange(len(symbols))

    chunks, continuation_flags = ([[] for _ in range(LEVELS)] for _ in range(2))
    for ids in id_arrays:
        codes = id_to_code[ids]
        for level in range(LEVELS):
            chunks[level].append(codes.astype(np.uint8))
            continuation_flags[level].append(codes > 0xFF)
            codes = codes[continuation_flags[level][-1]] >> 8

    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["id"] = doc_ids.fill_null(0).to_numpy()
    documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    documents["end"] = np.cumsum(n_tokens)
    sizes = [sum(map(len, level)) for level in chunks]
    sink.write(_HEADER.pack(MAGIC, VERSION, len(documents), len(symbols), *sizes))
    sink.write(documents.tobytes())
    sink.write(symbols.astype("<i4").tobytes())
    for size, level_chunks, flags in zip(sizes, chunks, continuation_flags):
        padding = np.zeros(_count_blocks(size) * BLOCK_BITS - size, bool)
        blocks = np.concatenate([*flags, padding]).reshape(-1, BLOCK_BITS)
        sink.write(b"".join(level_chunks))
        sink.write(np.packbits(blocks, bitorder="little").tobytes())
        sink.write(sizes_to_offsets(blocks.sum(axis=1))[:-1].astype("<i8").tobytes())


class _LevelOffsets(NamedTuple):
    """Byte offsets of a level's three sections within the file."""

    chunks: int
    bitmap: int
    directory: int


class TokenFileReader:
    """Random-access reader for an open token file that fetches only the bytes it needs."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        header = _HEADER.unpack(source.read_at(_HEADER.size, 0))
        magic, version, self._n_documents, n_symbols, *sizes = header
        if (magic, version) != (MAGIC, VERSION):
            raise ValueError("Not a token file of a known version")
        self.n_tokens = sizes[0]
        offset = _HEADER.size + self._n_documents * _DOCUMENT_DTYPE.itemsize
        self._symbols = self._array("<i4", offset, n_symbols)
        offset += self._symbols.nbytes
        self._levels = []
        for size in sizes:
            self._levels.append(
                _LevelOffsets(
                    offset,
                    offset + size,
                    offset + size + _count_blocks(size) * BLOCK_BITS // 8,
                )
            )
            offset = self._levels[-1].directory + 8 * _count_blocks(size)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and the token offsets of the document boundaries."""
        table = self._array(_DOCUMENT_DTYPE, _HEADER.size, self._n_documents)
        doc_ids = pa.array(table["id"].copy(), mask=table["has_id"] == 0)
        return doc_ids, np.concatenate(([0], table["end"]))

    def read(self, start: int, count: int = 1) -> np.ndarray:
        """Read ``count`` token ids from position ``start`` without decoding any other tokens."""
        if not 0 <= start <= start + count <= self.n_tokens:
            raise IndexError(f"The file has no tokens {start} to {start + count}")
        return self._symbols[self._codes(0, start, count)]

    def _codes(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        codes = self._array("u1", level.chunks + start, count).astype(np.uint32)
        block, bit_offset = divmod(start, BLOCK_BITS)
        bitmap_offset = level.bitmap + block * BLOCK_BITS // 8
        bitmap = self._array("u1", bitmap_offset, (bit_offset + count + 7) // 8)
        bits = np.unpackbits(bitmap, count=bit_offset + count, bitorder="little").view(
            bool
        )
        continued_idx = np.flatnonzero(bits[bit_offset:])
        if len(continued_idx):
            rank = (
                self._array("<i8", level.directory + 8 * block, 1)[0]
                + bits[:bit_offset].sum()
            )
            codes[continued_idx] |= (
                self._codes(depth + 1, int(rank), len(continued_idx)) << 8
            )
        return codes

    def _array(self, dtype: str | np.dtype, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * np.dtype(dtype).itemsize, offset), dtype, count
        )


def _count_blocks(n_entries: int) -> int:
    return -(-n_entries // BLOCK_BITS)

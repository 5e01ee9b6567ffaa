"""Tokenize batches of texts, caching token ids to avoid re-encoding repeated words.

BPE tokenizers never merge across the start of a word, and most words in a corpus are repeats.
Each batch is therefore split into words, only cache misses are sent to the tokenizer, and the
documents are reassembled with vectorized array operations.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from holdfast.llm.batches import flatten_strings, sizes_to_offsets

EncodeFn = Callable[[list[str]], Iterable[list[int]]]

# Per-worker memory limit for the cache of words and their token ids.
REMEMBERED_BYTES = 32 * 1024 * 1024

_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_WORDS_PER_CALL = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_NON_SPACE_LEAD_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), _UNICODE_SPACE_LEAD_BYTES
)
# Per-word encoding is enabled only if it matches whole-text encoding on this text.
_PROBE_TEXT = "It's one, of the  two.\n\nThree:\tfour 5 67 (été) ,\r\n   end   x \n"


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The contents are serialized with the tasks, so only the submitting machine needs the file.
    """
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


class BatchEncoder:
    """Encodes Arrow arrays of texts with a function that encodes a list of strings."""

    def __init__(self, encode: EncodeFn, by_words: bool = True) -> None:
        self._encode = encode
        self._known: list[pa.RecordBatch] = []
        (expected,) = encode([_PROBE_TEXT])
        ids, _ = self._encode_words(pa.array([_PROBE_TEXT]))
        self._by_words = by_words and ids.tolist() == expected

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, appending ``end_id`` to each text if given."""
        ids, offsets = (
            self._encode_words(texts) if self._by_words else self._encode_whole(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(ids, np.int32) for ids in self._encode(texts.to_pylist())]
        return np.concatenate(encoded), sizes_to_offsets(
            np.array([len(ids) for ids in encoded])
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_strings(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        ids, word_offsets = flatten_strings(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.int32),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed as bytes. ``words`` must be distinct."""
        cache = pa.Table.from_batches(self._known, _CACHE_SCHEMA)
        match_idx = pc.index_in(cache["word"], words)
        hit_idx = match_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)

        uncached = words.take(miss_idx)
        encoded = self._encode(uncached.to_numpy(zero_copy_only=False).tolist())
        columns = {
            "word": uncached,
            "ids": [array("i", ids).tobytes() for ids in encoded],
        }
        new_entries = pa.record_batch(columns, schema=_CACHE_SCHEMA)
        self._remember(new_entries)
        packed = pa.concat_arrays(
            [*cache["ids"].filter(match_idx.is_valid()).chunks, new_entries["ids"]]
        )
        return packed.take(np.argsort(np.concatenate((hit_idx, miss_idx))))

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        """Add entries to the cache, evicting the newest first because common words appear early."""
        sizes = [batch.nbytes for batch in self._known]
        if not 0 < new_entries.nbytes <= REMEMBERED_BYTES // 4:
            return
        while sum(sizes) + new_entries.nbytes > REMEMBERED_BYTES:
            del self._known[-1], sizes[-1]
        if sizes and sizes[-1] < REMEMBERED_BYTES // 64:
            new_entries = pa.concat_batches([self._known.pop(), new_entries])
        self._known.append(new_entries)


@lru_cache(maxsize=1)
def library_encoder(definition: bytes) -> BatchEncoder:
    """Return this worker's cached encoder for a ``tokenizers`` JSON definition.

    The encoder adds no special tokens, treats any in the input as plain text and never truncates.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    tokenizer.encode_special_tokens = True

    def encode(strings: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(strings), _WORDS_PER_CALL):
            chunk = strings[start : start + _WORDS_PER_CALL]
            yield from [
                e.ids
                for e in tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            ]

    return BatchEncoder(encode)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: all text boundaries and most word boundaries."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_byte, next_byte = data[:-1], data[1:]
    # The last space in a run belongs to the next word, if that word is in the same text.
    is_boundary[: len(prev_byte)] = (prev_byte == 0x20) & _IS_NON_SPACE_LEAD_BYTE[
        next_byte
    ]
    is_boundary[offsets[1:] - 1] = False
    is_space = (next_byte == 0x20) | (next_byte == 0x0A)
    is_boundary[1 : len(data)] |= is_space & (prev_byte > 0x20) & (prev_byte < 0x7F)
    is_punct = (next_byte == ord(".")) | (next_byte == ord(","))
    is_boundary[1 : len(data)] |= (
        is_punct & (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)

"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from holdfast.llm.batches import sizes_to_offsets, positions_within_groups

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
# Code points beyond the table (rare ideographs, tags, private use) are treated as separators.
_CASE_FOLD_TABLE_SIZE = 0x20000


class Words:
    """A batch of texts tokenized into case-insensitive runs of letters and digits.

    Positions are code point offsets into the newline-joined texts.

    Attributes:
        points: Code points of the joined texts.
        starts, ends: Start (inclusive) and end (exclusive) position of each word.
        text_starts: Start position of each text.
        offsets: Index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.points = np.frombuffer(
            ("\n".join(texts) + "\n").encode("utf-32-le"), "<u4"
        )
        folded = _build_case_fold_table().take(self.points, mode="clip")
        boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
        self.offsets = np.searchsorted(self.starts, self.text_starts)

        # Polynomial rolling hash: prefix sums give any substring's hash with one subtraction.
        self._sums = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum(folded * _powers(_BASE, len(folded)), out=self._sums[1:])
        self._inverse_powers = _powers(_INVERSE_BASE, len(folded))[self.starts]

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        ends = (
            np.minimum(self.ends, self.starts + prefix_length)
            if prefix_length
            else self.ends
        )
        return mix_hashes(
            (self._sums[ends] - self._sums[self.starts]) * self._inverse_powers
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1


class HashIndex:
    """An index of sorted hashes with a bitmap prefilter, for bulk lookups that mostly miss."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self._ordered = sorted_hashes
        self._sieve = np.zeros(2**16, bool)
        self._sieve[sorted_hashes.astype(np.uint16)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of indices into ``hashes`` and the sorted hashes."""
        candidates = np.flatnonzero(self._sieve[hashes.astype(np.uint16)])
        start, end = (
            self._ordered.searchsorted(hashes[candidates], s) for s in ("left", "right")
        )
        counts = end - start
        return np.repeat(candidates, counts), np.repeat(
            start, counts
        ) + positions_within_groups(counts)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer (avalanche step) to 64-bit values."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE)
    return mixed ^ (mixed >> np.uint64(29))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise; the result depends on the argument order."""
    return mix_hashes(first * np.uint64(_BASE) + second)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map each code point to its lowercase form, or to zero if it is not a word character."""
    characters = map(chr, range(_CASE_FOLD_TABLE_SIZE))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    )
    return np.fromiter(folded, np.uint32)

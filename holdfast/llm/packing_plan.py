"""Compute a bin-packing plan for training sequences from a histogram of piece lengths.

A plan is a list of patterns, each with the number of sequences that use it. Every step exhausts a
length, so the plan's size and cost depend on the capacity and not on the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout with ``pieces[length]`` pieces of each length, used by ``sequences`` sequences."""

    pieces: Counter[int]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack ``counts[length]`` pieces of every length into sequences of ``capacity`` tokens.

    Lengths are processed in descending order. The gap each piece leaves is filled exactly with up
    to three other pieces, as often as their counts allow. Pieces with no exact complement fall
    back to best-fit decreasing.
    """
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    inventory = _PieceInventory(counts, capacity)
    exact_patterns = []
    for length in sorted(counts, reverse=True):
        while inventory.counts[length] and (pieces := inventory.full_sequence(length)):
            n_sequences = min(
                int(inventory.counts[size]) // copies for size, copies in pieces.items()
            )
            for size, copies in pieces.items():
                inventory.take(size, copies * n_sequences)
            exact_patterns.append(PackingPattern(pieces, n_sequences))
    residuals = {
        length: int(inventory.counts[length])
        for length in counts
        if inventory.counts[length]
    }
    return exact_patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that has room for it."""
    patterns_by_gap: list[tuple[int, PackingPattern]] = []

    def get_gap(entry: tuple[int, PackingPattern]) -> int:
        return entry[0]

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns_by_gap, length, key=get_gap)
            empty_entry = (capacity, PackingPattern(Counter(), remaining))
            gap, (pieces, available) = (
                patterns_by_gap.pop(index)
                if index < len(patterns_by_gap)
                else empty_entry
            )
            copies = min(gap // length, remaining)
            used = min(available, remaining // copies)
            extended = PackingPattern(pieces + Counter({length: copies}), used)
            insort(patterns_by_gap, (gap - copies * length, extended), key=get_gap)
            if pieces and used < available:
                insort(
                    patterns_by_gap,
                    (gap, PackingPattern(pieces, available - used)),
                    key=get_gap,
                )
            remaining -= copies * used
    return [pattern for _, pattern in patterns_by_gap]


class _PieceInventory:
    """Counts of unassigned pieces, indexed by the sums of one, two and three of their lengths.

    ``_sums[k][s]`` counts the ordered choices of ``k`` available lengths that add up to ``s``. The
    tables are indexed directly by sum, so ruling out a complement takes one lookup per table.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        singles = (self.counts > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        triples = np.convolve(pairs, singles)[: capacity + 1]
        self._sums = [
            (np.arange(capacity + 1) == 0).astype(np.int64),
            singles,
            pairs,
            triples,
        ]

    def take(self, length: int, n_pieces: int) -> None:
        """Consume ``n_pieces`` pieces, and remove their length from the index if none remain."""
        self.counts[length] -= n_pieces
        if self.counts[length]:
            return
        empty_sum, singles, pairs, triples = self._sums

        def shift(sums: np.ndarray, multiple: int) -> np.ndarray:
            return np.concatenate((np.zeros(multiple * length, np.int64), sums))[
                : len(sums)
            ]

        singles[length] = 0
        pairs -= 2 * shift(singles, 1) + shift(empty_sum, 2)
        triples -= 3 * shift(pairs, 1) + 3 * shift(singles, 2) + shift(empty_sum, 3)

    def full_sequence(self, length: int) -> Counter[int] | None:
        """Find available pieces that fill a sequence exactly, including one of ``length``."""
        # Three pieces can't fill the gap left by one short piece, so start with several copies.
        copies = int(np.clip(-(-self.capacity // length) - 3, 1, self.counts[length]))
        gap = self.capacity - copies * length
        for n_pieces in range(4):
            if solution := self._complete(Counter({length: copies}), gap, n_pieces):
                return solution
        return None

    def _complete(
        self, selected: Counter[int], gap: int, n_pieces: int
    ) -> Counter[int] | None:
        if not self._sums[n_pieces][gap]:
            return None
        if not n_pieces:
            return selected
        # Try even splits first to save the short pieces for small gaps.
        candidates = np.arange(gap // n_pieces, 0, -1)
        is_feasible = (self.counts[candidates] > 0) & (
            self._sums[n_pieces - 1][gap - candidates] > 0
        )
        for length in candidates[is_feasible].tolist():
            if self.counts[length] > selected[length]:
                if solution := self._complete(
                    selected + Counter([length]), gap - length, n_pieces - 1
                ):
                    return solution
        return None

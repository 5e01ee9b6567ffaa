"""A trie of ordered sets for batched Jaccard similarity search in a single traversal."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from holdfast.llm.batches import sizes_to_offsets, find_run_starts

# Probes are batched so that each traversal's token-by-probe matrix stays within this size.
_TABLE_BYTES = 2**24


class OrderedSet(NamedTuple):
    """A set's sorted ``tokens`` and its full ``size``, which includes tokens unique to this set."""

    tokens: np.ndarray
    size: int


def meets_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether the Jaccard similarity is at least ``threshold``. Accepts arrays or columns."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * denominator >= (size + other_size - overlap) * numerator


@dataclass
class _Node:
    """A trie node with the tokens on its incoming ``edge`` and size bounds for its subtree."""

    edge: np.ndarray
    most_tokens: int
    smallest_size: int
    children: dict[int, _Node] = field(default_factory=dict)
    members: list[int] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie, so a prefix shared by several sets is matched only once."""

    def __init__(self, sets: Sequence[OrderedSet], threshold: Fraction) -> None:
        self._threshold = threshold
        self._sizes = np.array([size for _, size in sets])
        tokens = np.sort(np.concatenate([tokens for tokens, _ in sets]))
        self._tokens = tokens[find_run_starts(tokens)]
        self._branches: dict[int, _Node] = {}
        for set_id, (tokens, size) in enumerate(sets):
            self._insert(set_id, self._tokens.searchsorted(tokens), size)

    def similar(self, probes: Sequence[OrderedSet]) -> Iterator[np.ndarray]:
        """For each probe, yield the indices of exactly the stored sets that meet the threshold."""
        batch_size = max(1, _TABLE_BYTES // max(len(self._tokens), len(self._sizes)))
        for start in range(0, len(probes), batch_size):
            yield from map(
                np.flatnonzero, self._traverse(probes[start : start + batch_size])
            )

    def _insert(self, set_id: int, path: np.ndarray, size: int) -> None:
        children, n_tokens = self._branches, len(path)
        while len(path):
            node = children.setdefault(path[0], _Node(path, n_tokens, size))
            prefix_len = min(len(path), len(node.edge))
            mismatches = np.flatnonzero(path[:prefix_len] != node.edge[:prefix_len])
            prefix_len = mismatches[0] if len(mismatches) else prefix_len
            if prefix_len < len(node.edge):
                child, edge = node, node.edge
                child.edge = edge[prefix_len:]
                node = _Node(edge[:prefix_len], child.most_tokens, child.smallest_size)
                node.children[edge[prefix_len]], children[path[0]] = child, node
            node.most_tokens = max(node.most_tokens, n_tokens)
            node.smallest_size = min(node.smallest_size, size)
            children, path = node.children, path[prefix_len:]
            if not len(path):
                node.members.append(set_id)

    def _traverse(self, probes: Sequence[OrderedSet]) -> np.ndarray:
        """Traverse depth-first, tracking overlaps and pruning probes that can't meet the threshold."""
        sizes = np.array([size for _, size in probes])
        tokens = np.concatenate([tokens for tokens, _ in probes])
        probe_ids = np.repeat(
            np.arange(len(probes)), [len(tokens) for tokens, _ in probes]
        )
        token_ids = self._tokens.searchsorted(tokens)
        is_indexed = self._tokens.take(token_ids, mode="clip") == tokens
        probe_ids = probe_ids[is_indexed]
        token_ids = token_ids[is_indexed]
        has_token = np.zeros((len(self._tokens), len(probes)), bool)
        has_token[token_ids, probe_ids] = True
        keys = probe_ids * len(self._tokens) + token_ids
        ends = sizes_to_offsets(np.bincount(probe_ids, minlength=len(probes)))[1:]

        is_similar = np.zeros((len(probes), len(self._sizes)), bool)
        stack = [
            (node, 0, np.arange(len(probes)), 0) for node in self._branches.values()
        ]
        while stack:
            node, depth, active, overlap = stack.pop()
            depth += len(node.edge)
            overlap = overlap + has_token[node.edge][:, active].sum(axis=0)
            suffix_starts = keys.searchsorted(
                active * len(self._tokens) + node.edge[-1], side="right"
            )
            max_overlap = overlap + np.minimum(
                ends[active] - suffix_starts, node.most_tokens - depth
            )
            can_match = meets_threshold(
                max_overlap, sizes[active], node.smallest_size, self._threshold
            )
            active, overlap = active[can_match], overlap[can_match]
            if len(active):
                for set_id in node.members:
                    size = self._sizes[set_id]
                    is_similar[active, set_id] = meets_threshold(
                        overlap, sizes[active], size, self._threshold
                    )
                stack += [
                    (child, depth, active, overlap) for child in node.children.values()
                ]
        return is_similar

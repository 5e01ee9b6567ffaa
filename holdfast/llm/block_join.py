"""Executor-side logic of the Jaccard similarity join, using one prefix tree per block of sets.

A block's *residents* are the build side and are indexed in its tree. *Visitors* are the probe side
and are processed in batches, so task memory stays bounded regardless of their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.batches import Batches, flatten_lists, map_batches
from holdfast.llm.prefix_tree import OrderedSet, PrefixTree

# Fixed overhead added to each set's shingle count, which bounds the number of sets in a block.
SET_WEIGHT = 64

_OUTPUT_BATCH_ROWS = 10_000


class BlockMember(NamedTuple):
    """A set assigned to a block, with its node or group label."""

    block: int
    is_visitor: bool
    label: int
    content: OrderedSet


class Block:
    """A prefix tree index over one block's residents, used to look up similar sets."""

    def __init__(
        self,
        residents: list[BlockMember],
        probe_batches: Iterable[list[BlockMember]],
        threshold: Fraction,
    ) -> None:
        self.residents = residents
        self._parties = probe_batches
        self._tree = PrefixTree([member.content for member in residents], threshold)

    def inner_matches(self) -> Iterator[tuple[BlockMember, np.ndarray]]:
        """Yield each resident with the indexes of the residents similar to it."""
        return self._matches(self.residents)

    def visitor_matches(self) -> Iterator[tuple[BlockMember, np.ndarray]]:
        """Yield each visitor with the indexes of the residents similar to it."""
        return chain.from_iterable(map(self._matches, self._parties))

    def _matches(
        self, probes: list[BlockMember]
    ) -> Iterator[tuple[BlockMember, np.ndarray]]:
        return zip(probes, self._tree.similar([member.content for member in probes]))


def label_groups(block: Block) -> Iterator[tuple[int, int, int, int]]:
    """Yield each resident's node and block, and the label and weight of its group in the block.

    Groups that match a visitor take the visitor's label and get the maximum weight.
    """
    labels = np.array([member.label for member in block.residents])
    for index, (_, matches) in enumerate(block.inner_matches()):
        matched_labels = np.append(labels[matches], labels[index])
        if matched_labels.min() < matched_labels.max():
            labels[np.isin(labels, matched_labels, kind="sort")] = matched_labels.min()
    weights = dict(zip(*np.unique(labels, return_counts=True)))
    for visitor, matches in block.visitor_matches():
        labels[np.isin(labels, labels[matches], kind="sort")] = visitor.label
        weights[visitor.label] = np.iinfo(np.int32).max
    for member, label in zip(block.residents, labels):
        yield member.label, member.block, label, weights[label]


def link_groups(block: Block) -> Iterator[tuple[int, int]]:
    """Yield one edge from each visitor's label to each group it matches.

    Groups already merged by an earlier visitor count as a single group.
    """
    labels = np.array([member.label for member in block.residents])
    for visitor, matches in block.visitor_matches():
        matched_labels = np.unique(labels[matches])
        yield from ((visitor.label, label) for label in matched_labels)
        if len(matched_labels) > 1:
            labels[np.isin(labels, matched_labels, kind="sort")] = matched_labels[0]


def list_links(block: Block) -> Iterator[tuple[int, int, int]]:
    """Yield each edge to a resident from a set with a smaller label, with the intersection size."""
    for probe, matches in chain(block.inner_matches(), block.visitor_matches()):
        for resident in map(block.residents.__getitem__, matches):
            if probe.label < resident.label:
                intersection = np.intersect1d(
                    probe.content.tokens, resident.content.tokens, True
                )
                yield probe.label, resident.label, len(intersection)


def join_blocks(
    stays: DataFrame,
    join: Callable[[Block], Iterator[tuple[int, ...]]],
    columns: list[str],
    threshold: Fraction,
    party_weight: int,
) -> DataFrame:
    """Repartition the block members in ``stays`` by block and apply ``join`` to each block."""

    def generate_rows(batches: Batches) -> Iterator[tuple[int, ...]]:
        for _, members in groupby(
            _read_block_members(batches), lambda member: member.block
        ):
            residents = []
            while (member := next(members, None)) and not member.is_visitor:
                residents.append(member)
            if residents:
                visitors = chain([member] if member else [], members)
                yield from join(
                    Block(residents, _parties(visitors, party_weight), threshold)
                )

    def join_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = generate_rows(batches)
        while chunk := list(islice(rows, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(np.array(chunk, np.int64).T), columns)

    members_df = stays.select("block", "is_visitor", "label", "size", "tokens")
    partitioned_df = members_df.repartition("block").sortWithinPartitions(
        "block", "is_visitor"
    )
    return map_batches(
        partitioned_df, join_partition, ", ".join(f"{name} long" for name in columns)
    )


def _read_block_members(batches: Batches) -> Iterator[BlockMember]:
    for batch in batches:
        tokens, offsets = flatten_lists(batch["tokens"])
        columns = (
            batch[name].to_pylist() for name in ("block", "is_visitor", "label", "size")
        )
        for *member_fields, size, member_tokens in zip(
            *columns, np.split(tokens, offsets[1:-1])
        ):
            yield BlockMember(*member_fields, OrderedSet(member_tokens, size))


def _parties(
    visitors: Iterable[BlockMember], target_weight: int
) -> Iterator[list[BlockMember]]:
    batch, weight = [], 0
    for visitor in visitors:
        batch.append(visitor)
        weight += len(visitor.content.tokens) + SET_WEIGHT
        if weight >= target_weight:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch

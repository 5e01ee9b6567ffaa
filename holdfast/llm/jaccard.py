"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Every match is verified by traversing a prefix tree. The surrounding steps route each set to the
few trees that may contain a match for it, without introducing false negatives:

1. Deduplicate identical sets into one node. A set with too many unique shingles can't be similar
   to any other; counting shingles in a fixed hash range is enough to prune most sets.
2. Sort the remaining sets by a global token order, rarest shingle first. Two similar sets must
   then share a shingle in their short prefixes (prefix filtering).
3. Partition sets that share prefix shingles into blocks of bounded size, one tree each, and join
   within each block. An oversized group is split, and its most representative set probes every
   resulting block.
4. Where a prefix shingle still connects different groups in different blocks, the sets of the
   lower-ranked group probe the other group's tree. Most of a very large group is therefore never
   sent to other blocks, and a tree with many probes is replicated across several tasks.
5. Merge the groups with connected components, without enumerating the pairs within a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    slice_text_batches,
)
from holdfast.llm.block_join import (
    SET_WEIGHT,
    join_blocks,
    label_groups,
    link_groups,
    list_links,
)
from holdfast.llm.bloom import BloomSplit, split_by_bloom_filter
from holdfast.llm.components import find_connected_components
from holdfast.llm.frames import (
    document_key,
    materialize,
    select_texts,
    with_group_aggregates,
)
from holdfast.llm.prefix_tree import meets_threshold
from holdfast.llm.shingles import HASH_BITS, compute_shingle_sets
from holdfast.llm.survivors import select_retained_documents

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_WEIGHT = 2**18

# Fraction of the hash range that the prefilter counts, as a multiple of (1 - threshold).
_PREFILTER_MARGIN = Fraction(3, 2)
# A shingle is frequent within a batch if it occurs in at least this many documents.
_FREQUENT_SHINGLE_DOCS = 4
# Maximum rows in the broadcast table of common shingles, regardless of corpus size.
_COMMON_SHINGLES = 2**14


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. A null, empty or blank text has no shingles and
    matches nothing. The threshold is inclusive, and duplicate rows match each other. Other columns
    are ignored. ``block_weight`` is the approximate number of shingles per prefix tree; it never
    affects the result.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the connected component, nulls last) and ``component_size`` (its row count).
    """
    return _assign_components(docs, shingle_words, threshold, block_weight).select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Keep the row with the smallest id in each component found by :func:`find_near_duplicates`.

    Documents without words are all retained, though duplicate rows are kept only once.
    """
    members = _assign_components(docs, shingle_words, threshold, block_weight)
    candidates = members.filter("component_size > 1 OR n_shingles = 0")
    return select_retained_documents(
        docs, candidates.select("key", (F.col("key") == F.col("first")).alias("kept"))
    )


class SimilarityJoinResult(NamedTuple):
    """Result of the similarity join over one representative (the smallest id) per distinct set.

    Attributes:
        pairs: ``doc_id``, ``other_id`` and their ``similarity``, one row per matching pair.
        members: ``doc_id`` and ``representative_id``, one row per input row.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_weight: int = BLOCK_WEIGHT,
) -> SimilarityJoinResult:
    """Return the similar pairs underlying :func:`find_near_duplicates`, which documents edge cases.

    Exact duplicates are not expanded into pairs, but n distinct, mutually similar texts still
    produce O(n^2) pairs. Use the components when only cluster membership is needed.
    """
    exact_threshold = _to_fraction(threshold)
    rows, nodes, sets = _prepare_join_inputs(docs, shingle_words, exact_threshold)
    indexed = _assign_blocks(sets, block_weight).filter("NOT is_visitor")
    singletons = materialize(indexed.withColumn("weight", F.lit(1)))
    block_members = _union_block_members(
        singletons, _find_probe_blocks(sets, singletons, exact_threshold)
    ).join(sets, "node")
    edges = materialize(
        join_blocks(
            block_members,
            list_links,
            ["a", "b", "overlap"],
            exact_threshold,
            block_weight,
        )
    )
    for side in ("a", "b"):
        endpoints = nodes.select("node", "key", "size").toDF(
            side, f"key_{side}", f"size_{side}"
        )
        edges = edges.join(endpoints, side)
    pairs = edges.selectExpr(
        "least(key_a, key_b).doc_id AS doc_id",
        "greatest(key_a, key_b).doc_id AS other_id",
        "overlap / (size_a + size_b - overlap) AS similarity",
    )
    members = rows.join(nodes.selectExpr("digest", "key AS first"), "digest", "left")
    representative = F.coalesce("first", "key")["doc_id"].alias("representative_id")
    return SimilarityJoinResult(pairs, members.select("key.doc_id", representative))


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _prepare_join_inputs(
    docs: DataFrame, words: int, threshold: Fraction
) -> tuple[DataFrame, ...]:
    """Return per-row keys and digests, the deduplicated nodes and their ordered token sets."""
    if words < 1:
        raise ValueError("A shingle needs at least one word")
    keyed_texts = select_texts(docs).select(document_key().alias("key"), "text")
    key_type = keyed_texts.schema["key"].dataType.simpleString()
    prefilter_fraction = min(1, _PREFILTER_MARGIN * (1 - threshold))
    batch_fn = partial(
        _summarize_batches,
        words=words,
        screen_below=int(prefilter_fraction * 2**HASH_BITS),
    )
    schema = f"key {key_type}, digest binary, n_shingles long, screen array<long>"
    rows = materialize(map_batches(keyed_texts, batch_fn, schema))
    nodes = _deduplicate_sets(rows, threshold)
    return (
        rows,
        nodes,
        _build_ordered_sets(keyed_texts, nodes.filter("may_link"), words, threshold),
    )


def _assign_components(
    docs: DataFrame, words: int, threshold: float, block_weight: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles`` with its component's ``first`` key and size."""
    exact_threshold = _to_fraction(threshold)
    rows, nodes, sets = _prepare_join_inputs(docs, words, exact_threshold)
    run_block_join = partial(
        join_blocks, threshold=exact_threshold, party_weight=block_weight
    )
    assigned_sets = _with_block_assignments(sets, block_weight)
    groups = materialize(
        run_block_join(
            assigned_sets, label_groups, ["node", "block", "label", "weight"]
        )
    )
    block_members = materialize(
        _replicate_hot_blocks(
            groups, _find_probe_blocks(sets, groups, exact_threshold), block_weight
        )
    )
    candidate_sets = _bloom_split_by(sets, block_members, "node").suspects
    roots = find_connected_components(
        run_block_join(
            block_members.join(candidate_sets, "node"), link_groups, ["a", "b"]
        )
    )

    grouped = nodes.join(groups.select("node", "label"), "node", "left")
    labelled = grouped.withColumn("label", F.coalesce("label", "node"))
    merged = labelled.join(roots.toDF("label", "root"), "label", "left")
    component = F.coalesce("root", "label").alias("component")
    component_stats = with_group_aggregates(
        materialize(merged.select("digest", "key", "copies", component)),
        ["component"],
        "digest",
        first=(F.min, "key"),
        component_size=(F.sum, "copies"),
    )
    by_digest = materialize(component_stats.select("digest", "first", "component_size"))
    return rows.join(by_digest, "digest", "left").select(
        "key",
        "n_shingles",
        F.coalesce("first", "key").alias("first"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def _deduplicate_sets(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one ``node`` per distinct set, with ``may_link`` true if it passes the prefilter."""
    owner = F.xxhash64("digest").alias("owner")
    by_shingle = rows.select(owner, F.explode("screen").alias("shingle")).groupBy(
        "shingle"
    )
    owners = by_shingle.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unique_counts = (
        owners.filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("n_own"))
    )

    distinct_sets = (
        rows.filter("n_shingles > 0")
        .groupBy("digest", F.col("n_shingles").alias("size"))
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    )
    max_overlap = F.col("size") - F.coalesce("n_own", F.lit(0))
    nodes = distinct_sets.select("*", owner).join(unique_counts, "owner", "left")
    return materialize(
        nodes.select(
            *distinct_sets.columns,
            F.monotonically_increasing_id().alias("node"),
            meets_threshold(max_overlap, F.col("size"), max_overlap, threshold).alias(
                "may_link"
            ),
        )
    )


def _build_ordered_sets(
    keyed_texts: DataFrame, nodes: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return each node's shared shingles as ascending ``tokens``, with its ``prefix`` and ``home``.

    ``home`` is the blocking key: the smallest node that contains any of the prefix shingles. Near
    duplicates tend to share it, which reduces cross-block probes; it doesn't affect the result.
    """
    node_texts = _join_node_texts(keyed_texts, nodes)
    batch_fn = partial(_explode_shingles, words=words)
    schema = "node long, shingles array<long>, frequent array<long>"
    postings = _count_postings(materialize(map_batches(node_texts, batch_fn, schema)))
    token = F.shiftleft(F.least(F.floor(F.log2("n")), F.lit(31)), HASH_BITS) + F.col(
        "shingle"
    )
    shared_tokens = postings.filter("n > 1").select(
        "node", token.alias("token"), "leader"
    )

    entries = F.sort_array(F.collect_list(F.struct("token", "leader"))).alias("entries")
    sets = shared_tokens.repartition("node").groupBy("node").agg(entries)
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = F.expr(
        f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
    ).cast("int")
    prefix_length = F.size("entries") - min_overlap + 1
    candidates = sets.join(nodes.select("node", "size"), "node").filter(
        prefix_length > 0
    )
    return materialize(
        candidates.select(
            "node",
            "size",
            F.size("entries").alias("n_tokens"),
            F.col("entries.token").alias("tokens"),
            F.slice("entries.token", 1, prefix_length).alias("prefix"),
            F.array_min(F.slice("entries.leader", 1, prefix_length)).alias("home"),
        )
    )


def _join_node_texts(keyed_texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each ``node`` to its ``text``. A Bloom filter drops most other texts before the shuffle."""
    # A materialized key has nullable fields. An implicit cast in the join would add a second shuffle.
    cast_texts = keyed_texts.withColumn(
        "key", F.col("key").cast(nodes.schema["key"].dataType)
    )
    candidates = split_by_bloom_filter(cast_texts, nodes).suspects
    return candidates.dropDuplicates(["key"]).join(nodes, "key").select("node", "text")


def _count_postings(listed: DataFrame) -> DataFrame:
    """Return postings with each shingle's node count (``n``) and smallest node (``leader``).

    A window computes both in one shuffle. The most common shingles would skew its partitions, so
    they are aggregated separately and broadcast-joined back. Counts are exact on both paths.
    """
    postings = listed.select("node", F.explode("shingles").alias("shingle"))
    aggregates = {"n": F.count("*"), "leader": F.min("node")}

    frequent_counts = (
        listed.select(F.explode("frequent").alias("shingle")).groupBy("shingle").count()
    )
    hot_shingles = frequent_counts.orderBy(F.desc("count"), "shingle").limit(
        _COMMON_SHINGLES
    )
    hot_groups = postings.join(
        F.broadcast(hot_shingles), "shingle", "left_semi"
    ).groupBy("shingle")
    hot_stats = F.broadcast(
        materialize(
            hot_groups.agg(*[agg.alias(name) for name, agg in aggregates.items()])
        )
    )

    shingle_window = Window.partitionBy("shingle")
    other_postings = postings.join(hot_stats, "shingle", "left_anti")
    counted = other_postings.withColumns(
        {name: agg.over(shingle_window) for name, agg in aggregates.items()}
    )
    return counted.unionByName(postings.join(hot_stats, "shingle"))


def _with_block_assignments(sets: DataFrame, block_weight: int) -> DataFrame:
    """Add block assignments to the sets, skipping the join where a ``home`` fits in one block."""
    home_weights = sets.groupBy("home").agg(
        F.sum(F.col("n_tokens") + SET_WEIGHT).alias("weight")
    )
    oversized, others = _bloom_split_by(
        sets, materialize(home_weights.filter(F.col("weight") > block_weight)), "home"
    )
    single_block_cols = {
        "block": F.xxhash64("home"),
        "is_visitor": F.lit(False),
        "label": F.col("node"),
    }
    split_sets = _assign_blocks(oversized, block_weight).join(oversized, "node")
    return others.withColumns(single_block_cols).unionByName(split_sets)


def _bloom_split_by(sets: DataFrame, lookup: DataFrame, name: str) -> BloomSplit:
    return split_by_bloom_filter(
        sets.withColumn("key", F.col(name)), lookup.select(F.col(name).alias("key"))
    )


def _assign_blocks(sets: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each ``home`` into blocks. If it is split, its anchor set probes every block."""
    # The set with the fewest unique shingles, and the least rare ones, matches the most other sets.
    typicality = F.struct(F.col("n_tokens") / F.col("size"), F.col("prefix")[0], "node")
    home_stats = with_group_aggregates(
        sets.select("node", "home", "n_tokens", typicality.alias("typicality")),
        ["home"],
        "node",
        weight=(F.sum, F.col("n_tokens") + SET_WEIGHT),
        anchor=(F.max, "typicality"),
    )
    num_parts = F.ceil(F.col("weight") / block_weight)
    assigned_part = F.pmod(F.xxhash64("node"), num_parts)
    is_anchor = (num_parts > 1) & (F.col("node") == F.col("anchor.node"))
    # Part -1 denotes the set's assigned block; the anchor also gets a row for each part it probes.
    part_ids = F.explode(
        F.sequence(F.lit(-1), F.when(is_anchor, num_parts - 1).otherwise(-1))
    )
    is_probe = F.col("part") >= 0
    return home_stats.withColumn("part", part_ids).select(
        F.xxhash64(
            "home", F.when(is_probe, F.col("part")).otherwise(assigned_part)
        ).alias("block"),
        is_probe.alias("is_visitor"),
        "node",
        F.col("node").alias("label"),
    )


def _find_probe_blocks(
    sets: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the other blocks where each node may match a set from a higher-ranked group."""
    postings = sets.join(groups, "node").select(
        "*",
        F.struct("weight", "label").alias("standing"),
        F.posexplode("prefix").alias("position", "token"),
    )
    token_stats = postings.groupBy("token").agg(
        F.max("standing").alias("top"),
        ((F.min("block") < F.max("block")) & (F.min("label") < F.max("label"))).alias(
            "is_open"
        ),
    )
    remaining_tokens = (
        (F.col("n_tokens") - F.col("position")).cast("long").alias("reach")
    )
    cross_block = postings.join(materialize(token_stats.filter("is_open")), "token")
    cross_block = materialize(
        cross_block.select(
            "token", "node", "size", "block", "standing", "top", remaining_tokens
        )
    )

    target_blocks = cross_block.groupBy("token", F.col("block").alias("host")).agg(
        F.max("standing").alias("host_standing"),
        F.max("reach").alias("host_reach"),
        F.min("size").alias("host_size"),
    )
    should_probe = (
        (F.col("block") != F.col("host"))
        & (F.col("standing") < F.col("host_standing"))
        & meets_threshold(
            F.least("reach", "host_reach"), F.col("size"), F.col("host_size"), threshold
        )
    )
    probes = (
        cross_block.filter("standing < top")
        .join(materialize(target_blocks), "token")
        .filter(should_probe)
    )
    return materialize(
        probes.selectExpr("host AS block", "node", "size", "standing.label").distinct()
    )


def _replicate_hot_blocks(
    groups: DataFrame, probes: DataFrame, block_weight: int
) -> DataFrame:
    """Return the members of probed blocks, replicating each block and salting its probes to limit skew."""
    probe_weight = F.sum(F.col("size") + SET_WEIGHT)
    replica_counts = materialize(
        probes.groupBy("block").agg(F.ceil(probe_weight / block_weight).alias("copies"))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    probe_salt = F.pmod(F.xxhash64("node", "block"), F.col("copies"))
    salted_indexed, salted_probes = (
        side.join(replica_counts, "block").withColumn("copy", salt)
        for side, salt in ((groups, all_salts), (probes, probe_salt))
    )
    salted_key = {"block": F.xxhash64("block", "copy")}
    return _union_block_members(
        salted_indexed.withColumns(salted_key), salted_probes.withColumns(salted_key)
    )


def _union_block_members(indexed: DataFrame, probes: DataFrame) -> DataFrame:
    indexed_members = indexed.select(
        "block", "node", "label", F.lit(False).alias("is_visitor")
    )
    return indexed_members.union(probes.select("block", "node", "label", F.lit(True)))


def _summarize_batches(
    batches: Batches, words: int, screen_below: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = compute_shingle_sets(batch["text"], words)
        yield pa.record_batch(
            {
                "key": batch["key"].take(np.arange(len(batch))),
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "n_shingles": [len(shingles) for shingles in sets],
                "screen": _concat_to_list_array(
                    [shingles[shingles < screen_below] for shingles in sets]
                ),
            }
        )


def _explode_shingles(batches: Batches, words: int) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = compute_shingle_sets(batch["text"], words)
        distinct, doc_counts = np.unique(np.concatenate(sets), return_counts=True)
        frequent = [
            shingles[
                doc_counts[distinct.searchsorted(shingles)] >= _FREQUENT_SHINGLE_DOCS
            ]
            for shingles in sets
        ]
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": _concat_to_list_array(sets),
                "frequent": _concat_to_list_array(frequent),
            }
        )


def _concat_to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(arrays), sizes_to_offsets(np.array([len(a) for a in arrays]))
    )

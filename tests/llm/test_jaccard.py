"""Tests that the prefix-tree join finds the same components as an all-pairs comparison."""

import io
import random
import re
from collections import Counter
from contextlib import redirect_stdout
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import frames, jaccard, queries
from holdfast.llm.components import find_connected_components
from holdfast.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicates,
)
from holdfast.llm.prefix_tree import OrderedSet, PrefixTree
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    nulls_last,
    generate_text,
    collect_retained_rows,
)
from tests.support import make_df


def shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(b" ".join(words[i : i + size]) for i in starts)


def brute_force_clusters(rows, size, threshold):
    sets = [shingles(text, size) for _, text in rows]
    numerator, denominator = threshold.as_integer_ratio()
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and denominator * min(len(a), len(b)) >= numerator * max(len(a), len(b)):
            overlap = len(a & b)
            if labels[i] != labels[j] and denominator * overlap >= numerator * (
                len(a) + len(b) - overlap
            ):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    by_id = sorted(
        zip(rows, labels), key=lambda pair: nulls_last(pair[0][0]), reverse=True
    )
    min_ids = {label: row[0] for row, label in by_id}
    sizes = Counter(labels)
    return to_sorted_tuples(
        (r[0], len(s), min_ids[label], sizes[label])
        for r, s, label in zip(rows, sets, labels)
    )


def generate_near_duplicates():
    """Generate texts through successive small edits, so that many pairs are near the threshold."""
    rng, texts = random.Random(3), []
    for seed, (n_variants, n_words) in enumerate(
        [(150, 70), (30, 200), *[(6, 45)] * 15, (20, 9)]
    ):
        variants = [generate_text(seed, n_words).split()]
        for _ in range(n_variants):
            words = list(rng.choice(variants[: rng.choice([1, 200])]))
            position = rng.randrange(len(words))
            inserted = rng.choices(["ka", "NU", f"w{position}"], k=rng.randint(1, 2))
            words[position : position + rng.randint(0, 1)] = inserted
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{generate_text('shared', 60)} {generate_text(-n, n % 12)}"
        for n in range(1, 40)
    ]
    return list(zip(rng.sample(range(800), len(texts)), texts))


@pytest.mark.parametrize(
    ("size", "threshold", "block_weight"),
    [(4, "0.85", 600), (5, "0.8", 2**18), (2, "0.9", 100)],
)
def test_components_match_brute_force(spark, size, threshold, block_weight):
    rows = [
        *generate_near_duplicates(),
        (801, "Two words"),
        (802, "two\tWORDS "),
        (803, "two"),
        *EDGE_CASE_ROWS,
    ]
    actual_df = find_near_duplicates(
        documents(spark, rows), size, float(threshold), block_weight
    )
    assert to_sorted_tuples(actual_df.collect()) == brute_force_clusters(
        rows, size, Fraction(threshold)
    )


def test_lists_each_similar_pair_of_distinct_sets_once(spark):
    rows = sorted(generate_near_duplicates())
    min_ids = {shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    expected = [
        (*sorted((min_ids[a], min_ids[b])), len(a & b) / len(a | b))
        for a, b in combinations(min_ids, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, [*rows, (900, None)]), block_weight=2_000
    )
    assert len(expected) > 500 and to_sorted_tuples(
        pairs_df.collect()
    ) == to_sorted_tuples(expected)
    assert dict(members_df.collect()) == {900: 900} | {
        i: min_ids[shingles(t, 5)] for i, t in rows
    }


def test_threshold_is_inclusive_and_one_row_per_component_is_kept(spark):
    words = [f"w{n}" for n in range(24)]
    full_text, at_threshold, below_threshold = (
        " ".join(words[span]) for span in np.s_[:, :20, 5:]
    )
    expected = [(1, at_threshold), (3, below_threshold), (4, "same"), (5, ""), (6, "")]
    docs = documents(spark, [(2, full_text), (4, "same"), *expected])
    assert collect_retained_rows(drop_near_duplicates(docs)) == expected


def test_empty_input_has_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir, corpus_sql):
    rows = [(row["doc_id"], row["text"]) for row in corpus_sql("FROM documents")]
    actual = queries.near_copies(spark, corpus_dir).collect()
    assert to_sorted_tuples(actual) == brute_force_clusters(rows, 4, Fraction(85, 100))


@pytest.fixture(scope="module")
def plans(large_spark):
    """Return the physical plan of each DataFrame the join stages on the large-table code path."""
    with patch.object(frames, "stage", wraps=frames.stage) as stage_spy:
        find_near_duplicates(
            documents(
                large_spark, [(1, generate_text(1, 50)), (2, generate_text(1, 51))]
            )
        )
    with redirect_stdout(io.StringIO()) as output:
        for call in stage_spy.call_args_list:
            call.args[0].explain()
    return output.getvalue().split("== Physical Plan ==")


def test_shingle_counting_uses_one_shuffle_that_excludes_common_shingles(plans):
    assert "SortMergeJoin [shingle" not in "".join(plans)
    [ordering_plan] = [plan for plan in plans if "collect_list" in plan]
    assert ordering_plan.count("Exchange hashpartitioning(shingle") == 1
    assert re.search(
        r"hashpartitioning\(shingle.*\n.*Project.*\n.*Broadcast.*LeftAnti",
        ordering_plan,
    )


def test_components_are_exact_with_edge_cases_and_capped_common_shingles(large_spark):
    rows = [*generate_near_duplicates()[-60:], *EDGE_CASE_ROWS, *EDGE_CASE_ROWS[:-3]]
    with patch.object(jaccard, "_COMMON_SHINGLES", 20):
        actual_df = find_near_duplicates(documents(large_spark, rows))
    assert to_sorted_tuples(actual_df.collect()) == brute_force_clusters(
        rows, 5, Fraction("0.8")
    )


def test_texts_are_filtered_before_their_only_shuffle(plans):
    [fetch_plan] = [plan for plan in plans if "partial_first(text" in plan]
    downstream, _, upstream = fetch_plan.partition("partial_first(text")
    assert downstream.count("Exchange") == 1
    assert "BroadcastHashJoin" in upstream


@pytest.mark.parametrize("n_pairs", [8, 40])
def test_saturated_or_skipped_filter_drops_no_text(large_spark, n_pairs):
    rows = [(n, generate_text(n // 2, 40 + n % 2)) for n in range(2 * n_pairs)]
    rows += [(100 + n, generate_text(100 + n, 40)) for n in range(40)]
    # Near duplicates with a null ID, with another text's ID, and as a fully duplicated row.
    rows += [
        (None, generate_text(0, 42)),
        (0, generate_text(1, 42)),
        rows[4],
        *EDGE_CASE_ROWS,
    ]
    actual_df = find_near_duplicates(documents(large_spark, rows))
    assert to_sorted_tuples(actual_df.collect()) == brute_force_clusters(
        rows, 5, Fraction("0.8")
    )


def test_only_sets_in_split_or_probed_blocks_are_joined_with_block_assignments(plans):
    assignment_plan, probe_plan = (
        plan for plan in plans if "MapInArrow run(block" in plan
    )
    unsplit_branch = re.search(r"Union.*?FileScan.*?\n", assignment_plan, re.DOTALL)
    assert (
        unsplit_branch
        and "tokens" in unsplit_branch[0]
        and "Exchange" not in unsplit_branch[0]
    )
    assert re.search(
        r"BroadcastHashJoin.*\n(?:(?!.*Exchange).*\n)*.*FileScan.*tokens", probe_plan
    )


SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
)


@given(
    SETS_STRATEGY,
    SETS_STRATEGY,
    st.sampled_from(["0.3", "0.6", "0.8", "1"]).map(Fraction),
)
@settings(deadline=None, database=None)
def test_prefix_tree_pruning_has_no_false_negatives(indexed, probes, threshold):
    def to_ordered_sets(sets):
        return [
            OrderedSet(np.array(sorted(tokens)), len(tokens) + n_unique)
            for tokens, n_unique in sets
        ]

    actual = PrefixTree(to_ordered_sets(indexed), threshold).similar(
        to_ordered_sets(probes)
    )
    for (a, a_unique), matches in zip(probes, actual, strict=True):
        scores = [
            Fraction(len(a & b), len(a | b) + a_unique + b_unique)
            for b, b_unique in indexed
        ]
        assert matches.tolist() == [
            i for i, score in enumerate(scores) if score >= threshold
        ]


def test_chain_and_star_graphs_resolve_to_their_smallest_node(spark):
    chain = random.Random(1).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, n) for n in range(100, 300)],
        (7, 7),
        (600, 600),
    ]
    roots = dict(
        find_connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    )
    assert roots == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(101, 300), 500], 100
    )

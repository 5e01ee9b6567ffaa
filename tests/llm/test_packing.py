"""Tests that sequence packing preserves all tokens, respects capacity and wastes little space."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from holdfast.llm.packing_plan import best_fit_decreasing, plan_sequences
from holdfast.llm.tokenizing import read_vocabulary
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    crc32,
    documents,
    to_sorted_tuples,
    encode_with_reference_tokenizer,
)
from tests.support import group_rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def expected_pieces(rows, capacity):
    all_ids = encode_with_reference_tokenizer(
        queries.PACKING_TOKENIZER, [text for _, text in rows], 0
    )
    for (doc_id, _), ids in zip(rows, all_ids):
        for piece, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece, start, end - start, crc32(ids[start:end])


def assert_well_packed(packed_rows, rows, capacity):
    pieces = [[row[name] for name in PIECE_COLUMNS] for row in packed_rows]
    assert to_sorted_tuples(pieces) == to_sorted_tuples(expected_pieces(rows, capacity))
    sequences = group_rows(packed_rows, "sequence_id")
    for sequence_rows in sequences.values():
        n_tokens = 0
        for row in sorted(sequence_rows, key=lambda row: row["offset"]):
            assert row["offset"] == n_tokens
            n_tokens += row["length"]
        assert n_tokens <= capacity
    assert (
        len(sequences)
        <= math.ceil(sum(row["length"] for row in packed_rows) / capacity) + 1
    )


def count_sequences(plan):
    return sum(pattern.sequences for pattern in plan)


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
@settings(max_examples=300, deadline=None, database=None)
def test_plan_assigns_each_piece_exactly_once(counts):
    assigned_counts = Counter()
    for pieces, n_sequences in plan_sequences(counts, 30):
        assert n_sequences > 0 and 0 < sum(pieces.elements()) <= 30
        assigned_counts.update(
            {length: count * n_sequences for length, count in pieces.items()}
        )
    assert assigned_counts == counts


@pytest.mark.parametrize(
    ("counts", "capacity"),
    [({5: 100, 4: 100, 3: 300, 2: 100}, 10), ({8: 30, 4: 90, 11: 5, 3: 15}, 20)],
)
def test_exact_pairs_and_triples_outperform_best_fit(counts, capacity):
    lower_bound = sum(length * count for length, count in counts.items()) / capacity
    assert count_sequences(plan_sequences(counts, capacity)) == lower_bound
    assert count_sequences(best_fit_decreasing(counts, capacity)) > lower_bound


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(2)
    counts = {
        n: int(rng.uniform(1, 2) * 10**7 * math.exp(-n / 700)) for n in range(1, 2049)
    }
    plan = plan_sequences(counts, 2048)
    assert len(plan) < 4 * 2048
    assert (
        count_sequences(plan)
        < 1.0001 * sum(n * count for n, count in counts.items()) / 2048
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_sequences({9: 1}, 8)


def test_packs_edge_case_rows_without_losing_tokens(spark):
    rows = EDGE_CASE_ROWS + [(n, "the same length") for n in range(200)]
    pieces_df = split_into_pieces(
        documents(spark, rows), read_vocabulary(queries.PACKING_TOKENIZER), 0, 64
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({n: F.lit(-1) for n in ("rank", "row", "offset")}), 64
    )
    packed_rows = packed_df.collect()
    assert_well_packed(packed_rows, rows, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        assert (
            crc32(sequences[row.sequence_id][row.offset :][: row.length])
            == row.ids_crc32
        )


def test_empty_input_has_no_sequences(spark):
    pieces_df = split_into_pieces(
        documents(spark, []), read_vocabulary(queries.PACKING_TOKENIZER), 0
    )
    assert pack_pieces(pieces_df).collect() == []


def test_query_packs_entire_corpus(spark, corpus_dir, corpus_sql):
    rows = [(row["doc_id"], row["text"]) for row in corpus_sql("FROM documents")]
    assert_well_packed(queries.packed_pieces(spark, corpus_dir).collect(), rows, 2048)

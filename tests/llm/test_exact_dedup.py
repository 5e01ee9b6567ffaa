"""Tests for exact deduplication and its Bloom filter pre-pass."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries, queries_sql
from holdfast.llm.bloom import DuplicateBloomFilter, split_by_bloom_filter
from holdfast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    nulls_last,
    collect_retained_rows,
)
from tests.support import assert_same_rows, collect_records

ROWS = [
    (3, "a b"),
    (2, "ab"),
    (5, "a\tb"),
    (4, "a\u00a0b"),
    (None, " ab"),
    (6, "AB"),
    *EDGE_CASE_ROWS,
]
ROWS += [(1000 + n, "one of many") for n in range(300)]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        digest = hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()
        groups[digest].append((doc_id, text))
    for members in groups.values():
        members.sort(key=lambda row: (-len(row[1] or ""), nulls_last(row[0])))
    return groups


@pytest.mark.parametrize("filter_words", [2**21, 1])
def test_groups_are_exact_regardless_of_bloom_filter_saturation(spark, filter_words):
    expected = [
        (doc_id, members[0][0], len(members), rank == 0, digest)
        for digest, members in group_duplicates(ROWS).items()
        for rank, (doc_id, _) in enumerate(members)
    ]
    actual = find_exact_duplicates(documents(spark, ROWS), filter_words).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_keeps_one_row_per_duplicate_group(any_spark):
    expected = [members[0] for members in group_duplicates(ROWS).values()]
    assert collect_retained_rows(
        drop_exact_duplicates(documents(any_spark, ROWS))
    ) == to_sorted_tuples(expected)


def test_unique_texts_stay_in_their_input_partition(spark):
    docs = spark.range(0, 4000, 1, 4).selectExpr(
        "id AS doc_id", "string(id % 3900) AS text"
    )
    rows = (
        drop_exact_duplicates(docs).select("doc_id", F.spark_partition_id()).collect()
    )
    assert sorted(doc_id for doc_id, _ in rows) == list(range(3900))
    assert (
        sum(partition_id == doc_id // 1000 for doc_id, partition_id in rows)
        > 0.98 * 3800
    )


def test_bloom_filter_split_preserves_rows_without_false_negatives(spark, large_spark):
    def check_and_count_candidates(session):
        parts = split_by_bloom_filter(
            session.range(5000).toDF("key"), session.range(200).toDF("key")
        )
        candidates, others = ([row.key for row in part.collect()] for part in parts)
        assert sorted(candidates + others) == list(range(5000)) and set(
            candidates
        ) >= set(range(200))
        return len(candidates)

    assert check_and_count_candidates(spark) < 250
    assert check_and_count_candidates(large_spark) == 5000


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    n_copies = F.when(F.col("id") < 600, F.col("id") % 6 + 2).otherwise(1)
    df = spark.range(20_000).select("id", F.explode(F.sequence(F.lit(1), n_copies)))
    marked_df = DuplicateBloomFilter(df, F.xxhash64("id")).mark(df, F.xxhash64("id"))
    flagged_ids = {row.id for row in marked_df.filter("maybe_repeated").collect()}
    assert flagged_ids >= set(range(600))
    assert len(flagged_ids) < 600 + 0.1 * 19_400


def test_empty_input_has_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert collect_retained_rows(drop_exact_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    actual = collect_records(queries.exact_copies(spark, corpus_dir))
    assert_same_rows(actual, corpus_sql(queries_sql.EXACT_DUPLICATES_SQL))

"""Tests for text statistics, likelihood-ratio scoring and the quality filter that uses both."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries, queries_sql
from holdfast.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    evaluate_quality,
    sample_reference_documents,
)
from holdfast.sources.warehouse import FolderWarehouse
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_text,
    collect_retained_rows,
)
from tests.support import assert_same_rows, evaluate, only, collect_records

NEUTRAL_MODEL = QualityModel((0.0,))


def compute_expected_stats(doc_id, text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    failed = len(words) < 20 or 100 * repeated_words > 30 * len(words)
    chars, symbols = len(b"".join(words).decode()), sum(map(data.count, b"#*$%&|<>"))
    duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        chars,
        symbols,
        duplicate_lines,
        repeated_words,
        failed,
        not failed,
        0.0,
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(4)
    repeated_phrase = "a b c d e f g h i"
    fragments = ["a ", "b ", "a\n", "\n", "<é>\t"]
    rows = [(n, "".join(rng.choices(fragments, k=3 * n))) for n in range(60)]
    rows += [
        (100 + n, f"{repeated_phrase} {generate_text(n, n)} {repeated_phrase}")
        for n in (41, 42)
    ]
    rows += [
        (119, generate_text(1, 19)),
        (120, generate_text(1, 20)),
        (121, "no " * 20_000),
        *EDGE_CASE_ROWS,
    ]
    results = evaluate_quality(documents(spark, rows), NEUTRAL_MODEL).collect()
    assert to_sorted_tuples(results) == to_sorted_tuples(
        compute_expected_stats(*row) for row in rows
    )
    kept_by_id = {row.doc_id: row.kept for row in results}
    assert [kept_by_id[doc_id] for doc_id in (119, 120, 141, 142)] == [
        False,
        True,
        False,
        True,
    ]


def test_score_is_mean_log_likelihood_ratio(spark):
    reference_df = documents(spark, [(n, "good") for n in range(6)])
    raw_df = documents(
        spark, [(n, "good") for n in range(4)] + [(n, "bad") for n in range(8)]
    )
    score = fit_quality_model(reference_df, raw_df, prior=1.0).score(F.col("text"))
    good = math.log((6 + 1) / (2 + 1))
    bad = math.log((0 + 1) / (4 + 1))
    scores = evaluate(
        spark, "text string", ["good", "bad", "good bad", "unseen", ""], score
    )
    assert scores == pytest.approx([good, bad, (good + 2 * bad) / 4, 0, 0], abs=1e-4)


def test_drops_documents_unlike_reference_corpus(spark):
    clean_rows = [(n, generate_text(n, 60)) for n in range(80)]
    # Synthetic low-quality text: the same vocabulary, deliberately corrupted with symbols.
    corrupted_rows = [
        (n, generate_text(n, 60).replace(" ", " | ")) for n in range(100, 110)
    ]
    docs = documents(
        spark, clean_rows + corrupted_rows + [(200, None), (201, "too short")]
    )
    model = fit_quality_model(documents(spark, clean_rows[:40]), docs)
    assert collect_retained_rows(drop_low_quality(docs, model)) == to_sorted_tuples(
        clean_rows
    )


def test_model_is_neutral_when_either_corpus_is_empty(spark):
    empty_df = documents(spark, [])
    non_empty_df = documents(spark, [(1, "a b")])
    for reference_df, raw_df in [(empty_df, non_empty_df), (non_empty_df, empty_df)]:
        assert set(fit_quality_model(reference_df, raw_df).log_ratios) == {0.0}
    assert evaluate_quality(empty_df, NEUTRAL_MODEL).collect() == []


def test_plan_has_no_shuffle_or_python_udf_and_computes_stats_once(
    spark, corpus_dir, capsys
):
    drop_low_quality(
        FolderWarehouse(spark, corpus_dir)["documents"], NEUTRAL_MODEL
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("array_join") == 1


def test_predicts_held_out_labels(spark, corpus_dir, corpus_sql):
    tables = FolderWarehouse(spark, corpus_dir)
    docs = tables["documents"]
    reference_df = sample_reference_documents(
        docs, tables["labels"].filter("doc_id % 2 = 0")
    )
    results = {
        r.doc_id: r
        for r in evaluate_quality(docs, fit_quality_model(reference_df, docs)).collect()
    }
    for quality in (0, 1):
        labelled = corpus_sql(
            f"FROM labels WHERE doc_id % 2 = 1 AND quality = {quality}"
        )
        predictions = [
            results[r["doc_id"]].kept
            for r in labelled
            if results[r["doc_id"]].n_words >= 20
        ]
        assert predictions.count(bool(quality)) >= 0.95 * len(predictions)


def test_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    expected = corpus_sql(queries_sql.TEXT_STATISTICS_SQL)
    actual = collect_records(queries.quality_verdicts(spark, corpus_dir))
    assert_same_rows(only(actual, *expected[0]), expected)

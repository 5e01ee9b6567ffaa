"""Tests for sentence-level toxicity detection trained on document-level labels."""

import math
import random

import pytest

from holdfast.llm import queries
from holdfast.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from holdfast.llm.toxicity_model import Sentences
from holdfast.sources.warehouse import FolderWarehouse
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_text,
    collect_retained_rows,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up words that stand in for insults.
INSULTS = ("grubnik", "snarfle", "blorgish")


def text_of(seed, n_sentences, insults=0):
    rng = random.Random(seed)
    sentences = [generate_text(f"{seed} {n}", 8) for n in range(n_sentences)]
    for index in rng.sample(range(n_sentences), insults):
        sentences[index] += f" {rng.choice(INSULTS)}"
    return ". ".join(sentences) + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text_of(n, 10, insults=2 * (n % 4 == 0))) for n in range(240)]
    labels = [(n, int(n % 4 == 0)) for n in range(240)]
    labels += [(0, 0), (1, None), (None, 1), (901, 0), (902, 1), (904, 0), (5000, 1)]
    return fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_detects_toxic_sentence_at_end_of_long_document(spark, model):
    clean_text = "😀 " + text_of("long", 1_000)
    toxic_text = f"{clean_text} Ka lo SNARFLE mi!\nPe ra."
    clean_row, toxic_row = score_toxicity(
        documents(spark, [(1, clean_text), (2, toxic_text)]), model
    ).collect()
    assert (clean_row.predicted, clean_row.offending, toxic_row.predicted) == (0, [], 1)
    assert [toxic_text[span.start : span.end] for span in toxic_row.offending] == [
        "Ka lo SNARFLE mi"
    ]


def test_document_score_is_noisy_or_of_sentence_scores(model):
    (score,), sentence_scores = model.probabilities(
        Sentences(["ka grubby. lo 3.5 mi\nsnarl? pe"])
    )
    assert len(sentence_scores) == 4
    assert score == pytest.approx(1 - math.prod(1 - sentence_scores))


def test_edge_case_rows_are_scored_and_retained(spark, model):
    scores = score_toxicity(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row.score for row in scores[:3]] == [0, 0, 0]
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "you grubnik")])
    assert collect_retained_rows(drop_toxic(docs, model)) == to_sorted_tuples(
        EDGE_CASE_ROWS
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(904, 1)], [(904, 1), (905, 0)], [(901, 1), (902, 0)]]
)
def test_scores_are_zero_with_insufficient_labels(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    untrained_model = fit_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert {row.score for row in score_toxicity(docs, untrained_model).collect()} == {0}


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores.join(FolderWarehouse(spark, data_dir)["labels"], "doc_id").collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    tables = FolderWarehouse(spark, corpus_dir)
    tables["documents"].write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label_expr = "IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    tables["labels"].selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    before, after = (
        queries.toxicity_scores(spark, str(d)) for d in (corpus_dir, tmp_path)
    )
    assert to_sorted_tuples(before.collect()) == to_sorted_tuples(after.collect())

"""Train the sentence-level toxicity model from document labels, and apply it to a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    SLICE_BYTES,
    Batches,
    to_list_array,
    map_batches,
    split_ranges_by_size,
    slice_text_batches,
)
from holdfast.llm.frames import Corpus, materialize, select_texts
from holdfast.llm.toxicity_model import Sentences, ToxicityModel, train

THRESHOLD = 0.7
MAX_DOCUMENTS_PER_CLASS = 4_000
MAX_BYTES_PER_CLASS = 16 * 1024 * 1024

_SPANS_TYPE = "array<struct<start: long, end: long, score: double>>"


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS_PER_CLASS,
    max_bytes: int = MAX_BYTES_PER_CLASS,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Training uses a hash-based sample of distinct, untruncated texts, capped per class at
    ``max_documents`` texts and ``max_bytes`` in total. Rows with a null label or id are skipped,
    and a document with conflicting labels is treated as toxic. If the sample lacks either class or
    has no discriminative features, the model scores every text as zero.
    """
    valid_labels = labels.filter(
        F.col("toxic").cast("int").isin(0, 1) & F.isnotnull("doc_id")
    )
    valid_labels = valid_labels.groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    ).agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    valid_labels = materialize(valid_labels.withColumn("ticket", F.xxhash64("doc_id")))
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    toxic, clean = (
        valid_labels.filter(condition).orderBy("ticket").limit(max_documents)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_docs = select_texts(docs).join(F.broadcast(toxic.union(clean)), "doc_id")
    by_text = sampled_docs.filter(F.octet_length("text") <= max_bytes).groupBy(
        "text", "toxic"
    )
    running_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("toxic").orderBy("ticket")
    )
    sample = by_text.agg(F.min("ticket").alias("ticket")).withColumn(
        "bytes", running_bytes
    )
    sample = sorted(
        sample.filter(F.col("bytes") <= max_bytes).collect(), key=lambda r: r.ticket
    )

    lengths = np.array([len(row.text) for row in sample])
    chunks = [
        sample[start:end]
        for start, end in split_ranges_by_size(lengths, SLICE_BYTES // 4)
    ]
    batches = [
        ([row.text for row in chunk], np.array([row.toxic for row in chunk]))
        for chunk in chunks
    ]
    n_toxic = sum(row.toxic for row in sample)
    if not 0 < n_toxic < len(sample):
        return train([])
    clean_weight = (class_counts[False] / (len(sample) - n_toxic)) / (
        class_counts[True] / n_toxic
    )
    return train(batches, clean_weight)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row's text for toxicity, without a shuffle.

    Scores depend only on the text, so duplicate rows get the same result. A null text or one with
    no words scores zero. Other columns are ignored.

    Returns ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and
    ``offending``: the ``start``, ``end`` (zero-based code point offsets, end exclusive) and
    ``score`` of each sentence that scores at least 0.5. For a text predicted toxic, ``offending``
    always includes the highest-scoring sentence.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch, sentences in _split_sentences(batches):
            scores, sentence_scores = model.probabilities(sentences)
            spans = _extract_toxic_spans(
                sentences, sentence_scores, scores >= threshold
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "offending": spans}
            )

    scored = map_batches(
        select_texts(docs),
        score_batches,
        f"doc_id long, score double, offending {_SPANS_TYPE}",
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "offending")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""

    def filter_batches(batches: Batches) -> Batches:
        for batch, sentences in _split_sentences(batches):
            scores, _ = model.probabilities(sentences)
            yield batch.filter(scores < threshold)

    corpus = Corpus(docs)
    return corpus.restore(map_batches(corpus.rows, filter_batches, corpus.rows.schema))


def _split_sentences(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Sentences]]:
    for batch in slice_text_batches(batches, SLICE_BYTES // 4):
        yield batch, Sentences([text or "" for text in batch["text"].to_pylist()])


def _extract_toxic_spans(
    sentences: Sentences, scores: np.ndarray, is_toxic: np.ndarray
) -> pa.Array:
    """Return the spans and scores of each text's flagged sentences."""
    max_scores = np.zeros(sentences.n_texts)
    np.maximum.at(max_scores, sentences.text, scores)
    thresholds = np.where(is_toxic, max_scores.clip(max=0.5), 0.5)
    flagged_idx = np.flatnonzero(scores >= thresholds[sentences.text])
    fields = [values[flagged_idx] for values in (*sentences.spans(), scores)]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end", "score"]),
        np.searchsorted(sentences.text[flagged_idx], np.arange(sentences.n_texts + 1)),
    )

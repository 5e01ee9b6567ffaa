"""Quality filtering using heuristic rules and similarity to trusted text.

Two multinomial models over hashed unigrams and bigrams are fitted, one on trusted documents and one
on the whole raw corpus. A text's score is the mean log-likelihood ratio of its n-grams: about zero
for ordinary text and clearly negative for text unlike the trusted documents. Everything runs in
Spark SQL, and evaluating a corpus requires no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import (
    NON_SPACE,
    SPACE,
    Corpus,
    sample_labelled_texts,
    let,
    select_texts,
    double_array_literal,
    text_or_empty,
)

BUCKET_BITS = 14
MAX_REFERENCE_DOCUMENTS = 20_000
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on word count, percentage of repeated words and score that a text must meet."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_score: float = -0.25


@dataclass(frozen=True)
class QualityModel:
    """The log ratio of each hash bucket's probability in trusted text to that in raw text.

    The number of buckets is a power of two.
    """

    log_ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of a text's n-grams, or zero if it has none."""
        lookup = double_array_literal(self.log_ratios)
        n_buckets = len(self.log_ratios)

        def token_log_ratio(token: Column, next_token: Column) -> Column:
            unigram_bucket, bigram_bucket = _ngram_buckets(token, next_token, n_buckets)
            return lookup[unigram_bucket] + lookup[bigram_bucket]

        def mean_log_ratio(tokens: Column) -> Column:
            ratios = F.zip_with(tokens, _shift_left(tokens, 1), token_log_ratio)
            total = F.aggregate(ratios, F.lit(0.0), lambda acc, ratio: acc + ratio)
            return total / F.greatest(2.0 * F.size(tokens), F.lit(1))

        return let(_tokens(text), mean_log_ratio)


def sample_reference_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_REFERENCE_DOCUMENTS
) -> DataFrame:
    """Hash-sample documents with a ``quality`` label of 1, up to ``max_documents`` ids."""
    return sample_labelled_texts(
        docs, labels.filter(F.col("quality") == 1), max_documents
    )


def fit_quality_model(
    trusted: DataFrame,
    raw: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    prior: float = 2.0,
) -> QualityModel:
    """Fit a quality model from the n-gram counts of all ``trusted`` and ``raw`` documents.

    Both multinomials are smoothed with the same uniform prior, equivalent to ``prior`` trusted
    n-grams per bucket, so sparse buckets are neutral. If either table has no text, all buckets are
    neutral. Only the totals of the ``2 ** bucket_bits`` buckets are collected to the driver.
    """
    labelled = select_texts(trusted).select("text", F.lit(1).alias("trusted"))
    labelled = labelled.union(select_texts(raw).select("text", F.lit(0)))
    n_buckets = 2**bucket_bits
    tokens = F.col("tokens")
    token_pairs = F.inline(F.arrays_zip(tokens, _shift_left(tokens, 1))).alias(
        "token", "following"
    )
    bigrams = labelled.withColumn("tokens", _tokens(F.col("text"))).select(
        "trusted", token_pairs
    )
    bucket_col = F.explode(
        F.array(*_ngram_buckets(F.col("token"), F.col("following"), n_buckets))
    )
    ngrams = bigrams.select("trusted", bucket_col.alias("bucket"))
    counts = (
        ngrams.groupBy("bucket")
        .agg(F.sum("trusted"), F.sum(1 - F.col("trusted")))
        .collect()
    )

    trusted_total, raw_total = (sum(row[i] for row in counts) for i in (1, 2))
    log_ratios = [0.0] * n_buckets
    for bucket, trusted_count, raw_count in counts if raw_total else ():
        expected = raw_count * trusted_total / raw_total
        log_ratios[bucket] = round(
            math.log((trusted_count + prior) / (expected + prior)), 4
        )
    return QualityModel(tuple(log_ratios))


def evaluate_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and flags from each row's text, so duplicates get the same result.

    A null, empty or blank text has zero counts and a zero score, and fails the minimum word count.
    Values exactly at a threshold pass. Other columns are ignored.

    Returns ``doc_id`` and:
        n_words, word_chars: Number of words (split on ASCII whitespace) and their total code points.
        n_symbols: Number of characters matching :data:`SYMBOLS`.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words covered by a word window that occurs at least twice.
        base_failed: Whether the text is too short or too repetitive.
        kept: Whether the text passes those rules and meets the minimum ``score``.
    """
    return _with_quality_flags(select_texts(docs), model, rules).drop("text")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter ``docs`` to the rows that pass :func:`evaluate_quality`, preserving all columns."""
    corpus = Corpus(docs)
    return corpus.restore(_with_quality_flags(corpus.rows, model, rules).filter("kept"))


def _with_quality_flags(
    df: DataFrame, model: QualityModel, rules: QualityRules
) -> DataFrame:
    text = text_or_empty()
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return F.struct(*count_cols, model.score(text).alias("score"))

    # Emit the metrics from a generator so they are computed once, however often they are referenced.
    words = F.array_remove(F.split(text, SPACE), "")
    with_metrics = df.select(
        "*", F.inline(F.transform(F.array(words), compute_metrics))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (F.col("score") >= rules.min_score)
    return with_metrics.select(
        *with_metrics.columns[:-1],
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "score",
    )


def _tokens(text: Column) -> Column:
    """Split text into words, treating each run of ASCII punctuation as a separate token."""
    spaced = F.regexp_replace(
        F.regexp_replace(text, r"\p{Cntrl}", " "), r"\p{Punct}+", " $0 "
    )
    return F.array_remove(F.split(spaced, " "), "")


def _ngram_buckets(token: Column, next_token: Column, n_buckets: int) -> list[Column]:
    """Return a token's unigram and bigram buckets. The last token is paired with an empty string."""
    ngrams = ([token], [token, F.coalesce(next_token, F.lit(""))])
    return [F.hash(*ngram).bitwiseAND(n_buckets - 1) for ngram in ngrams]


def _shift_left(values: Column, offset: int) -> Column:
    return F.slice(values, offset + 1, F.size(values))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by a window whose 64-bit hash occurs more than once."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                F.get(sorted_entries, i - 1)["hash"],
                F.get(sorted_entries, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(window)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        entries = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        starts = let(F.sort_array(entries), find_duplicate_starts)
        return F.when(
            _count_duplicates(hashes) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    return let(_window_hashes(words, window), count_from_hashes)


def _window_hashes(words: Column, window: int) -> Column:
    """Hash every sliding window by combining shorter windows' hashes, doubling the width each step."""

    def combine_shifted(hashes: Column, step: int) -> Column:
        return F.zip_with(
            hashes, _shift_left(hashes, step), lambda a, b: F.xxhash64(a, b)
        )

    hashes, width = words, 1
    while width < window:
        step = min(width, window - width)
        hashes, width = let(hashes, partial(combine_shifted, step=step)), width + step
    return F.slice(hashes, 1, F.greatest(F.size(words) - window + 1, F.lit(0)))

"""Multiple-instance toxicity model: a text is toxic if any of its sentences is.

A logistic model scores each sentence, and a noisy-OR combines the probabilities. Training needs
only text-level labels, because the gradient flows through the noisy-OR to the sentences that best
explain each label. Weights are non-negative, so benign words can't lower a toxic sentence's score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from holdfast.llm.batches import positions_within_groups, find_run_starts
from holdfast.llm.words import HashIndex, Words, combine_hashes

# Prefix features let the inflected forms of a toxic word share weights.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 9)
# Unpunctuated text is split into sentences of this many words.
MAX_SENTENCE_WORDS = 64
MAX_FEATURES = 20_000

_ASCII_TERMINATORS = [ord(char) for char in ".!?"]
_WIDE_TERMINATORS_AND_NEWLINE = [ord(char) for char in "\n。！？"]
# Feature selection thresholds: the toxic-to-clean frequency ratio and the G-test statistic.
_MIN_RATE_RATIO = 3
_MIN_G_STATISTIC = 14.0
_INITIAL_BIAS = -8.0
# Noisy-OR leak term. It accounts for dropped-out sentences, so that a toxic label isn't attributed
# to benign words. It is ramped up gradually because it would otherwise dominate early in training.
_LEAK = 0.1

LabelledBatches = Sequence[tuple[Sequence[str], np.ndarray]]


class Sentences:
    """Splits a batch of texts into sentences and extracts hashed word features."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.n_texts = len(texts)
        self._words = words = Words(texts)
        is_break = np.isin(words.points, _WIDE_TERMINATORS_AND_NEWLINE, kind="sort")
        is_break[:-1] |= np.isin(words.points[:-1], _ASCII_TERMINATORS, kind="sort") & (
            words.points[1:] <= 32
        )
        boundaries = np.searchsorted(words.starts, np.flatnonzero(is_break))
        self._opens = (
            positions_within_groups(np.diff(boundaries, prepend=0)) % MAX_SENTENCE_WORDS
            == 0
        )
        self._firsts = np.flatnonzero(self._opens)
        self.text = words.text_of(self._firsts)

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's first-word start and last-word end, as offsets into its text."""
        words = self._words
        last_word_idx = np.append(self._firsts, len(words.starts))[1:] - 1
        text_offsets = words.text_starts[self.text]
        return (
            words.starts[self._firsts] - text_offsets,
            words.ends[last_word_idx] - text_offsets,
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each sentence's words."""
        return np.add.reduceat(self._words.hashes(), self._firsts)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield feature hashes and sentence indices for unigrams, bigrams and each stem length."""
        words = self._words
        sentence_idx = np.cumsum(self._opens) - 1
        word_hashes = words.hashes()
        lengths = words.ends - words.starts
        yield word_hashes, sentence_idx
        same_sentence = ~self._opens[1:]
        yield combine_hashes(word_hashes[:-1], word_hashes[1:])[
            same_sentence
        ], sentence_idx[1:][same_sentence]
        for stem_length in STEM_LENGTHS:
            has_stem = lengths > stem_length
            yield ~words.hashes(stem_length)[has_stem], sentence_idx[has_stem]

    def occurrences(self, index: HashIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature indices of every occurrence of a feature in ``index``."""
        matches = []
        for hashes, sentence_idx in self.features():
            match_idx, feature_idx = index.find(hashes)
            matches.append(np.stack((sentence_idx[match_idx], feature_idx)))
        return tuple(np.hstack(matches))


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the bias (the logit of a featureless sentence)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxicity probabilities per text and per sentence."""
        sentence_idx, feature_idx = sentences.occurrences(HashIndex(self.features))
        logits = self.bias + np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentences.text)
        )
        hazards = np.logaddexp(0, logits)
        return _noisy_or(
            np.bincount(sentences.text, hazards, sentences.n_texts)
        ), _noisy_or(hazards)


def train(
    batches: LabelledBatches,
    clean_weight: float = 1.0,
    penalty: float = 2.0,
    dropout: float = 0.5,
    steps: int = 300,
) -> ToxicityModel:
    """Maximize the penalized likelihood of the labels with projected Adam, deterministically.

    Args:
        batches: Batches of texts, with a boolean label for each text.
        clean_weight: Weight of a clean text relative to a toxic one, to correct for sampling bias.
        penalty: L2 regularization strength, divided for each feature by its G statistic.
        dropout: Fraction of a toxic text's sentences masked at each step. Without it, one toxic
            sentence would explain the label and the others in that text would never be learned.
        steps: Number of gradient steps.
    """
    features, g_stats = _select_features(batches)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), -np.inf)
    toxic = np.concatenate([labels for _, labels in batches])
    text_idx, sentence_idx, feature_idx = _index_occurrences(
        batches, HashIndex(features)
    )

    # Featureless sentences all have the same logit, so collapse them to one weighted row per text.
    with_features, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    n_featureless = np.bincount(
        np.delete(text_idx, with_features), minlength=len(toxic)
    )
    sentence_counts = np.concatenate((np.ones(len(with_features)), n_featureless))
    text_idx = np.concatenate((text_idx[with_features], np.arange(len(toxic))))
    rng = np.random.default_rng(0)

    def compute_gradient(params: np.ndarray, leak: float) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        hazards = np.logaddexp(
            0, bias + np.bincount(sentence_idx, weights[feature_idx], len(text_idx))
        )
        hazards[toxic[text_idx] & (rng.random(len(text_idx)) < dropout)] = 0
        text_hazards = (leak + np.bincount(text_idx, sentence_counts * hazards)).clip(
            1e-12, 500
        )
        logit_grad = np.where(toxic, -1 / np.expm1(text_hazards), clean_weight)[
            text_idx
        ] * _noisy_or(hazards)
        weight_grad = np.bincount(feature_idx, logit_grad[sentence_idx], len(features))
        return np.append(
            weight_grad + penalty / g_stats * weights, sentence_counts @ logit_grad
        )

    params = np.append(np.zeros(len(features)), _INITIAL_BIAS)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(steps):
        grad = compute_gradient(params, _LEAK * (step / steps) ** 2)
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.2 * (grad**2 - second_moment)
        params -= (
            0.4 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-3)
        )
        params[:-1] = params[:-1].clip(min=0)
    is_active = params[:-1] > 0
    return ToxicityModel(features[is_active], params[:-1][is_active], float(params[-1]))


def _noisy_or(hazards: np.ndarray) -> np.ndarray:
    """Convert hazards, ``-log P(no event)``, to the probability of at least one event."""
    return np.abs(np.expm1(-hazards))


def _index_occurrences(
    batches: LabelledBatches, index: HashIndex
) -> Iterator[np.ndarray]:
    """Return global indices: the text per sentence, and the sentence and feature per occurrence."""
    parts, text_offset, sentence_offset = [], 0, 0
    for texts, _ in batches:
        sentences = Sentences(texts)
        sentence_idx, feature_idx = sentences.occurrences(index)
        parts.append(
            (sentences.text + text_offset, sentence_idx + sentence_offset, feature_idx)
        )
        text_offset += len(texts)
        sentence_offset += len(sentences.text)
    return map(np.concatenate, zip(*parts))


def _select_features(batches: LabelledBatches) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly more frequent in toxic texts, with their G statistics.

    Sentences are deduplicated first, so that repeated texts or lines don't inflate the counts.
    """
    (n_toxic, features, toxic_counts), n_clean = (
        _count_frequent_toxic_features(batches),
        0,
    )
    clean_counts = np.zeros(len(features), np.int64)
    for count, hashes in _deduplicate_sentences(batches, toxic=False):
        n_clean += count
        clean_counts += hashes.searchsorted(features, "right") - hashes.searchsorted(
            features
        )

    observed = np.array(
        [[toxic_counts, clean_counts], [n_toxic - toxic_counts, n_clean - clean_counts]]
    )
    expected = (
        observed.sum(0) * observed.sum(1, keepdims=True) / max(1, n_toxic + n_clean)
    )
    g_stats = 2 * (
        observed * np.log(observed.clip(min=1) / expected.clip(min=1e-9))
    ).sum((0, 1))
    g_stats[toxic_counts * n_clean <= _MIN_RATE_RATIO * clean_counts * n_toxic] = 0
    top_idx = np.argsort(-g_stats, kind="stable")[:MAX_FEATURES]
    selected_idx = np.sort(top_idx[g_stats[top_idx] >= _MIN_G_STATISTIC])
    return features[selected_idx], g_stats[selected_idx]


def _count_frequent_toxic_features(
    batches: LabelledBatches,
) -> tuple[int, np.ndarray, np.ndarray]:
    """Count the features that occur in at least three distinct sentences of toxic texts.

    Returns the total number of distinct sentences, the features, and each one's sentence count.
    """
    n_sentences, hash_buffer = 0, bytearray()
    for count, hashes in _deduplicate_sentences(batches, toxic=True):
        n_sentences += count
        hash_buffer += hashes.data
    sorted_hashes = np.frombuffer(hash_buffer, np.uint64)
    sorted_hashes.sort()
    repeats = sorted_hashes[2:][sorted_hashes[2:] == sorted_hashes[:-2]]
    run_starts = find_run_starts(repeats)
    return (
        n_sentences,
        repeats[run_starts],
        np.diff(run_starts, append=len(repeats)) + 2,
    )


def _deduplicate_sentences(
    batches: LabelledBatches, toxic: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each batch's count of unseen sentences with this label, and their feature hashes.

    The hashes are sorted, and each feature appears at most once per sentence.
    """
    seen = np.zeros(0, np.uint64)
    for texts, labels in batches:
        sentences = Sentences(
            [text for text, label in zip(texts, labels) if label == toxic]
        )
        n_seen = len(seen)
        seen, first_idx = np.unique(
            np.append(seen, sentences.hashes()), return_index=True
        )
        is_new = (
            np.bincount(first_idx, minlength=n_seen + len(sentences.text))[n_seen:] > 0
        )
        feature_hashes = []
        for hashes, sentence_idx in sentences.features():
            hashes = hashes[is_new[sentence_idx]]
            sentence_idx = sentence_idx[is_new[sentence_idx]]
            dedup_keys = hashes + sentence_idx.astype(np.uint64)
            order = np.argsort(dedup_keys)
            feature_hashes.append(hashes[order[find_run_starts(dedup_keys[order])]])
        yield len(seen) - n_seen, np.sort(np.concatenate(feature_hashes))

"""Detect license texts and notices in documents, and report each match's coverage and span.

Templates and documents are reduced to winnowed fingerprints of word bigrams (Schleimer, Wilkerson
and Aiken, 2003). An inverted index of the template fingerprints yields candidate positions, and a
banded word-level alignment runs only at those positions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import SLICE_BYTES, Batches, map_batches, slice_text_batches
from holdfast.llm.frames import select_texts
from holdfast.llm.license_templates import TEMPLATES, LicenseTemplate
from holdfast.llm.words import HashIndex, Words, combine_hashes

MIN_COVERAGE = 0.8
# Winnowing selects one of every two adjacent bigrams, so a shared three-word run is always detected.
MIN_TEMPLATE_WORDS = 3

# Minimum fraction of a template's fingerprints that a candidate position needs to be aligned.
_MIN_SUPPORT = 0.3
# Alignment band half-width as a fraction of the template length, with a minimum of two words.
_BAND_FRACTION = 0.2
_MATCH, _MISMATCH_OR_GAP = 2, -1

_MATCH_FIELDS = {
    "license": pa.string(),
    "form": pa.string(),
    "coverage": pa.float64(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_SCAN_SCHEMA = (
    "doc_id long, "
    "matches array<struct<license: string, form: string, coverage: double, start: long, end: long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each row's full text for licenses, ignoring case, punctuation and line breaks.

    Overlapping matches are resolved by alignment score, then coverage, then template order. Null
    or empty texts have no matches, and duplicate rows get the same result. Other columns are
    ignored. No shuffle is required.

    Returns ``doc_id``, its sorted distinct ``licenses``, the maximum ``coverage`` (0 if nothing
    matched) and the ``matches`` sorted by position. Each match has its template's ``license`` and
    ``form``, the fraction of template words covered, and ``start`` and ``end`` as zero-based code
    point offsets (end exclusive).
    """
    scan_fn = partial(
        _scan_batches, index=TemplateIndex(templates), min_coverage=min_coverage
    )
    return map_batches(select_texts(docs), scan_fn, _SCAN_SCHEMA).select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        "matches",
    )


class Alignment(NamedTuple):
    """A local alignment: its score, a bitmask of matched template words, and the text span."""

    score: int
    matched: int
    first: int
    end: int


def align(
    template: Sequence[int], text: Sequence[int], diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment with template word i within ``band`` of ``diagonal + i``."""
    template = np.asarray(template, np.uint64)
    text = np.asarray(text, np.uint64)
    scores = _band_scores(template, text, diagonal, band)
    row, column = divmod(int(scores.argmax()), scores.shape[1])
    score = int(scores[row, column])
    end = diagonal - band + row + column
    matched = first = 0
    while scores[row, column]:
        position = diagonal - band + row - 1 + column
        if template[row - 1] == text[position]:
            row -= 1
            matched, first = matched | 1 << row, position
        else:
            predecessors = ((row, column - 1), (row - 1, column + 1), (row - 1, column))
            row, column = max(predecessors, key=lambda cell: scores[cell])
    return Alignment(score, matched, first, end if score else 0)


def _band_scores(
    template: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> np.ndarray:
    """Compute the banded score matrix, where row i + 1 corresponds to template word i.

    The first row and last column remain zero.
    """
    width = 2 * band + 1
    scores = np.zeros((len(template) + 1, width + 1), np.int32)
    gaps = _MISMATCH_OR_GAP * np.arange(width)
    for i, word in enumerate(template):
        band_start = diagonal + i - band
        low = max(0, -band_start)
        high = min(width, len(text) - band_start)
        if low < high:
            match_scores = np.where(
                text[band_start + low : band_start + high] == word,
                _MATCH,
                _MISMATCH_OR_GAP,
            )
            deletion_scores = np.maximum(
                scores[i, low + 1 : high + 1] + _MISMATCH_OR_GAP, 0
            )
            best = np.maximum(scores[i, low:high] + match_scores, deletion_scores)
            scores[i + 1, low:high] = (
                np.maximum.accumulate(best - gaps[low:high]) + gaps[low:high]
            )
    return scores


def winnow(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select the lower hash of every two adjacent bigrams in a text; return positions and hashes."""
    bigrams = combine_hashes(hashes[:-1], hashes[1:])
    text_ids = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    same_text = text_ids[:-2] == text_ids[2:]
    second_is_lower = bigrams[1:] <= bigrams[:-1]
    selected = np.zeros(len(bigrams), bool)
    selected[:-1] = same_text & ~second_is_lower
    selected[1:] |= same_text & second_is_lower
    return np.flatnonzero(selected), bigrams[selected]


class TemplateIndex:
    """Template word hashes and an inverted index from fingerprint to template and position."""

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        self._templates = tuple(templates)
        self._words = [Words([t.text]).hashes().tolist() for t in templates]
        if any(len(words) < MIN_TEMPLATE_WORDS for words in self._words):
            raise ValueError(f"A template needs at least {MIN_TEMPLATE_WORDS} words")
        self._counts = [Counter(words) for words in self._words]
        required = [set(Words([t.required]).hashes().tolist()) for t in templates]
        self._required_bits = [
            sum(1 << words.index(word) for word in required_words.intersection(words))
            for words, required_words in zip(self._words, required)
        ]

        words = Words([template.text for template in templates])
        positions, fingerprints = winnow(words, words.hashes())
        order = np.argsort(fingerprints)
        self._index = HashIndex(fingerprints[order])
        self._owner = words.text_of(positions[order])
        self._place = positions[order] - words.offsets[self._owner]
        self._needed = _MIN_SUPPORT * np.bincount(self._owner)
        self._band = (
            (_BAND_FRACTION * np.diff(words.offsets)).astype(np.int64).clip(min=2)
        )

    def matches(self, texts: Sequence[str], min_coverage: float) -> list[list[tuple]]:
        """Return each text's matches as ``(license, form, coverage, start, end)`` tuples."""
        words = Words(texts)
        hashes = words.hashes()
        matches_by_text = [[] for _ in texts]
        covered = np.zeros(len(hashes), bool)
        alignments = self._alignments(words, hashes, min_coverage)
        ranked = sorted(alignments, key=lambda a: (-a[0], -a[1], *a[2:]))
        for _, coverage, template_id, text_id, first, end in ranked:
            if coverage >= min_coverage and not covered[first:end].any():
                covered[first:end] = True
                text_start = words.text_starts[text_id]
                span = int(words.starts[first] - text_start), int(
                    words.ends[end - 1] - text_start
                )
                name, form, *_ = self._templates[template_id]
                matches_by_text[text_id].append((name, form, coverage, *span))
        return [
            sorted(matches, key=lambda match: match[3]) for matches in matches_by_text
        ]

    def _alignments(
        self, words: Words, hashes: np.ndarray, min_coverage: float
    ) -> Iterator[tuple]:
        """Yield the score, coverage, template id, text id and word span of each aligned candidate."""
        seen = set()
        for template_id, text_id, diagonal in self._candidates(words, hashes):
            if (template_id, text_id, diagonal) in seen:
                continue
            template_words, band = self._words[template_id], int(
                self._band[template_id]
            )
            seen.update(
                (template_id, text_id, diagonal + d)
                for d in range(-(band // 2), band // 2 + 1)
            )
            low = max(diagonal - band, int(words.offsets[text_id]))
            high = min(
                diagonal + len(template_words) + band, int(words.offsets[text_id + 1])
            )
            # Common bigrams make ordinary prose a candidate for long templates. The number of shared
            # words is an upper bound on coverage, so use it to prune before aligning.
            shared = Counter(hashes[low:high].tolist()) & self._counts[template_id]
            if shared.total() / len(template_words) < min_coverage:
                continue
            best = align(template_words, hashes[low:high], diagonal - low, band)
            if best.matched and not self._required_bits[template_id] & ~best.matched:
                coverage = best.matched.bit_count() / len(template_words)
                yield best.score, coverage, template_id, text_id, low + best.first, low + best.end

    def _candidates(self, words: Words, hashes: np.ndarray) -> list[list[int]]:
        """Return ``[template id, text id, start word]`` candidates in descending order of support."""
        positions, fingerprints = winnow(words, hashes)
        hits, entries = self._index.find(fingerprints)
        template_ids = self._owner[entries]
        diagonals = positions[hits] - self._place[entries]
        keys = (template_ids << 40) + diagonals
        bands = self._band[template_ids]
        sorted_keys = np.sort(keys)
        support = sorted_keys.searchsorted(
            keys + bands, "right"
        ) - sorted_keys.searchsorted(keys - bands)
        candidates = np.column_stack(
            (template_ids, words.text_of(positions[hits]), diagonals)
        )
        has_support = support >= self._needed[template_ids]
        return candidates[has_support][
            np.argsort(-support[has_support], kind="stable")
        ].tolist()


def _scan_batches(
    batches: Batches, index: TemplateIndex, min_coverage: float
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, SLICE_BYTES // 4):
        matches_by_text = index.matches(batch["text"].to_pylist(), min_coverage)
        matches = pa.array(matches_by_text, pa.list_(pa.struct(_MATCH_FIELDS)))
        yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

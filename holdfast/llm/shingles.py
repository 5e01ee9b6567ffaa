"""Compute the word shingles of texts as sorted arrays of distinct hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from holdfast.llm.batches import (
    sizes_to_offsets,
    positions_within_groups,
    find_run_starts,
)
from holdfast.llm.words import combine_hashes

# Leaves spare bits in a long for a frequency class. The probability of a hash collision among
# the shingles of two 1000-word texts is below 1e-11.
HASH_BITS = 58


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``size`` words
    produces one shingle, and a blank text produces none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    non_blank = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    word_lists = pc.ascii_split_whitespace(non_blank)
    n_words = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.insert(
        word_hashes[words.indices.to_numpy()], np.repeat(np.cumsum(n_words), size), 0
    )
    window_hashes = padded[: len(padded) - size]
    for shift in range(1, size):
        window_hashes = combine_hashes(
            window_hashes, padded[shift : shift + len(window_hashes)]
        )

    counts = np.maximum(n_words - size + 1, n_words > 0)
    starts = np.repeat(
        sizes_to_offsets(n_words + size)[:-1], counts
    ) + positions_within_groups(counts)
    hashes = (window_hashes[starts] >> np.uint64(64 - HASH_BITS)).view(np.int64)
    sorted_shingles = (
        np.sort(hashes[start:end])
        for start, end in pairwise(sizes_to_offsets(counts).tolist())
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]

"""Bloom filters, built from SQL aggregates, that exclude most rows of a corpus from a shuffle.

Each hash sets four bits of one 64-bit word. The table of words is broadcast and is capped to fit
``spark.holdfast.broadcastBytes``. A more saturated filter has more false positives but never false
negatives, so the filter size doesn't affect results.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.frames import materialize
from holdfast.session import get_broadcast_threshold

_BITS_PER_HASH = 4
_ROWS_PER_WORD = 2
# 8 bytes for the word and 8 for its index.
_WORD_BYTES = 16
# With more keys per word, the false positive rate would exceed 50%.
_MAX_KEYS_PER_WORD = 30


class DuplicateBloomFilter:
    """Two-pass duplicate hash detector: the constructor builds the filter, :meth:`mark` probes it.

    Only bits that may have been set more than once are kept, so a duplicate hash always passes and
    a unique one rarely does. The filter is then folded into at most ``max_words`` words.
    """

    def __init__(
        self, staged_df: DataFrame, value: Column, max_words: int | None = None
    ) -> None:
        self._words = max(1, staged_df.count() // _ROWS_PER_WORD)
        self._max_words = max_words or _max_broadcast_words(staged_df.sparkSession)
        masks_df = staged_df.select(
            _word(value, self._words).alias("word"), _bits(value).alias("bits")
        )
        words_df = masks_df.groupBy("word").agg(
            F.bit_or("bits").alias("seen"),
            F.bit_xor("bits").alias("odd"),
            F.sum(F.bit_count("bits")).alias("hits"),
        )
        # If the bits set an even number of times account for all extra hits, no other bit was set
        # more than once. Otherwise, any set bit in the word may have been.
        even_bits = F.col("seen").bitwiseXOR(F.col("odd"))
        is_exact = F.col("hits") == F.bit_count("seen") + F.bit_count(even_bits)
        repeated_df = words_df.withColumn(
            "twice", F.when(is_exact, even_bits).otherwise(F.col("seen"))
        )
        word_index = F.col("word") % self._max_words
        self._table = _build_filter_table(
            repeated_df.filter("twice != 0"), word_index, F.col("twice")
        )

    def mark(self, df: DataFrame, value: Column) -> DataFrame:
        """Add a ``maybe_repeated`` flag for the hash ``value``, without shuffling ``df``."""
        word_index = _word(value, self._words) % self._max_words
        return _probe(df, self._table, word_index, _bits(value), "maybe_repeated")


class BloomSplit(NamedTuple):
    """Rows split into possible key matches (``suspects``) and definite non-matches (``others``)."""

    suspects: DataFrame
    others: DataFrame


def split_by_bloom_filter(df: DataFrame, keys_df: DataFrame) -> BloomSplit:
    """Split ``df``, without shuffling it, by whether each row's ``key`` may be in ``keys_df``.

    Only the possible matches then need to be joined with ``keys_df``. If there are too many keys
    for the filter to justify scanning ``df`` twice, every row is returned as a possible match.
    """
    n_keys = keys_df.count()
    n_words = min(n_keys // _ROWS_PER_WORD + 1, _max_broadcast_words(df.sparkSession))
    if n_keys > n_words * _MAX_KEYS_PER_WORD:
        return BloomSplit(df, df.filter(F.lit(False)))
    key_hash = F.xxhash64("key")
    word_index = _word(key_hash, n_words)
    mask = _bits(key_hash)
    flagged_df = _probe(
        df, _build_filter_table(keys_df, word_index, mask), word_index, mask, "_passes"
    )
    return BloomSplit(
        *(
            flagged_df.filter(cond).drop("_passes")
            for cond in ("_passes", "NOT _passes")
        )
    )


def _max_broadcast_words(spark: SparkSession) -> int:
    return max(1, get_broadcast_threshold(spark) // _WORD_BYTES)


def _build_filter_table(df: DataFrame, word_index: Column, mask: Column) -> DataFrame:
    return materialize(
        df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )


def _probe(
    df: DataFrame, filter_df: DataFrame, word_index: Column, mask: Column, flag_col: str
) -> DataFrame:
    joined_df = df.join(F.broadcast(filter_df), word_index == F.col("_word"), "left")
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.withColumn(flag_col, might_contain).drop("_word", "_bits")


def _word(value: Column, words: int) -> Column:
    return F.shiftrightunsigned(value, 6 * _BITS_PER_HASH) % words


def _bits(value: Column) -> Column:
    positions = [
        F.shiftright(value, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_HASH)
    ]
    one = F.lit(1).cast("long")
    masks = [F.call_function("shiftleft", one, position) for position in positions]
    return reduce(lambda left, right: left.bitwiseOR(right), masks)

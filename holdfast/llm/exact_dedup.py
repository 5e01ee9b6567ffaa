"""Exact deduplication that shuffles only the rows a Bloom filter flags as possible duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.bloom import DuplicateBloomFilter
from holdfast.llm.frames import (
    SPACE,
    document_key,
    materialize,
    select_texts,
    with_group_aggregates,
)
from holdfast.llm.survivors import select_retained_documents


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int | None = None
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace.

    Each group retains the row with the most code points, breaking ties by smallest id (nulls
    last). Null, empty and blank texts form one group. Identical rows all count towards the group
    size, and only one of them is retained. Other columns are ignored. ``max_filter_words`` caps the
    Bloom filter size, by default at the session's broadcast threshold; it never affects the result.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the retained row),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without whitespace).
    """
    return _group_duplicates(docs, max_filter_words).select(
        "claim.key.doc_id",
        F.col("best.key.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int | None = None
) -> DataFrame:
    """Return the rows of ``docs`` retained by :func:`find_exact_duplicates`, with all columns.

    Texts without duplicates pass directly from the scan to the output.
    """
    duplicates_df = _group_duplicates(docs, max_filter_words).filter("group_size > 1")
    return select_retained_documents(docs, duplicates_df.select("claim.key", "kept"))


def _group_duplicates(docs: DataFrame, max_filter_words: int | None) -> DataFrame:
    # The row with the smallest sort key is retained. Materializing the table keeps the row ids,
    # which are the final tiebreaker, stable across reads.
    sort_key = F.struct(
        (-F.length("text")).alias("shortness"),
        document_key().alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    digest = F.unhex(F.sha2(F.regexp_replace("text", f"{SPACE}+", ""), 256))
    digests_df = materialize(
        select_texts(docs).select(digest.alias("digest"), sort_key.alias("claim"))
    )

    short_hash = F.xxhash64("digest")
    flagged_df = DuplicateBloomFilter(digests_df, short_hash, max_filter_words).mark(
        digests_df, short_hash
    )
    unique_df = flagged_df.filter("NOT maybe_repeated").withColumns(
        {"best": F.col("claim"), "group_size": F.lit(1).cast("long")}
    )
    candidates_df = with_group_aggregates(
        flagged_df.filter("maybe_repeated"),
        ["digest"],
        "claim.row",
        best=(F.min, "claim"),
        group_size=(F.sum, F.lit(1)),
    )
    return unique_df.unionByName(candidates_df).withColumn(
        "kept", F.col("claim.row") == F.col("best.row")
    )

"""Deduplicate runs of lines across a corpus using content-defined chunking.

A rolling hash is computed over the hashes of a text's non-blank lines, and a chunk ends at each
strict local minimum. Boundaries therefore depend only on a few nearby lines, so a duplicated block
is chunked the same way at any position, except near its ends. Chunks have three non-blank lines on
average and at least two. Blank lines belong to the preceding chunk, or to the first if none exists.

Content-defined chunks miss short blocks and the ends of long ones. To catch these, the shortest
passage (a run of whole lines with more than ``passage_words`` words) starting at each line and the
shortest ending at each line are also chunks. Together they cover every word of a duplicated
passage, regardless of its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.bloom import DuplicateBloomFilter
from holdfast.llm.frames import (
    NON_SPACE,
    SPACE,
    Corpus,
    document_key,
    one_based_indexes,
    let,
    materialize,
    select_texts,
    text_or_empty,
)

WINDOW_LINES = 2
PASSAGE_WORDS = 50


def find_repeated_chunks(
    docs: DataFrame,
    window: int = WINDOW_LINES,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Remove all but the first occurrence of every chunk, and report what was removed.

    Chunks are compared byte for byte; hashes are only used to select candidates. Occurrences are
    ordered by id (nulls last), then line number. A chunk needs two non-blank lines, so a single
    heading or footer is kept. Null and empty texts have no lines. Rows with the same id and text
    are treated as one document and get the same result. Other columns are ignored.

    Chunks may overlap, and a line is removed if any chunk containing it occurred earlier. A
    periodic passage may thus shrink to one period, but a line's first occurrence is always kept.

    Args:
        docs: The input documents.
        window: Rolling hash window size, in lines.
        passage_words: A duplicated run of whole lines with more than this many words loses all its
            words, even if it is a single line. ``None`` uses only content-defined chunks.

    Returns:
        One row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` before removal and
        ``removed_lines``, numbered from 1.
    """
    deduplicated = _with_deduplicated_text(select_texts(docs), window, passage_words)
    n_lines = (
        F.when(F.col("text") == "", 0).otherwise(F.size(_split_lines())).cast("long")
    )
    return deduplicated.select(
        "doc_id", F.col("rest").alias("text"), n_lines.alias("n_lines"), "removed_lines"
    )


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = WINDOW_LINES,
    passage_words: int | None = PASSAGE_WORDS,
    length_column: str | None = None,
) -> DataFrame:
    """Deduplicate texts as in :func:`find_repeated_chunks`, preserving all other columns.

    Documents that lose every word are dropped. Documents with no removed lines are unchanged, even
    if their text is null. For the rest, ``length_column``, if present, is set to the new length in
    code points.
    """
    corpus = Corpus(docs)
    is_unchanged = F.size("removed_lines") == 0
    updates = {"text": F.col("rest")}
    for name in corpus.aliases(length_column):
        length = F.length("rest").cast(corpus.rows.schema[name].dataType)
        updates[name] = F.when(is_unchanged, F.col(name)).otherwise(length)
    deduplicated = _with_deduplicated_text(corpus.rows, window, passage_words)
    retained = deduplicated.filter(is_unchanged | F.col("rest").rlike(NON_SPACE))
    return corpus.restore(retained.withColumns(updates))


def extract_line_chunks(
    docs: DataFrame,
    window: int = WINDOW_LINES,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Return one row per removable chunk: document ``key``, ``first``/``last`` line and ``chunk``."""
    if not 1 <= window < 64:
        raise ValueError("The window must cover 1 to 63 lines")
    chunks = let(
        _split_lines(), lambda lines: _build_chunks(lines, window, passage_words)
    )
    keyed = select_texts(docs).select(
        F.explode(F.array(document_key())).alias("key"), "text"
    )
    return keyed.select("key", F.inline(chunks))


def _with_deduplicated_text(
    df: DataFrame, window: int, passage_words: int | None
) -> DataFrame:
    """Add the columns ``removed_lines`` and ``rest``, the text without those lines."""
    chunks = extract_line_chunks(df, window, passage_words).withColumn(
        "hash", F.xxhash64("chunk")
    )
    bloom_filter = DuplicateBloomFilter(
        materialize(chunks.select("hash")), F.col("hash")
    )
    candidates = materialize(
        bloom_filter.mark(chunks, F.col("hash")).filter("maybe_repeated")
    )

    # Avoid skew: partial aggregation reduces a frequent chunk to one row per task, and the chunk
    # is never used as a join key.
    position_cols = ["key", "first", "last"]
    originals = candidates.groupBy("hash", "chunk").agg(
        F.min(F.struct(*position_cols)).alias("place")
    )
    duplicates = candidates.select(*position_cols).join(
        originals.select("place.*"), position_cols, "left_anti"
    )
    line_numbers = F.flatten(F.collect_set(F.sequence("first", "last")))
    removals = duplicates.groupBy("key").agg(
        F.sort_array(F.array_distinct(line_numbers)).alias("removed")
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(one_based_indexes(F.size(lines)), F.col("removed"))
        return F.array_join(F.transform(remaining, lambda n: lines[n - 1]), "\n")

    # Materializing the removals frees the chunks' shuffle files before the texts are shuffled. Don't
    # broadcast them: they grow with the corpus and take far more memory than their file size suggests.
    materialized_removals = materialize(removals).hint("merge")
    joined = df.withColumn("key", document_key()).join(
        materialized_removals, "key", "left"
    )
    return joined.withColumns(
        {
            "rest": F.when(F.isnull("removed"), F.col("text")).otherwise(
                let(_split_lines(), join_remaining_lines)
            ),
            "removed_lines": F.coalesce("removed", F.array().cast("array<int>")),
        }
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _build_chunks(lines: Column, window: int, passage_words: int | None) -> Column:
    def build_chunk(span: Column) -> Column:
        first, last = _unpack_span(span)
        text = F.array_join(F.slice(lines, first, last - first + 1), "\n")
        return F.struct(first.alias("first"), last.alias("last"), text.alias("chunk"))

    spans = _content_defined_spans(lines, window)
    if passage_words is not None:
        # Deduplicate spans, or the Bloom filter would flag a span listed twice as a duplicate chunk.
        spans = F.array_distinct(F.concat(spans, _passage_spans(lines, passage_words)))
    return F.transform(spans, build_chunk)


def _pack_span(first: Column, last: Column) -> Column:
    """Pack two line numbers into a long, since ``array_distinct`` is quadratic on structs."""
    return F.shiftleft(first.cast("long"), 32) + last


def _unpack_span(span: Column) -> tuple[Column, Column]:
    return F.shiftright(span, 32).cast("int"), span.bitwiseAND(2**32 - 1).cast("int")


def _content_defined_spans(lines: Column, window: int) -> Column:
    """Split lines into spans by rolling hash. Fewer than two non-blank lines yield no spans."""

    def find_chunk_ends(non_blank: Column) -> Column:
        def get_last_line(end: Column) -> Column:
            return F.coalesce(F.get(non_blank, end) - 1, F.size(lines))

        rolling = _rolling_hashes(
            F.transform(non_blank, lambda n: lines[n - 1]), window
        )
        ends = F.transform(let(rolling, _chunk_boundaries), get_last_line)
        return F.when(F.size(non_blank) >= 2, ends).otherwise(
            F.array().cast("array<int>")
        )

    def build_spans(ends: Column) -> Column:
        previous_ends = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
        return F.zip_with(
            previous_ends, ends, lambda previous, last: _pack_span(previous + 1, last)
        )

    line_numbers = F.filter(
        one_based_indexes(F.size(lines)), lambda n: lines[n - 1].rlike(NON_SPACE)
    )
    return let(let(line_numbers, find_chunk_ends), build_spans)


def _passage_spans(lines: Column, words: int) -> Column:
    """Return the shortest spans with more than ``words`` words that start or end at each line."""

    def repeat_line_number(line: Column, index: Column) -> Column:
        word_count = F.regexp_count(line, F.lit(f"{NON_SPACE}++"))
        return F.array_repeat(index + 1, F.least(word_count, F.lit(words + 1)))

    def build_spans(word_to_line: Column) -> Column:
        def is_line_start(position: Column) -> Column:
            return ~F.get(word_to_line, position - 1).eqNullSafe(
                F.get(word_to_line, position - 2)
            )

        positions = one_based_indexes(F.size(word_to_line) - words)
        starts = F.filter(
            positions, lambda n: is_line_start(n) | is_line_start(n + (words + 1))
        )
        return F.transform(
            starts,
            lambda n: _pack_span(word_to_line[n - 1], word_to_line[n - 1 + words]),
        )

    return let(F.flatten(F.transform(lines, repeat_line_number)), build_spans)


def _rolling_hashes(lines: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the last ``window`` line hashes at each line."""

    def hash_window(hashes: Column, index: Column) -> Column:
        value = hashes[index]
        for lag in range(1, window):
            lagged = F.coalesce(F.get(hashes, index - lag), F.lit(0))
            rotated = F.shiftleft(lagged, lag).bitwiseOR(
                F.shiftrightunsigned(lagged, 64 - lag)
            )
            value = value.bitwiseXOR(rotated)
        return value

    line_hashes = F.transform(lines, lambda line: F.xxhash64(line))
    return let(
        line_hashes,
        lambda hashes: F.transform(hashes, lambda _, i: hash_window(hashes, i)),
    )


def _chunk_boundaries(rolling: Column) -> Column:
    """Return the lines where the rolling hash has a local minimum, plus the last line."""
    interior = F.transform(one_based_indexes(F.size(rolling) - 3), lambda n: n + 1)
    minima = F.filter(
        interior, lambda n: rolling[n - 1] < F.least(rolling[n - 2], rolling[n])
    )
    return F.array_append(minima, F.size(rolling))

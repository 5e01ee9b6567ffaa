"""Tests for content-defined chunking of lines and chunk-level deduplication."""

from unittest.mock import patch

from pyspark.sql import functions as F

from holdfast.llm import line_dedup, queries
from holdfast.llm.line_dedup import find_repeated_chunks, remove_repeated_chunks
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    nulls_last,
    generate_text,
    collect_retained_rows,
)
from tests.support import evaluate, make_df


def lines(seed, count):
    return [generate_text(f"{seed} {n}", 6) for n in range(count)]


def find_shortest_passages(doc_lines):
    """Yield the shortest spans of over 50 words, forward and backward from each non-blank line."""
    word_counts = [len(line.encode().split()) for line in doc_lines]
    for start in (i for i, count in enumerate(word_counts) if count):
        for indices in (range(start, len(doc_lines)), range(start, -1, -1)):
            n_words = 0
            for i in indices:
                n_words += word_counts[i]
                if n_words > 50:
                    yield min(start, i), max(start, i) + 1
                    break


def brute_force_dedup(spark, rows, with_passages=True):
    """Chunk each text in pure Python and remove chunks that duplicate an earlier one."""
    distinct_lines = list(
        {line for _, text in rows for line in (text or "").split("\n")}
    )
    hashes = dict(
        zip(
            distinct_lines,
            evaluate(spark, "line string", distinct_lines, F.xxhash64("line")),
        )
    )
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last(row[0])):
        doc_lines = text.split("\n") if text else []
        non_blank = [i for i, line in enumerate(doc_lines) if line.encode().split()]
        line_hashes = [hashes[doc_lines[i]] % 2**64 for i in non_blank]
        rolling = [
            h ^ (prev << 1 | prev >> 63) % 2**64 ^ 2**63
            for prev, h in zip([0, *line_hashes], line_hashes)
        ]
        interior = range(1, len(non_blank) - 2)
        boundaries = [
            non_blank[i + 1]
            for i in interior
            if rolling[i] < min(rolling[i - 1], rolling[i + 1])
        ]
        spans = (
            zip([0, *boundaries], [*boundaries, len(doc_lines)])
            if len(non_blank) > 1
            else []
        )
        passages = find_shortest_passages(doc_lines) if with_passages else []
        removed = set()
        for start, end in sorted({*spans, *passages}):
            if tuple(doc_lines[start:end]) in seen:
                removed.update(range(start + 1, end + 1))
            seen.add(tuple(doc_lines[start:end]))
        deduped_text = "\n".join(
            line for n, line in enumerate(doc_lines, 1) if n not in removed
        )
        results[doc_id, text] = (doc_id, deduped_text, len(doc_lines), sorted(removed))
    return to_sorted_tuples(results[row] for row in rows)


def test_removes_shared_block_at_any_offset(spark):
    block = lines("block", 40)
    rows = [
        (n, "\n".join(lines(n, n) + block + lines(-n, 3))) for n in range(1, 9)
    ] + EDGE_CASE_ROWS
    actual = find_repeated_chunks(documents(spark, rows)).collect()
    assert to_sorted_tuples(actual) == brute_force_dedup(spark, rows)
    removed = {row.doc_id: set(row.removed_lines) for row in actual}
    assert not removed[1]
    for n in range(2, 9):
        assert len(removed[n]) >= 30 and removed[n] <= set(range(n + 1, n + 41))


def test_removes_entire_multiline_passage_in_different_contexts(spark):
    layouts = [[50 // count + 1] * count for count in range(2, 9)]
    layouts += [
        [50, 1],
        [1, 50],
        [30, 30, 10],
        [2, 60, 3],
        [1, 2, 45, 45, 2, 1],
        [1] * 51,
    ]
    rows, expected = [], {}
    for layout in layouts:
        block = [
            generate_text(f"{layout} {n}", n_words) for n, n_words in enumerate(layout)
        ]
        for offset in range(5):
            n = len(rows)
            rows.append(
                (n, "\n".join(lines(n, offset) + block + lines(f"end {n}", 4 - offset)))
            )
            expected[n] = (
                list(range(offset + 1, offset + len(block) + 1)) if offset else []
            )
    actual = find_repeated_chunks(documents(spark, rows)).collect()
    assert {row.doc_id: row.removed_lines for row in actual} == expected


def test_deduplicates_passages_within_a_document(spark):
    block = [generate_text(n, 20) for n in range(3)]
    rows = [
        (1, "\n".join(["a", *block, "b", *block, "c"])),
        (2, "\n".join(lines("loop", 2) * 30)),
    ]
    retained_rows = collect_retained_rows(
        remove_repeated_chunks(documents(spark, rows))
    )
    assert retained_rows == [
        (1, "\n".join(["a", *block, "b", "c"])),
        (2, "\n".join(lines("loop", 2))),
    ]


def test_detects_duplicates_across_blank_lines(spark):
    rows = []
    for separator in ("\n\n", "\n\n\n", "\r\n \t\r\n"):
        block = [generate_text(f"{separator} {n}", 30) for n in range(100)]
        for n in (len(rows), len(rows) + 1):
            rows.append(
                (
                    n,
                    separator
                    + separator.join(lines(n, 2) + block + lines(f"end {n}", 2))
                    + separator,
                )
            )
    docs = documents(spark, rows)
    with_passages = find_repeated_chunks(docs).collect()
    assert to_sorted_tuples(with_passages) == brute_force_dedup(spark, rows)
    hash_only = find_repeated_chunks(docs, passage_words=None).collect()
    assert to_sorted_tuples(hash_only) == brute_force_dedup(
        spark, rows, with_passages=False
    )
    removed = {row.doc_id: row.removed_lines for row in with_passages}
    removed_by_hash = {row.doc_id: row.removed_lines for row in hash_only}
    for n, text in rows[1::2]:
        non_blank = [i for i, line in enumerate(text.split("\n"), 1) if line.strip()]
        assert [i for i in non_blank if i in removed[n]] == non_blank[
            2:102
        ] and not removed[n - 1]
        assert removed_by_hash[n] == list(
            range(removed_by_hash[n][0], removed_by_hash[n][-1] + 1)
        )


def test_removes_duplicates_and_long_passages_but_keeps_single_line_footer(spark):
    original = "\n".join(lines("a", 7))
    passage = generate_text("passage", 51)
    footer = generate_text("footer", 50)
    unchanged_rows = [
        (1, original),
        (3, f"x\n{passage}"),
        (5, f"p\n{footer}"),
        (6, f"q\n{footer}"),
    ]
    unchanged_rows += [(7, "\n\nend\n"), (8, "\n\nend\n"), *EDGE_CASE_ROWS]
    rows = [*unchanged_rows, (2, original), (None, original), (4, f"y\n{passage}\nz")]
    retained_rows = collect_retained_rows(
        remove_repeated_chunks(documents(spark, rows))
    )
    assert retained_rows == to_sorted_tuples([*unchanged_rows, (4, "y\nz")])


def test_saturated_bloom_filter_does_not_change_results(spark, large_spark):
    rows = [(n, "\n".join(lines(n % 50, 4))) for n in range(120)] + EDGE_CASE_ROWS
    actual = find_repeated_chunks(documents(large_spark, rows)).collect()
    assert to_sorted_tuples(actual) == brute_force_dedup(spark, rows)


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    original_hash = F.xxhash64

    def colliding_hash(*columns):
        return (
            F.lit(7).cast("long")
            if str(columns) == "('chunk',)"
            else original_hash(*columns)
        )

    rows = [(1, "a\nb"), (2, "a\nB"), (3, "a\nb")]
    with patch.object(line_dedup.F, "xxhash64", colliding_hash):
        assert (
            collect_retained_rows(remove_repeated_chunks(documents(spark, rows)))
            == rows[:2]
        )


def test_updates_length_column_when_text_changes(spark):
    passage = generate_text("passage", 60)
    rows = [(1, passage, None), (2, f"é\n{passage}", 999)]
    docs = make_df(spark, "doc_id bigint, text string, n_chars bigint", rows)
    deduped_df = remove_repeated_chunks(docs, length_column="n_chars")
    assert (deduped_df.dtypes, to_sorted_tuples(deduped_df.collect())) == (
        docs.dtypes,
        [rows[0], (2, "é", 1)],
    )


def test_empty_input_has_no_chunks(spark):
    assert find_repeated_chunks(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir, corpus_sql):
    rows = [(row["doc_id"], row["text"]) for row in corpus_sql("FROM documents")]
    actual = queries.deduplicated_lines(spark, corpus_dir).collect()
    assert to_sorted_tuples(actual) == brute_force_dedup(spark, rows)
    assert any(row.removed_lines for row in actual)

"""Round-trip and random-access tests for token files and the token store."""

import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import queries
from holdfast.llm.token_file import TokenFileReader, write_token_file
from holdfast.llm.token_store import TokenStore
from holdfast.llm.tokenizing import read_vocabulary
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    crc32,
    documents,
    to_sorted_tuples,
    encode_with_reference_tokenizer,
    nulls_last,
)


class CountingSource:
    def __init__(self, content):
        self.content, self.bytes_read = content, 0

    def read_at(self, size, offset):
        self.bytes_read += size
        return self.content[offset : offset + size]


def make_token_file(ids):
    sink = io.BytesIO()
    write_token_file(sink, pa.array([7]), np.array([len(ids)]), np.array_split(ids, 3))
    return CountingSource(sink.getvalue())


def test_random_access_reads_bounded_number_of_bytes():
    rng = np.random.default_rng(1)
    ids = rng.permutation(
        np.concatenate([np.arange(70_000), rng.zipf(1.3, 400_000) % 70_000])
    )
    source = make_token_file(ids)
    reader = TokenFileReader(source)
    assert (reader.read(0, len(ids)) == ids).all()
    assert (reader.read(511, 1_000) == ids[511:1_511]).all()
    for position in [
        0,
        511,
        512,
        len(ids) - 1,
        *rng.integers(len(ids), size=500).tolist(),
    ]:
        source.bytes_read = 0
        assert reader.read(position).tolist() == [ids[position]]
        assert source.bytes_read <= 3 * (1 + 64 + 8)
    with pytest.raises(IndexError):
        reader.read(len(ids))


def test_frequent_tokens_compress_to_about_one_byte():
    ids = 49_000 - np.random.default_rng(1).zipf(1.5, 100_000) % 49_000
    assert len(make_token_file(ids).content) < 1.4 * len(ids)


def test_rejects_invalid_file_format():
    with pytest.raises(ValueError, match="Not a token file"):
        TokenFileReader(CountingSource(bytes(100)))


def test_edge_case_rows_are_stored_in_order_and_readable_by_position(
    any_spark, tmp_path
):
    store = TokenStore(any_spark, tmp_path)
    tokenizer = read_vocabulary(queries.STORE_TOKENIZER)
    store.write(
        documents(any_spark, EDGE_CASE_ROWS), tokenizer, end_id=2, file_tokens=50
    )
    # Simulate an orphaned file from a task attempt that failed mid-write.
    (tmp_path / "tokens-00000000-000000-lost.dac").write_bytes(b"HDAC")

    stored_rows = store.documents().orderBy("start").collect()
    expected_ids = encode_with_reference_tokenizer(
        queries.STORE_TOKENIZER, [text for _, text in EDGE_CASE_ROWS], 2
    )
    doc_ids = [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in stored_rows
    ) == to_sorted_tuples(zip(doc_ids, expected_ids))
    assert [row.doc_id for row in stored_rows] == sorted(doc_ids, key=nulls_last)
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert store.manifest().count() > 3

    corpus = [token for row in stored_rows for token in row.ids]
    positions = any_spark.range(-13, len(corpus) + 99, 13).toDF("position")
    assert dict(store.tokens_at(positions).collect()) == dict(
        list(enumerate(corpus))[::13]
    )
    with pytest.raises(FileExistsError):
        store.write(documents(any_spark, EDGE_CASE_ROWS), tokenizer, end_id=2)


def test_empty_input_produces_empty_store(spark, tmp_path):
    store = TokenStore(spark, tmp_path)
    store.write(
        documents(spark, []), read_vocabulary(queries.STORE_TOKENIZER), end_id=2
    )
    assert store.documents().collect() == []


def test_query_round_trips_full_corpus(spark, corpus_dir, corpus_sql):
    rows = corpus_sql("FROM documents ORDER BY doc_id")
    expected_ids = encode_with_reference_tokenizer(
        queries.STORE_TOKENIZER, [row["text"] for row in rows], 2
    )
    starts = accumulate(map(len, expected_ids), initial=0)
    expected = zip(
        [row["doc_id"] for row in rows],
        starts,
        map(len, expected_ids),
        map(crc32, expected_ids),
    )
    assert to_sorted_tuples(
        queries.stored_tokens(spark, corpus_dir).collect()
    ) == to_sorted_tuples(expected)

"""Test per-word tokenization and the backtracking BPE encoder against tokenizers and tiktoken."""

import hashlib
from functools import partial

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import queries, tokenizing
from holdfast.llm.bpe import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    bpe_decode,
    bpe_encode,
    parse_ranks,
)
from holdfast.llm.tokenizing import BatchEncoder, library_encoder, read_vocabulary
from tests.llm.samples import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text
from tests.support import make_df

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u0301.!'1éΣ漢😀",
    "  ",
    "a",
    "the",
    "'s",
    "IN",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
)
thorough_settings = settings(max_examples=300, deadline=None, database=None)


@pytest.fixture(scope="module")
def rank_file():
    return read_vocabulary(queries.BPE_RANKS)


def make_bpe_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, queries.STORE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    definition = read_vocabulary(name)
    reference_tokenizer = Tokenizer.from_buffer(definition)
    encoder = library_encoder(definition)

    @given(EDGE_CASE_TEXTS)
    @thorough_settings
    def check(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert encode_to_lists(encoder, texts) == expected

    check()


def test_context_dependent_tokenizer_receives_full_texts():
    encoder = BatchEncoder(lambda texts: [[len(text)] for text in texts])
    assert encode_to_lists(encoder, ["a b c", ""]) == [[5], [0]]


def test_cache_eviction_preserves_token_ids(rank_file, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 8_000)
    reference_encode = make_bpe_encoder(parse_ranks(rank_file))
    cache_misses = []
    encoder = BatchEncoder(
        lambda words: cache_misses.extend(words) or map(reference_encode, words)
    )
    for seed in range(80):
        texts = [generate_text(seed, 30), "x" * 3_000 * (seed % 2)]
        assert encode_to_lists(encoder, texts) == [
            reference_encode(text) for text in texts
        ]
    assert len(set(cache_misses)) < len(cache_misses) < 80 * 30 * 2 / 3


def test_backtracking_encoder_matches_tiktoken(rank_file):
    ranks = parse_ranks(rank_file)
    reference_encode = make_bpe_encoder(ranks)
    encoder = BatchEncoder(partial(map, BacktrackingEncoder(ranks).encode))

    @given(
        EDGE_CASE_TEXTS, st.text("aeinrst", max_size=80), st.text("=-*. ", max_size=80)
    )
    @thorough_settings
    def check(texts, letters, punctuation):
        texts = [*texts, letters, punctuation]
        assert encode_to_lists(encoder, texts) == [
            reference_encode(text) for text in texts
        ]

    check()


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
@thorough_settings
def test_backtracking_encoder_matches_tiktoken_on_random_vocabularies(tokens, text):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert BacktrackingEncoder(ranks).encode(text) == make_bpe_encoder(ranks)(text)


def test_edge_case_rows_round_trip(spark, rank_file):
    reference_encode = make_bpe_encoder(parse_ranks(rank_file))
    actual = bpe_decode(
        bpe_encode(documents(spark, EDGE_CASE_ROWS), rank_file), rank_file
    ).collect()
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert (
        bpe_decode(bpe_encode(documents(spark, []), rank_file), rank_file).collect()
        == []
    )


def test_unknown_ids_decode_to_null(spark, rank_file):
    rows = [(1, None), (2, [10**6]), (3, [-1]), (4, [None]), (5, [0])]
    decoded = bpe_decode(
        make_df(spark, "doc_id bigint, ids array<int>", rows), rank_file
    )
    assert [row.decoded for row in decoded.collect()] == [b"", None, None, None, b"!"]


def test_query_returns_expected_id_and_text_hashes(
    spark, corpus_dir, corpus_sql, rank_file
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    reference_encode = make_bpe_encoder(parse_ranks(rank_file))
    expected = []
    for row in corpus_sql("FROM documents"):
        ids = [str(token) for token in reference_encode(row["text"])]
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(",".join(ids)),
                sha256_hex(row["text"]),
            )
        )
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, corpus_dir).collect()
    ) == to_sorted_tuples(expected)

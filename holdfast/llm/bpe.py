"""Byte-level BPE from a rank file, using longest match with backtracking instead of merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: encoding just that pair's bytes gives the same two tokens. The encoder therefore takes
the longest matching token and falls back to shorter ones only when compatibility fails. Only one
such sequence can end at any position, so no position is tried twice and encoding takes linear time.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise, starmap

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    Batches,
    to_list_array,
    flatten_lists,
    map_batches,
    split_ranges_by_size,
    slice_text_batches,
)
from holdfast.llm.frames import select_texts
from holdfast.llm.tokenizing import BatchEncoder

# Pre-tokenization pattern for byte-level rank files of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 2**18
_DECODE_BATCH_TOKENS = 2**19
_DECODED_SCHEMA = "doc_id long, ids array<int>, decoded binary"


def bpe_encode(
    docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode each match of ``pattern`` separately, without special tokens.

    ``rank_file`` is the content of a ``.tiktoken`` file. Returns ``doc_id`` and ``ids`` for every
    input row, including duplicates. A null or empty text has no ids. Other columns are ignored.
    """
    encode_fn = partial(_encode_batches, rank_file=rank_file, pattern=pattern)
    return map_batches(select_texts(docs), encode_fn, "doc_id long, ids array<int>")


def bpe_decode(encoded_df: DataFrame, rank_file: bytes) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded`` for every input row.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    decode_fn = partial(_decode_batches, rank_file=rank_file)
    return map_batches(ids_df, decode_fn, _DECODED_SCHEMA)


def bpe_encode_and_decode(
    docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run :func:`bpe_encode` then :func:`bpe_decode` in one Python worker per task, not two."""

    def round_trip(batches: Batches) -> Batches:
        return _decode_batches(_encode_batches(batches, rank_file, pattern), rank_file)

    return map_batches(select_texts(docs), round_trip, _DECODED_SCHEMA)


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a rank file into a mapping from token to rank, which is also the token id."""
    entries = (line.rpartition(b" ") for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in entries}


class BacktrackingEncoder:
    """Encodes one string at a time. Tokens are stored as Latin-1 text, one character per byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._split = regex.compile(pattern).findall
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        # The automaton reports end positions, so match in reverse to get start positions.
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token[::-1], token)
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        """Return the token ids for ``text``."""
        ranks, ids = self._ranks, []
        for match in self._split(text):
            piece = match.encode().decode("latin-1")
            ids += (
                [ranks[piece]]
                if piece in ranks
                else [ranks[t] for t in self._tokens(piece)]
            )
        return ids

    def _tokens(self, piece: str) -> list[str]:
        # Keyed by the number of bytes in the piece after the match's first byte. The automaton
        # reports the longest match first, so setdefault keeps it.
        longest_match: dict[int, str] = {}
        deque(
            starmap(longest_match.setdefault, self._automaton.iter(piece[::-1])),
            maxlen=0,
        )
        ranks = self._ranks
        is_compatible = self._compatible
        stack, dead_ends = [""], set()
        remaining = len(piece)
        token = longest_match[remaining - 1]
        while True:
            next_remaining = remaining - len(token)
            if (
                token in ranks
                and next_remaining not in dead_ends
                and is_compatible(stack[-1], token)
            ):
                stack.append(token)
                if not next_remaining:
                    return stack[1:]
                remaining = next_remaining
                token = longest_match[next_remaining - 1]
            elif token:
                token = token[:-1]
            else:
                dead_ends.add(remaining)
                token = stack.pop()
                remaining += len(token)

    def _stay_apart(self, first: str, second: str) -> bool:
        """Check that BPE merges on the pair's bytes give the same tokens. ``first`` may be empty."""
        parts = list(first + second)
        while True:
            pairs = enumerate(map("".join, pairwise(parts)))
            merges = [
                (self._ranks[pair], pos) for pos, pair in pairs if pair in self._ranks
            ]
            if not merges:
                return parts == ([first, second] if first else [second])
            _, pos = min(merges)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]


@lru_cache(maxsize=1)
def _get_batch_encoder(rank_file: bytes, pattern: str) -> BatchEncoder:
    encoder = BacktrackingEncoder(parse_ranks(rank_file), pattern)
    return BatchEncoder(partial(map, encoder.encode), by_words=pattern == SPLIT_PATTERN)


@lru_cache(maxsize=1)
def _build_decode_table(rank_file: bytes) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing null for unknown ids."""
    tokens_by_id = {rank: token for token, rank in parse_ranks(rank_file).items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)], pa.binary()
    )


def _encode_batches(
    batches: Batches, rank_file: bytes, pattern: str
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        ids = to_list_array(
            *_get_batch_encoder(rank_file, pattern).encode(batch["text"])
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _decode_batches(batches: Batches, rank_file: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        decode_table = _build_decode_table(rank_file)
        sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for start, end in split_ranges_by_size(sizes, _DECODE_BATCH_TOKENS):
            chunk = batch.slice(start, end - start)
            ids, offsets = flatten_lists(chunk["ids"], null=-1)
            tokens = decode_table.take(
                ids.view("uint32").clip(max=len(decode_table) - 1)
            )
            yield chunk.append_column(
                "decoded", pc.binary_join(to_list_array(tokens, offsets), b"")
            )

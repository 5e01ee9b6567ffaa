"""Synthetic test documents, including edge cases."""

import random
import struct
import zlib

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm.tokenizing import read_vocabulary
from tests.support import make_df

# Names that collide with the operators' output and temporary columns.
COLLIDING_COLUMN_NAMES = (
    "key",
    "score",
    "kept",
    "hash",
    "rest",
    "n_words",
    "_extra_2",
    "a.b",
    "key",
)


def generate_text(seed, n_words):
    """Generate a deterministic sequence of synthetic words that differs for each seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "ve", "zé"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (None, generate_text("no id", 30)),
    (None, None),
    (904, generate_text("twice", 30)),
    (904, generate_text("twice", 30)),
    (905, generate_text("one id", 30)),
    (905, generate_text("two texts", 40)),
    (906, generate_text("long", 30_000)),
    (907, "x" * 5_000),
    (
        908,
        "İß 漢字\u3000 \u00a0 a\u0301 😀\x00 \x1c  it's <|endoftext|>\u2028 \n\n  Z ",
    ),
]


def documents(spark, rows):
    """Build an (id, text) DataFrame in a few partitions, adding columns whose names may collide."""
    df = make_df(spark, "doc_id bigint, text string", rows).coalesce(3)
    return df.select(
        "*", *[F.lit(n).alias(name) for n, name in enumerate(COLLIDING_COLUMN_NAMES)]
    )


def to_sorted_tuples(rows):
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def collect_retained_rows(filtered_df):
    """Collect (id, text) from filtered :func:`documents`, asserting other columns are unchanged."""
    assert filtered_df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    rows = filtered_df.collect()
    assert all(row[2:] == tuple(range(len(COLLIDING_COLUMN_NAMES))) for row in rows)
    return to_sorted_tuples(row[:2] for row in rows)


def nulls_last(doc_id):
    return doc_id is None, doc_id or 0


def encode_with_reference_tokenizer(name, texts, end_id):
    """Encode each full text directly with the tokenizers library and append ``end_id``."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary(name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))

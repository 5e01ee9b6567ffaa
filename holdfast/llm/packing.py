"""Pack tokenized documents into as few fixed-size training sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    Batches,
    to_list_array,
    compute_checksums,
    map_batches,
    sizes_to_offsets,
    positions_within_groups,
    slice_text_batches,
)
from holdfast.llm.frames import salt, materialize, select_texts
from holdfast.llm.packing_plan import PackingPattern, plan_sequences
from holdfast.llm.tokenizing import library_encoder

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
_SLOT_FIELDS = ("length", "first_rank", "end_rank", "copies", "sequence_id", "offset")


def split_into_pieces(
    docs: DataFrame, tokenizer: bytes, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split those longer than ``capacity`` tokens.

    Only the first piece of a document can be shorter than ``capacity``. A null or empty text yields
    one piece containing just the end id, and duplicate rows yield duplicate pieces. Other columns
    are ignored. ``tokenizer`` is the content of a ``tokenizers`` JSON file.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, the checksum ``ids_crc32`` and ``ids``.
    """
    split_fn = partial(
        _split_batches, tokenizer=tokenizer, end_id=end_id, capacity=capacity
    )
    return map_batches(select_texts(docs), split_fn, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, without gaps or overlaps.

    Only the length histogram is collected to the driver. The resulting plan maps the n-th piece of
    each length to a slot. Pieces are ranked in parallel using a salt, so skewed lengths are not a
    bottleneck. Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``; duplicates
    each get their own slot. Existing assignments are overwritten and other columns are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    salt_col = salt(pieces, "doc_id", "piece").alias("block")
    salted = materialize(pieces.select("length", salt_col, F.struct("*").alias("row")))

    block_counts = materialize(salted.groupBy("length", "block").count())
    histogram = (
        block_counts.groupBy("length").agg(F.sum("count")).limit(capacity + 1).collect()
    )
    slots = _build_slot_table(
        pieces.sparkSession, plan_sequences(dict(histogram), capacity)
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - F.col("count")
    block_window = Window.partitionBy("length", "block").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = salted.join(
        block_counts.withColumn("before", rank_offset), ["length", "block"]
    ).withColumn("rank", F.col("before") + F.row_number().over(block_window) - 1)
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    )
    return assigned.select(
        "row.*",
        F.expr("sequence_id + (rank - first_rank) DIV copies").alias("sequence_id"),
        F.expr("offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _build_slot_table(spark: SparkSession, plan: list[PackingPattern]) -> DataFrame:
    """Build one row per pattern and length, with its rank range and the slot of its first piece."""
    rows, next_rank, sequence_id = [], {}, 0
    for pieces, n_sequences in plan:
        offset = 0
        for length, copies in pieces.items():
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * n_sequences
            rows.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_FIELDS, columns))))


def _split_batches(
    batches: Batches, tokenizer: bytes, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        ids, doc_offsets = library_encoder(tokenizer).encode(batch["text"], end_id)
        n_full_pieces, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
        doc_index = np.repeat(np.arange(len(batch)), n_full_pieces + 1)
        piece_index = positions_within_groups(n_full_pieces + 1)
        lengths = np.where(piece_index == 0, remainders[doc_index] + 1, capacity)
        offsets = sizes_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": offsets[:-1] - doc_offsets[doc_index],
                "length": lengths,
                "ids_crc32": compute_checksums(ids, offsets),
                "ids": to_list_array(ids, offsets),
            }
        )

"""Store a tokenized corpus in binary files that support random access by token position.

A store is a folder of token files (see :mod:`holdfast.llm.token_file`) and a Parquet manifest
that records each file's offset in the corpus. Every task attempt writes uniquely named files, and
Spark commits the manifest last, so orphaned files from a lost executor are never read. Tasks
access the folder through PyArrow, which supports shared mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    Batches,
    to_list_array,
    compute_checksums,
    map_batches,
    split_ranges_by_size,
    slice_text_batches,
)
from holdfast.llm.frames import materialize, select_texts
from holdfast.llm.token_file import TokenFileReader, write_token_file
from holdfast.llm.tokenizing import library_encoder
from holdfast.operators.ranking import with_running_totals
from holdfast.session import get_shuffle_partitions
from holdfast.sources.files import exists, resolve_hadoop_path

MAX_TOKENS_PER_FILE = 2**24
MANIFEST = "manifest.parquet"

_READ_BATCH_TOKENS = 2**20
_DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
)


class TokenStore:
    """Reads and writes the tokenized corpus stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        file_system, path = resolve_hadoop_path(spark, self.folder)
        self._uri = (
            file_system.makeQualified(path).toUri().toString().replace("s3a:", "s3:", 1)
        )

    def write(
        self,
        docs: DataFrame,
        tokenizer: bytes,
        end_id: int,
        file_tokens: int = MAX_TOKENS_PER_FILE,
    ) -> None:
        """Tokenize ``docs`` and write them in ascending id order, appending ``end_id`` to each.

        Null ids sort last and ties are broken by a hash of the text. Duplicate rows are preserved.
        A null or empty text is stored as just ``end_id``. Files roll over once they reach
        ``file_tokens`` tokens, but a document is never split across files. Empty input produces a
        store with no token files. Other columns are ignored. An existing store is not overwritten.
        """
        if exists(self.spark, f"{self.folder}/{MANIFEST}"):
            raise FileExistsError(f"{self.folder} already holds a token store")
        sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
        hashed = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
        sorted_docs = hashed.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        write_fn = partial(
            _write_files,
            uri=self._uri,
            tokenizer=tokenizer,
            end_id=end_id,
            limit=file_tokens,
        )
        files = materialize(
            map_batches(
                sorted_docs, write_fn, "file string, n_documents long, n_tokens long"
            )
        )
        totals = with_running_totals(files, [], ["file"], ["n_tokens"], staged=True)
        start = (F.col("n_tokens_upto") - F.col("n_tokens")).alias("start")
        totals.select(*files.columns, start).write.parquet(f"{self.folder}/{MANIFEST}")

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its ``n_documents``, ``n_tokens`` and ``start`` offset."""
        return self.spark.read.parquet(f"{self.folder}/{MANIFEST}")

    def documents(self) -> DataFrame:
        """Read back ``doc_id``, ``start``, ``n_tokens``, the checksum ``ids_crc32`` and ``ids``."""
        files = self.manifest().repartition(get_shuffle_partitions(self.spark))
        return map_batches(
            files, partial(_read_files, uri=self._uri), _DOCUMENTS_SCHEMA
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each row's ``position``, dropping out-of-range positions."""
        end = F.col("start") + F.col("n_tokens")
        bins = F.sequence(
            F.floor(F.col("start") / MAX_TOKENS_PER_FILE),
            F.floor(end / MAX_TOKENS_PER_FILE),
        )
        files = self.manifest().withColumn("stretch", F.explode(bins))
        position = F.col("position").cast("long")
        lookups = positions.select(
            position, F.floor(position / MAX_TOKENS_PER_FILE).alias("stretch")
        )
        matched = lookups.join(files, "stretch").filter(
            position.between(F.col("start"), end - 1)
        )
        by_file = matched.select("file", "start", "position").sortWithinPartitions(
            "position"
        )
        read_fn = partial(_read_tokens, uri=self._uri)
        return map_batches(by_file, read_fn, "position long, token_id int")


def _write_files(
    batches: Batches, uri: str, tokenizer: bytes, end_id: int, limit: int
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for shard_idx, shard in enumerate(
        _tokenize_into_shards(batches, tokenizer, end_id, limit)
    ):
        doc_ids, sizes, id_arrays = zip(*shard)
        n_tokens = np.concatenate(sizes)
        # File names sort lexicographically in corpus order.
        name = f"tokens-{TaskContext.get().partitionId():08d}-{shard_idx:06d}-{uuid.uuid4().hex}.dac"
        file_system.create_dir(folder)
        with file_system.open_output_stream(f"{folder}/{name}") as sink:
            write_token_file(sink, pa.concat_arrays(doc_ids), n_tokens, id_arrays)
        yield pa.record_batch(
            {
                "file": [name],
                "n_documents": [len(n_tokens)],
                "n_tokens": [n_tokens.sum()],
            }
        )


def _tokenize_into_shards(
    batches: Batches, tokenizer: bytes, end_id: int, limit: int
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    shard, shard_tokens = [], 0
    for batch in slice_text_batches(batches):
        ids, offsets = library_encoder(tokenizer).encode(batch["text"], end_id)
        sizes = np.diff(offsets)
        for start, end in split_ranges_by_size(sizes, limit):
            doc_ids = batch["doc_id"].take(np.arange(start, end))
            shard.append(
                (doc_ids, sizes[start:end], ids[offsets[start] : offsets[end]])
            )
            shard_tokens += offsets[end] - offsets[start]
            if shard_tokens >= limit:
                yield shard
                shard, shard_tokens = [], 0
    if shard:
        yield shard


def _read_files(batches: Batches, uri: str) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_file(f"{folder}/{entry['file']}") as source:
            reader = TokenFileReader(source)
            doc_ids, offsets = reader.documents()
            for start, end in split_ranges_by_size(
                np.diff(offsets), _READ_BATCH_TOKENS
            ):
                batch_offsets = offsets[start : end + 1] - offsets[start]
                ids = reader.read(int(offsets[start]), int(batch_offsets[-1]))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "start": entry["start"] + offsets[start:end],
                        "n_tokens": np.diff(batch_offsets),
                        "ids_crc32": compute_checksums(ids, batch_offsets),
                        "ids": to_list_array(ids, batch_offsets),
                    }
                )


def _read_tokens(batches: Batches, uri: str) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for batch in batches:
        ids = []
        for name, rows in groupby(batch.to_pylist(), itemgetter("file")):
            with file_system.open_input_file(f"{folder}/{name}") as source:
                reader = TokenFileReader(source)
                ids += [reader.read(row["position"] - row["start"])[0] for row in rows]
        token_ids = np.array(ids, np.int32)
        yield pa.record_batch({"position": batch["position"], "token_id": token_ids})

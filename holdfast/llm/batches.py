"""Utilities for processing Arrow batches in Spark tasks, in size-bounded slices of text."""

from __future__ import annotations

import io
import threading
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.files import resolve_hadoop_path
from holdfast.sources.staging import get_application_folder

Batches = Iterable[pa.RecordBatch]

# Approximate bytes of text a task processes at once. A larger document is processed whole.
SLICE_BYTES = 2 * 1024 * 1024

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package so executors need not install it.

    If the session has no Arrow batch size limit in bytes, one suited to text data is set.
    """

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Release memory so the idle Python worker doesn't hold it while other stages need it.
        pa.default_memory_pool().release_unused()

    spark = df.sparkSession
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES * 4)
    _ship_package(spark)
    return df.mapInArrow(run_and_release_memory, schema)


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package source to current and future executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId not in _shipped_app_ids and _PACKAGE_DIR.is_dir():
            sc.addPyFile(_upload_package_archive(spark))
            _shipped_app_ids.add(sc.applicationId)


def _upload_package_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    fs, archive_path = resolve_hadoop_path(
        spark, f"{get_application_folder(spark)}/holdfast-tasks.zip"
    )
    stream = fs.create(archive_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return fs.makeQualified(archive_path).toUri().toString()


def slice_text_batches(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``limit`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"].cast(pa.large_string())).fill_null(0)
        for start, end in split_ranges_by_size(sizes.to_numpy(), limit):
            yield batch.slice(start, end - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges whose total size, excluding each range's last item, is below ``limit``."""
    return pairwise(
        [*find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its group, given consecutive group sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets of their boundaries."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array, null: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and the offsets of their boundaries."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().fill_null(null).to_numpy(), sizes_to_offsets(sizes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    ids = ids.astype("<u4")
    checksums = (
        zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
    )
    return np.fromiter(checksums, np.int64, len(offsets) - 1)

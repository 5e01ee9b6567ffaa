"""Exactly-once upserts whose cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.files import OutputFolder

MERGE_WIDTH = 8

_PREFIX = "batches-"


class _Delta(NamedTuple):
    """A folder with the combined changes of a range of micro-batches."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{_PREFIX}{self.first}-{self.last}"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as micro-batch deltas.

    Each batch writes only its own rows, to a delta folder published by an atomic rename. Reads
    merge the deltas. Compaction is tiered: every ``merge_width`` deltas of one tier are compacted
    into one delta of the next. After n batches there are O(log n) deltas, and each row has been
    rewritten O(log n) times.

    Args:
        spark: The session used for reads.
        path: The table location.
        schema: The table schema as a DDL string.
        combine: Reduces rows to one per key. Must accept both raw and already combined rows.
        merge_width: The number of same-tier deltas compacted at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        merge_width: int = MERGE_WIDTH,
    ) -> None:
        self._folder = OutputFolder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._merge_width = merge_width

    def read(self) -> DataFrame:
        """Return the current rows. Call again after a write."""
        deltas = self._current_deltas()
        df = self._rows_of(deltas)
        return self._combine(df).select(*df.columns) if len(deltas) > 1 else df

    def changes(self) -> DataFrame:
        """Return the unmerged rows, in which a key may appear once per delta."""
        return self._rows_of(self._current_deltas())

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Batch IDs start at 0, and retrying a batch is idempotent."""
        if all(delta.last < batch_id for delta in self._deltas()):
            self._write(updates_df, _Delta(batch_id, batch_id))

        span = 1
        while (batch_id + 1) % (span * self._merge_width) == 0:
            span *= self._merge_width
        to_compact = [
            delta for delta in self._current_deltas() if delta.first > batch_id - span
        ]
        if len(to_compact) > 1:
            self._write(
                self._rows_of(to_compact),
                _Delta(to_compact[0].first, to_compact[-1].last),
            )
        for superseded in set(self._deltas()) - set(self._current_deltas()):
            self._folder.retire(superseded.name)

    def _write(self, rows: DataFrame, delta: _Delta) -> None:
        self._folder.publish(
            self._combine(rows).select(*self._schema.names).write, delta.name
        )

    def _rows_of(self, deltas: list[_Delta]) -> DataFrame:
        paths = [f"{self._folder.path}/{delta.name}" for delta in deltas]
        return self._folder.spark.read.schema(self._schema).parquet(*paths)

    def _deltas(self) -> list[_Delta]:
        names = [name for name in self._folder.entries() if name.startswith(_PREFIX)]
        return [
            _Delta(*map(int, name.removeprefix(_PREFIX).split("-"))) for name in names
        ]

    def _current_deltas(self) -> list[_Delta]:
        """Return the deltas not superseded by compaction, oldest first."""
        current = []
        for delta in sorted(
            self._deltas(), key=lambda delta: (delta.first, -delta.last)
        ):
            if not current or delta.last > current[-1].last:
                current.append(delta)
        return current

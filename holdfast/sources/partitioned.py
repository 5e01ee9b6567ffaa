"""A plain partitioned Parquet table with crash-safe writes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.session import coalesce_if_small
from holdfast.sources import files

# Holds the fully written files of the pending commit. Moving them here is the commit point.
PENDING_FOLDER = "_pending"
# Holds one empty marker folder, named after the last applied commit.
APPLIED_FOLDER = "_applied"

_APPEND, _REPLACE = "append", "replace"


class CommitInProgressError(OSError):
    """The table cannot be read because a commit is in progress or was interrupted."""


class PartitionedTable:
    """A single-writer table with atomic commits.

    Data is written to a staging path, committed by a single rename, and then moved into place.
    After that rename, :meth:`read` fails until the commit is fully applied, and any writer
    completes the pending commit before starting its own.

    Replaced partitions are archived. Streams overwrite the same partitions repeatedly, so with
    ``discard_own`` the superseded copies written by this instance are deleted instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        *,
        discard_own: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._discard_own = discard_own
        self._folder = files.OutputFolder(spark, path)

    def read(self) -> DataFrame:
        """Return the current rows (empty before the first write). Call again after a write."""
        revision = self.revision()
        paths = [self.path] if files.exists(self.spark, self.path) else []
        df = self.spark.read.schema(self.schema).parquet(*paths)
        if self.revision() != revision:
            raise CommitInProgressError(
                f"{self.path} changed while its files were listed"
            )
        return coalesce_if_small(df).select(*self.schema.names)

    def revision(self) -> tuple[str, ...]:
        """Return a version token that changes whenever the table changes."""
        if self._folder.entries(PENDING_FOLDER):
            raise CommitInProgressError(
                f"{self.path} is being changed. If the job that wrote to it has stopped, rerun it"
            )
        partitions = [name for name in self._folder.entries() if "=" in name]
        return (*self._folder.entries(APPLIED_FOLDER), *partitions)

    def append(self, rows: DataFrame, change: str | None = None) -> None:
        """Append files to the partitions. Existing files are neither read nor moved.

        ``change`` is the commit ID. Reusing the last ID is a no-op, so retries are idempotent.
        """
        self._commit(rows, _APPEND, change)

    def replace(self, rows: DataFrame, change: str | None = None) -> None:
        """Overwrite the partitions present in ``rows``. See :meth:`append` for ``change``."""
        self._commit(rows, _REPLACE, change)

    def retire(self, partition: str) -> None:
        """Remove a partition, given as ``column=value``, from the table."""
        self.recover()
        self._folder.retire(partition)

    def recover(self) -> str | None:
        """Complete the pending commit, if there is one, and return its ID."""
        for entry in self._folder.entries(PENDING_FOLDER):
            mode, _, change = entry.partition("-")
            self._apply(f"{PENDING_FOLDER}/{entry}", mode)
            self._mark_applied(change)
            self._folder.retire(f"{PENDING_FOLDER}/{entry}")
            return change
        return None

    def _commit(self, rows: DataFrame, mode: str, change: str | None) -> None:
        self.recover()
        if change not in self._folder.entries(APPLIED_FOLDER):
            writer = rows.write.partitionBy(*self.partition_by)
            self._folder.publish(
                writer, f"{PENDING_FOLDER}/{mode}-{change or uuid.uuid4().hex}"
            )
            self.recover()

    def _apply(self, source: str, mode: str) -> None:
        for partition in self._partitions_in(source):
            if mode == _REPLACE:
                self._folder.retire(partition)
                self._folder.move(
                    f"{source}/{partition}", partition, keep_own=self._discard_own
                )
            else:
                for name in self._folder.entries(f"{source}/{partition}"):
                    self._folder.move(
                        f"{source}/{partition}/{name}", f"{partition}/{name}"
                    )

    def _mark_applied(self, change: str) -> None:
        markers = self._folder.entries(APPLIED_FOLDER)
        if not markers:
            files.make_folder(self.spark, f"{self.path}/{APPLIED_FOLDER}/{change}")
        elif change not in markers:
            self._folder.move(
                f"{APPLIED_FOLDER}/{markers[0]}", f"{APPLIED_FOLDER}/{change}"
            )

    def _partitions_in(self, source: str) -> list[str]:
        partitions = [""]
        for column in self.partition_by:
            partitions = [
                f"{parent}/{name}"
                for parent in partitions
                for name in self._folder.entries(source + parent)
                if name.startswith(f"{column}=")
            ]
        return [partition.removeprefix("/") for partition in partitions]

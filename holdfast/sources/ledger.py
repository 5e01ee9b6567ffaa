"""The assignment ledger: a Parquet table with one partition per monthly batch."""

from __future__ import annotations

import logging
import uuid
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import Row, StructType

from holdfast.config import DEFAULT_CONFIG, HoldoutConfig
from holdfast.functions.labels import group_labels
from holdfast.operators.reshape import collect_distinct_dates
from holdfast.session import coalesce_if_small
from holdfast.sources import files
from holdfast.sources.designs import DeclaredDesign, DesignRegistry
from holdfast.sources.partitioned import PartitionedTable
from holdfast.sources.schemas import ASSIGNMENTS_SCHEMA, LABELLED_ASSIGNMENTS_SCHEMA

log = logging.getLogger(__name__)

# Holds an empty Parquet file that declares the schema and marks the folder as a ledger.
SCHEMA_FOLDER = "_schema"
DESIGNS_FOLDER = "_designs"


class ReplaceResult(NamedTuple):
    """The number of rows deleted and inserted when replacing a month."""

    deleted_rows: int
    inserted_rows: int


NO_CHANGE = ReplaceResult(0, 0)


class Ledger:
    """All active assignments, and the ``designs`` that new assignments must follow.

    Only one job may write at a time. If a write is interrupted, :meth:`read` returns the state
    before or after the commit, or raises. The next writer completes the pending commit first.

    Replaced or withdrawn rows are removed from the table but archived in its ``_replaced``
    folder, because campaigns may already have been sent based on them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.designs = DesignRegistry(spark, f"{self.path}/{DESIGNS_FOLDER}")
        self._table = PartitionedTable(
            spark, self.path, LABELLED_ASSIGNMENTS_SCHEMA, ["assignment_dt"]
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        config: HoldoutConfig = DEFAULT_CONFIG,
        *,
        drop_existing: bool = False,
    ) -> Ledger:
        """Create an empty ledger for the salt, version and strata in ``config``.

        If a ledger already exists, empty it when ``drop_existing`` is set and raise otherwise.
        No other method creates a ledger, so a mistyped path cannot start a second holdout.
        """
        ledger = cls(spark, path)
        if drop_existing and ledger.exists():
            ledger.recover()
            for month in ledger.months():
                ledger.withdraw_month(month)
            files.archive_entry(spark, ledger.path, DESIGNS_FOLDER)
        elif set(files.entries(spark, ledger.path)) - {DESIGNS_FOLDER}:
            raise FileExistsError(
                f"Cannot create a ledger at {path}, which is not empty"
            )
        ledger.designs.declare(DeclaredDesign.of(config))
        ledger._table.read().write.parquet(
            f"{ledger.path}/{SCHEMA_FOLDER}", mode="ignore"
        )
        return ledger

    def exists(self) -> bool:
        """Return whether a ledger has been created at this path."""
        return files.exists(self.spark, f"{self.path}/{SCHEMA_FOLDER}")

    def read(self) -> DataFrame:
        """Return all current rows with their group labels. Call again after a write."""
        self.require_existence()
        return self._table.read()

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream rows as they are written. Rows later replaced or withdrawn are not retracted."""
        ledger_df = self.read()
        stream_schema = ledger_df.drop("assignment_dt").schema.add(
            "assignment_dt", "date"
        )
        stream_df = files.stream_parquet(
            self.spark, self.path, stream_schema, files_per_batch
        )
        return stream_df.select(*ledger_df.columns)

    def revision(self) -> tuple[str, ...]:
        """Return a version token that changes whenever the rows change."""
        return self._table.revision()

    def recover(self) -> bool:
        """Complete an interrupted job's pending commit, and return whether there was one."""
        return self._table.recover() is not None

    def months(self) -> list[date]:
        """Return the dates of the stored batches, oldest first."""
        return collect_distinct_dates(self.read(), "assignment_dt")

    def rows_of(self, month: date) -> int:
        """Return the row count of one month's batch."""
        return self.read().filter(F.col("assignment_dt") == month).count()

    def append(self, batch_df: DataFrame) -> int:
        """Append rows and return the row count. Existing files are never modified.

        Retrying an interrupted call appends the rows once; repeating a completed call appends
        them again.
        """
        recovered_id = self._table.recover() or ""
        stats = validate_ledger_batch(batch_df)
        self.require_existence()
        fingerprint = f"{stats.rows}.{stats.checksum}."
        if stats.rows and not recovered_id.startswith(fingerprint):
            self._table.append(
                _sort_and_add_labels(batch_df), fingerprint + uuid.uuid4().hex
            )
        log.info("Appended %d rows to %s", stats.rows, self.path)
        return stats.rows

    def replace_month(self, month: date, batch_df: DataFrame) -> ReplaceResult:
        """Overwrite the month's partition with ``batch_df``, even if it is empty.

        The old rows are kept until the new files are complete. The call is idempotent, so it can
        be retried after a failure at any point.
        """
        stats = validate_ledger_batch(batch_df)
        if not stats.rows:
            return ReplaceResult(self.withdraw_month(month), 0)
        if stats.months != [month]:
            raise ValueError(f"The batch for {month} holds rows of other dates")
        self.recover()
        deleted_rows = self.rows_of(month)
        self._table.replace(_sort_and_add_labels(batch_df))
        log.info(
            "Replaced %s: %d rows deleted, %d inserted", month, deleted_rows, stats.rows
        )
        return ReplaceResult(deleted_rows, stats.rows)

    def withdraw_month(self, month: date) -> int:
        """Remove one month's partition from the ledger and return its row count."""
        self.recover()
        deleted_rows = self.rows_of(month)
        self._table.retire(f"assignment_dt={month}")
        log.info("Withdrew %s: %d rows deleted", month, deleted_rows)
        return deleted_rows

    def require_existence(self) -> None:
        """Raise unless a ledger has been created at this path."""
        if not self.exists():
            raise FileNotFoundError(f"No ledger at {self.path}; create it first")


def _sort_and_add_labels(df: DataFrame) -> DataFrame:
    # Sort by id within each file so that lookups by id can skip most row groups.
    return df.sortWithinPartitions("assignment_dt", "subs_id").withColumns(
        group_labels()
    )


def build_ledger_rows(
    split_df: DataFrame,
    month: date,
    config: HoldoutConfig,
    created_at: datetime | None = None,
) -> DataFrame:
    """Add the month, config values and a single batch-wide UTC timestamp to a split."""
    created_at = created_at or datetime.now(timezone.utc)
    if created_at.tzinfo:
        created_at = created_at.astimezone(timezone.utc).replace(tzinfo=None)
    enriched_df = split_df.withColumns(
        {
            "first_seen_dt": F.lit(month),
            "assignment_dt": F.lit(month),
            "control_share": F.lit(config.control_share),
            "salt": F.lit(config.salt),
            "assignment_version": F.lit(config.version),
            "created_at": F.lit(created_at.isoformat()),
        }
    )
    schema = StructType.fromDDL(ASSIGNMENTS_SCHEMA)
    return enriched_df.select(
        *[F.col(field.name).cast(field.dataType) for field in schema]
    )


def validate_ledger_batch(batch_df: DataFrame) -> Row:
    """Return the batch's ``rows``, ``months`` and ``checksum``.

    Raise if the batch doesn't match the ledger schema or contains nulls.
    """
    expected = {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(ASSIGNMENTS_SCHEMA)
    }
    actual = dict(batch_df.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'absent')}, should be {expected.get(name, 'absent')}"
        for name in {**expected, **actual}
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise ValueError(f"The batch doesn't fit the ledger: {'; '.join(mismatches)}")
    stats = (
        coalesce_if_small(batch_df)
        .agg(
            F.count("*").alias("rows"),
            F.collect_set("assignment_dt").alias("months"),
            F.bit_xor(F.xxhash64(*expected)).alias("checksum"),
            *[F.count(name).alias(name) for name in expected],
        )
        .first()
    )
    null_columns = [name for name in expected if stats[name] < stats.rows]
    if null_columns:
        raise ValueError(
            f"The batch doesn't fit the ledger: nulls in {', '.join(null_columns)}"
        )
    return stats

"""Export daily snapshots and SQL query results from the warehouse to files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import functions as F

from holdfast.functions.dates import parse_month
from holdfast.session import run_concurrently
from holdfast.sources.files import archive_entry, write_parquet
from holdfast.sources.warehouse import SQL_FOLDER, Warehouse

log = logging.getLogger(__name__)

ELIGIBLE_BASE_SQL = SQL_FOLDER / "eligible_base.sql"


class SnapshotTable(NamedTuple):
    """The date filter column and sort keys of a snapshot table."""

    date_column: str
    id_column: str
    line_column: str


class ExtractResult(NamedTuple):
    """The output path and row count of an extract."""

    path: str
    rows: int


SNAPSHOT_TABLES = {
    "monthly_mart": SnapshotTable("dt", "subs_id", "ctn"),
    "subscription_snapshots": SnapshotTable("eff_dt", "subscription_id", "subs_msisdn"),
}


def export_snapshots(
    warehouse: Warehouse,
    day: str | date,
    output_dir: str,
    tables: Sequence[str] = tuple(SNAPSHOT_TABLES),
) -> dict[str, str | None]:
    """Export each table's rows for one day, globally sorted by ascending id.

    Returns each table's output path, or None if it has no rows for that day. In that case nothing
    is written and any previous export of that table and day is archived.
    """
    day = date.fromisoformat(str(day))
    unknown_tables = [name for name in tables if name not in SNAPSHOT_TABLES]
    if unknown_tables:
        raise ValueError(
            f"Cannot export {', '.join(unknown_tables)}; use {', '.join(SNAPSHOT_TABLES)}"
        )
    folder = f"{output_dir}/{day}"
    export_tasks = {
        name: partial(_export_table, warehouse, name, day, folder) for name in tables
    }
    return run_concurrently(warehouse.spark, export_tasks)


def _export_table(
    warehouse: Warehouse, name: str, day: date, folder: str
) -> str | None:
    date_column, id_column, line_column = SNAPSHOT_TABLES[name]
    snapshot_df = warehouse[name].filter(F.col(date_column) == day)
    if snapshot_df.isEmpty():
        log.info("%s has no rows for %s", name, day)
        archive_entry(warehouse.spark, folder, f"{name}.parquet")
        return None
    # The extra range keys let the lines and duplicates of a heavily skewed id span several files.
    sort_keys = [F.asc_nulls_last(id_column), line_column]
    partitioned = snapshot_df.withColumn(
        "_split", F.spark_partition_id()
    ).repartitionByRange(*sort_keys, "_split")
    return write_parquet(
        partitioned.drop("_split").sortWithinPartitions(*sort_keys), folder, name
    )


def extract_month(
    warehouse: Warehouse,
    month: str | date,
    output_dir: str,
    sql_file: str | Path = ELIGIBLE_BASE_SQL,
) -> ExtractResult:
    """Run a SQL file with the ``:month`` parameter and save the result as ``<file>_<month>``."""
    month = parse_month(month)
    result_df = warehouse.sql_file(sql_file, month=month)
    path = write_parquet(result_df, output_dir, f"{Path(sql_file).stem}_{month}")
    row_count = warehouse.spark.read.schema(result_df.schema).parquet(path).count()
    log.info("Wrote %d rows to %s", row_count, path)
    return ExtractResult(path, row_count)

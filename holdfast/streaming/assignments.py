"""Streaming jobs that track ledger assignments and unassigned subscribers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_CONFIG, HoldoutConfig
from holdfast.operators.balance import group_counts, with_ratio_test
from holdfast.operators.eligibility import EligibilityFilter
from holdfast.operators.history import latest_assignments
from holdfast.operators.reshape import collect_distinct_dates
from holdfast.session import SHUFFLE_PARTITIONS
from holdfast.sources.ledger import Ledger
from holdfast.sources.partitioned import PartitionedTable
from holdfast.sources.schemas import ASSIGNMENTS_SCHEMA
from holdfast.sources.staging import stage
from holdfast.streaming.job import StreamJob
from holdfast.streaming.keyed_table import KeyedTable
from holdfast.streaming.ledger_view import LedgerView

log = logging.getLogger(__name__)

BATCH_COUNTS_SCHEMA = (
    "assignment_dt date, row_count bigint, control_count bigint, test_count bigint, "
    "other_count bigint, chi2 double, alarm boolean"
)
WAITING_LIST_SCHEMA = "subs_id bigint, first_seen_dt date, last_seen_dt date"


def track_current_assignments(ledger_stream: DataFrame, folder: str) -> StreamJob:
    """Maintain a table of each subscriber's latest ledger row.

    The stored table is the only state, so late-arriving rows are never dropped.
    """
    spark = ledger_stream.sparkSession
    path = f"{folder}/table"
    table = KeyedTable(spark, path, ASSIGNMENTS_SCHEMA, latest_assignments)
    return StreamJob(ledger_stream, folder, table.upsert, table.read)


def monitor_ledger(
    ledger_stream: DataFrame, folder: str, config: HoldoutConfig = DEFAULT_CONFIG
) -> StreamJob:
    """Maintain running group counts per batch date and flag sample ratio mismatch (SRM).

    The state is one row per batch date, so it needs only two shuffle partitions and no
    watermark, and late-arriving rows are always counted.
    """
    spark = ledger_stream.sparkSession
    path = f"{folder}/table"
    table = PartitionedTable(
        spark, path, BATCH_COUNTS_SCHEMA, ["assignment_dt"], discard_own=True
    )
    counts_df = ledger_stream.groupBy("assignment_dt").agg(
        F.count("*").alias("row_count"), *group_counts()
    )

    def write_metrics(batch_df: DataFrame, batch_id: int) -> None:
        metrics_df = stage(
            with_ratio_test(batch_df, config).selectExpr(
                *batch_df.columns,
                "row_count - control_count - test_count AS other_count",
                "chi2",
                "srm_failed AS alarm",
            )
        )
        table.replace(metrics_df, f"batch-{batch_id}")
        for month in collect_distinct_dates(
            metrics_df.filter("alarm"), "assignment_dt"
        ):
            log.warning(
                "The group sizes of the batch for %s are off the planned ratio", month
            )

    return StreamJob(
        counts_df,
        folder,
        write_metrics,
        table.read,
        "update",
        {SHUFFLE_PARTITIONS: "2"},
    )


def track_unassigned_subscribers(
    snapshots: DataFrame,
    eligibility: EligibilityFilter,
    ledger: Ledger | DataFrame,
    folder: str,
) -> StreamJob:
    """Maintain a table of eligible, unassigned subscribers with their first and last seen months.

    Subscribers assigned after being added to the table are filtered out at read time.
    """
    assigned_ids = LedgerView(ledger, lambda df: stage(df.select("subs_id").distinct()))
    spark = snapshots.sparkSession
    path = f"{folder}/table"
    table = KeyedTable(spark, path, WAITING_LIST_SCHEMA, _merge_seen_ranges)

    def exclude_assigned(df: DataFrame) -> DataFrame:
        return df.join(assigned_ids.current(), "subs_id", "left_anti")

    def upsert_unassigned(batch_df: DataFrame, batch_id: int) -> None:
        unassigned_df = exclude_assigned(eligibility.ids(batch_df))
        updates_df = unassigned_df.selectExpr(
            "subs_id", "dt AS first_seen_dt", "dt AS last_seen_dt"
        )
        table.upsert(updates_df, batch_id)

    return StreamJob(
        snapshots, folder, upsert_unassigned, lambda: exclude_assigned(table.read())
    )


def _merge_seen_ranges(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("subs_id").agg(
        F.min("first_seen_dt").alias("first_seen_dt"),
        F.max("last_seen_dt").alias("last_seen_dt"),
    )

"""Streaming jobs for holdout suppression before sending and leakage tracking afterwards.

When given a stored ledger, both jobs pick up changes made by monthly runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.reshape import collect_distinct_dates
from holdfast.operators.suppression import HoldoutRoster, deduplicate_messages
from holdfast.sources.ledger import Ledger
from holdfast.sources.partitioned import PartitionedTable
from holdfast.sources.schemas import AUDIENCES_SCHEMA
from holdfast.sources.staging import stage
from holdfast.streaming.job import StreamJob
from holdfast.streaming.keyed_table import KeyedTable
from holdfast.streaming.ledger_view import LedgerView

DECISIONS_SCHEMA = (
    f"{AUDIENCES_SCHEMA}, batch bigint, decision string, queued_month date"
)
DAILY_COUNTS_SCHEMA = (
    "campaign_id bigint, sent_dt date, contacts bigint, leaked_contacts bigint"
)
COUNTED_MESSAGES_SCHEMA = "sent_dt date, contact_id bigint"


def screen_audiences(
    audiences: DataFrame, ledger: Ledger | DataFrame, folder: str
) -> StreamJob:
    """Screen each queued row using the subscriber's group as of the date it was queued.

    Senders read ``table/decision=send``; suppressed and quarantined rows go to sibling partitions.
    Each micro-batch appends immutable files to the monthly partitions exactly once.
    """
    roster = LedgerView(ledger, HoldoutRoster)
    partition_cols = ["decision", "queued_month"]
    table = PartitionedTable(
        audiences.sparkSession, f"{folder}/table", DECISIONS_SCHEMA, partition_cols
    )

    def write_decisions(batch_df: DataFrame, batch_id: int) -> None:
        metadata = {
            "batch": F.lit(batch_id).cast("long"),
            "queued_month": F.trunc("queued_at", "MM"),
        }
        table.append(
            roster.current().screen(batch_df).withColumns(metadata), f"batch-{batch_id}"
        )

    return StreamJob(
        audiences,
        folder,
        write_decisions,
        lambda: table.read().drop("batch", "queued_month"),
    )


def track_daily_leakage(
    contacts: DataFrame, ledger: Ledger | DataFrame, folder: str
) -> StreamJob:
    """Count each campaign's messages per day, and how many reached the holdout.

    Duplicate log records can arrive arbitrarily late, so a watermark would double-count some, and
    without one Spark's deduplication state would grow unbounded. Counted ids are instead stored in
    a table sorted by day. Duplicates share a date, so each micro-batch reads back only the days
    that it contains.
    """
    spark = contacts.sparkSession
    roster = LedgerView(ledger, HoldoutRoster)
    counted_ids = KeyedTable(
        spark, f"{folder}/counted", COUNTED_MESSAGES_SCHEMA, _sort_by_day
    )
    table = KeyedTable(spark, f"{folder}/table", DAILY_COUNTS_SCHEMA, _sum_daily_counts)

    def count_new_messages(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = deduplicate_messages(batch_df).withColumn(
            "sent_dt", F.col("sent_at").cast("date")
        )
        seen_df = counted_ids.changes().filter(
            F.col("sent_dt").isin(collect_distinct_dates(deduped_df, "sent_dt"))
        )
        new_df = stage(deduped_df.join(seen_df, "contact_id", "left_anti"))
        increments = {
            "contacts": F.lit(1),
            "leaked_contacts": F.col("in_holdout").cast("int"),
        }
        # Record the ids last so that a retry treats the same messages as new.
        table.upsert(
            roster.current().mark(new_df, "sent_dt").withColumns(increments), batch_id
        )
        counted_ids.upsert(new_df, batch_id)

    return StreamJob(contacts, folder, count_new_messages, table.read)


def _sort_by_day(messages: DataFrame) -> DataFrame:
    return messages.sortWithinPartitions("sent_dt")


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("campaign_id", "sent_dt").agg(
        F.sum("contacts").alias("contacts"),
        F.sum("leaked_contacts").alias("leaked_contacts"),
    )

"""Suppress holdout subscribers from campaigns and audit messages that leaked to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import CONTROL
from holdfast.functions.labels import in_group
from holdfast.functions.values import first_match, safe_divide, total
from holdfast.operators.history import (
    build_group_periods,
    in_period,
    with_assignment,
    with_group,
)
from holdfast.operators.lookup import LookupTable

SEND = "send"
SUPPRESS = "suppress"
QUARANTINE = "quarantine"


class HoldoutRoster:
    """Point-in-time lookup of control membership, built once and reused to screen raw tables."""

    def __init__(self, ledger: DataFrame) -> None:
        periods = (
            build_group_periods(ledger)
            .filter(in_group(CONTROL))
            .drop("experiment_group")
        )
        self._periods = LookupTable(periods, ["subs_id"])

    def mark(self, df: DataFrame, as_of_col: str) -> DataFrame:
        """Add ``in_holdout``, true if the subscriber was in control on the date in ``as_of_col``."""
        joined = self._periods.attach(df, "left", in_period(as_of_col))
        return joined.select(
            *df.columns, F.col("valid_from").isNotNull().alias("in_holdout")
        )

    def screen(self, audiences: DataFrame) -> DataFrame:
        """Add a ``decision`` to every audience row. Rows with a null id are quarantined."""
        rules = [
            (F.col("subs_id").isNull(), QUARANTINE),
            (F.col("in_holdout"), SUPPRESS),
        ]
        flagged = self.mark(audiences, "queued_at")
        return flagged.select(
            *audiences.columns, first_match(rules, SEND).alias("decision")
        )


def decide_audiences(audiences: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deduplicate each audience and add a ``decision`` from the assignment when first queued."""
    deduplicated = (
        audiences.filter(F.col("subs_id").isNotNull())
        .groupBy("campaign_id", "subs_id")
        .agg(F.min("queued_at").alias("queued_at"))
    )
    decision = F.when(in_group(CONTROL), SUPPRESS).otherwise(SEND)
    return with_assignment(deduplicated, ledger, "queued_at").withColumn(
        "decision", decision
    )


def clear_audiences(audiences: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deduplicate each audience and drop subscribers who were in control when first queued."""
    contactable = decide_audiences(audiences, ledger).filter(F.col("decision") == SEND)
    return contactable.drop("assignment_dt", "decision")


def deduplicate_messages(contacts: DataFrame) -> DataFrame:
    """Return one row per message. Log records with the same ``contact_id`` are duplicates."""
    return contacts.select("contact_id", "campaign_id", "subs_id", "sent_at").distinct()


def audit_leakage(contacts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count each campaign's sent messages and those that leaked to the control group."""
    daily_counts = (
        deduplicate_messages(contacts)
        .groupBy(
            "campaign_id", "subs_id", F.col("sent_at").cast("date").alias("sent_dt")
        )
        .agg(F.count("*").alias("messages"), F.min("sent_at").alias("first_sent_at"))
    )
    is_leaked = in_group(CONTROL)
    recipient_stats = (
        with_group(daily_counts, ledger, "sent_dt")
        .groupBy("campaign_id", "subs_id")
        .agg(
            F.sum("messages").alias("messages"),
            total("messages", is_leaked).alias("leaked"),
            total("messages", F.col("experiment_group").isNull()).alias("unassigned"),
            F.min(F.when(is_leaked, F.col("first_sent_at"))).alias("first_leak_at"),
        )
    )
    return recipient_stats.groupBy("campaign_id").agg(
        F.sum("messages").alias("contacts"),
        F.sum("leaked").alias("leaked_contacts"),
        F.count_if(F.col("leaked") > 0).alias("leaked_subscribers"),
        F.sum("unassigned").alias("unassigned_contacts"),
        safe_divide(F.sum("leaked"), F.sum("messages")).alias("leak_share"),
        F.min("first_leak_at").alias("first_leak_at"),
    )

"""Streaming jobs, each run until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.selection import build_eligibility_filter
from holdfast.sources.staging import make_scratch_path
from holdfast.sources.warehouse import open_warehouse
from holdfast.streaming import assignments, campaigns


def stream_suppress_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every queued audience row with a send, suppress or quarantine decision."""
    tables = open_warehouse(spark, data_dir)
    output_dir = make_scratch_path(spark, "stream")
    audience_stream = tables.stream("campaign_audiences")
    return campaigns.screen_audiences(
        audience_stream, tables["assignment_ledger"], output_dir
    ).catch_up()


def stream_daily_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total messages and messages leaked to the holdout, per campaign and day."""
    tables = open_warehouse(spark, data_dir)
    output_dir = make_scratch_path(spark, "stream")
    contact_stream = tables.stream("campaign_contacts")
    return campaigns.track_daily_leakage(
        contact_stream, tables["assignment_ledger"], output_dir
    ).catch_up()


def stream_current_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest assignment for each subscriber."""
    ledger_stream = open_warehouse(spark, data_dir).stream("assignment_ledger")
    current_df = assignments.track_current_assignments(
        ledger_stream, make_scratch_path(spark, "stream")
    ).catch_up()
    return current_df.drop("first_seen_dt", "control_share", "salt")


def stream_ledger_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group counts per batch, flagging any sample ratio mismatch (SRM)."""
    ledger_stream = open_warehouse(spark, data_dir).stream("assignment_ledger")
    return assignments.monitor_ledger(
        ledger_stream, make_scratch_path(spark, "stream")
    ).catch_up()


def stream_first_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible subscribers who have not been assigned yet."""
    tables = open_warehouse(spark, data_dir)
    output_dir = make_scratch_path(spark, "stream")
    snapshot_stream = tables.stream("subscription_snapshots")
    ledger_df = tables["assignment_ledger"]
    return assignments.track_unassigned_subscribers(
        snapshot_stream, build_eligibility_filter(tables), ledger_df, output_dir
    ).catch_up()

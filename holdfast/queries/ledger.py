"""Summary and data quality queries for the assignment ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import ledger_audit
from holdfast.operators.history import latest_assignments
from holdfast.plans.gate import audit_batches
from holdfast.queries.months import CLOSED_MONTH
from holdfast.sources.warehouse import open_warehouse


def latest_assignment_asof(
    spark: SparkSession, data_dir: str, month: date = CLOSED_MONTH
) -> DataFrame:
    """Return each subscriber's latest assignment as of the first day of a month."""
    return latest_assignments(_ledger(spark, data_dir), month)


def ledger_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and control share of each batch."""
    return ledger_audit.summarize_batches(_ledger(spark, data_dir))


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's total row count, control share and duplicate row count."""
    return ledger_audit.ledger_summary(_ledger(spark, data_dir))


def group_share_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of ledger rows in each experiment group."""
    return ledger_audit.summarize_groups(_ledger(spark, data_dir))


def duplicate_id_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch for duplicate subscriber IDs."""
    return ledger_audit.find_duplicate_ids(_ledger(spark, data_dir))


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers with duplicate, conflicting or mislabelled rows."""
    return ledger_audit.find_integrity_violations(_ledger(spark, data_dir))


def pre_insert_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sample ratio mismatch (SRM) and balance checks on each stored batch."""
    return _audit_ledger_batches(spark, data_dir).select(
        "assignment_dt",
        "control_count",
        "test_count",
        "srm_p_value",
        "srm_failed",
        "ks_features_checked",
        "ks_failed_features",
        "ok",
    )


def batch_check_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one error message for each check that a stored batch fails."""
    return _audit_ledger_batches(spark, data_dir).selectExpr(
        "assignment_dt", "explode(errors) AS error"
    )


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_warehouse(spark, data_dir)["assignment_ledger"]


def _audit_ledger_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_warehouse(spark, data_dir)
    return audit_batches(tables, tables["assignment_ledger"])

"""Ledger maintenance jobs, each writing to its own scratch directories."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import CORE_STRATA, DEFAULT_CONFIG
from holdfast.operators import ledger_audit
from holdfast.operators.history import LEDGER_COLUMNS
from holdfast.operators.reshape import combine_summaries
from holdfast.plans.backfill import backfill
from holdfast.plans.cycle import run_cycle
from holdfast.plans.ledger_load import load_batches
from holdfast.plans.monitoring import monitor_month
from holdfast.plans.monthly import dry_run_month, run_month
from holdfast.plans.versions import request_run, revise_strata, start_version
from holdfast.queries.months import (
    CLOSED_MONTH,
    NEXT_MONTH,
    REPORT_MONTH,
    WITHDRAWN_MONTH,
)
from holdfast.sources.ledger import Ledger
from holdfast.sources.staging import make_scratch_path
from holdfast.sources.warehouse import Warehouse, open_warehouse

SECOND_VERSION = replace(DEFAULT_CONFIG, salt="holdout_v2", version=2)
REVISED_STRATA = (*CORE_STRATA, "tranz_flag", "first_sim")
# Exclude the insert timestamp so that reruns produce the same result.
DETERMINISTIC_COLUMNS = tuple(name for name in LEDGER_COLUMNS if name != "created_at")
SRM_COLUMNS = ("control_count", "test_count", "control_share", "srm_p_value")


def monthly_holdout_job(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Run the monthly job on a copy of the ledger and return the updated copy."""
    tables = open_warehouse(spark, data_dir)
    ledger = _copy_ledger(tables)
    run_month(tables, ledger, month, make_scratch_path(spark, "reports"), dry_run=False)
    return ledger.read().select(*DETERMINISTIC_COLUMNS)


def monthly_holdout_dry_run(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Return a one-row summary of a dry run for the month."""
    tables = open_warehouse(spark, data_dir)
    run = dry_run_month(
        tables, tables["assignment_ledger"], month, make_scratch_path(spark, "reports")
    )
    return run.monitoring.summary.select(
        "report_dt",
        F.lit(run.status).alias("status"),
        "eligible_rows",
        "new_rows",
        "new_control",
        "inserted_rows",
        "deleted_rows",
        *SRM_COLUMNS,
        "ks_features_checked",
        "ks_significant",
    )


def monthly_holdout_replay(
    spark: SparkSession, data_dir: str, month: date = CLOSED_MONTH
) -> DataFrame:
    """Rerun a past month on a copy of the ledger and return the per-subscriber diff."""
    tables = open_warehouse(spark, data_dir)
    ledger = _copy_ledger(tables)
    run = run_month(
        tables, ledger, month, make_scratch_path(spark, "reports"), dry_run=False
    )
    in_month = F.col("assignment_dt") == month
    before_df = tables["assignment_ledger"].filter(in_month)
    after_df = ledger.read().filter(in_month)
    diff_df = ledger_audit.diff_batches(before_df, after_df)
    return diff_df.withColumn("refused", F.lit(bool(run.refusal_reasons)))


def holdout_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty ledger by running every month in order and return its rows."""
    ledger = Ledger(spark, make_scratch_path(spark, "ledger"))
    backfill(
        open_warehouse(spark, data_dir), ledger, make_scratch_path(spark, "reports")
    )
    return ledger.read().select(*DETERMINISTIC_COLUMNS)


def holdout_monitoring_job(
    spark: SparkSession, data_dir: str, month: date = CLOSED_MONTH
) -> DataFrame:
    """Return the key metrics from the monitoring reports of a closed month."""
    tables = open_warehouse(spark, data_dir)
    output_dir = make_scratch_path(spark, "reports")
    monitoring, paths = monitor_month(
        tables, tables["assignment_ledger"], month, output_dir
    )
    validations_df = spark.read.json(
        [paths["ledger_month"], paths["ledger_total"]],
        "inserted_rows bigint, total_assigned bigint, duplicate_rows_cnt bigint",
    )
    test_results_df = monitoring.summary.select(
        "report_dt",
        "status",
        "eligible_rows",
        "unassigned_rows",
        *SRM_COLUMNS,
        "srm_failed",
        "ks_features_checked",
        "ks_failed_features",
    )
    return combine_summaries(test_results_df, validations_df).fillna(
        {"inserted_rows": 0}
    )


def holdout_new_version(
    spark: SparkSession, data_dir: str, month: date = NEXT_MONTH
) -> DataFrame:
    """Start a second holdout version in ``month`` and return old and new groups per subscriber."""
    tables = open_warehouse(spark, data_dir)
    ledger = Ledger(spark, make_scratch_path(spark, "ledger"))
    output_dir = make_scratch_path(spark, "reports")
    history_df = tables["assignment_ledger"]
    _, transitions_df = start_version(
        tables, history_df, ledger, month, output_dir, SECOND_VERSION
    )
    return transitions_df


def holdout_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two monthly jobs, then screen each campaign's audience against the updated ledger."""
    tables = open_warehouse(spark, data_dir)
    output_dir = make_scratch_path(spark, "cycle")
    return run_cycle(
        tables, _copy_ledger(tables), [REPORT_MONTH, NEXT_MONTH], output_dir
    ).table


def holdout_design_revision_job(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Declare version 2 with additional strata, run the month under it and return the ledger.

    Two more runs are then requested, with a mismatched salt and the old version. Both are rejected.
    """
    tables = open_warehouse(spark, data_dir)
    output_dir = make_scratch_path(spark, "reports")
    ledger = _copy_ledger(tables)
    revise_strata(ledger, month, 2, REVISED_STRATA)
    for config in (replace(DEFAULT_CONFIG, version=2), SECOND_VERSION, DEFAULT_CONFIG):
        request_run(tables, ledger, month, output_dir, config)
    return ledger.read().select(*DETERMINISTIC_COLUMNS)


def ledger_create_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a ledger, load the existing batches into it and return its rows."""
    ledger = Ledger.create(spark, make_scratch_path(spark, "ledger"))
    load_batches(ledger, open_warehouse(spark, data_dir)["assignment_ledger"])
    return ledger.read()


def ledger_withdraw_month(
    spark: SparkSession, data_dir: str, month: date = WITHDRAWN_MONTH
) -> DataFrame:
    """Withdraw one month from a copy of the ledger and return the impact on each batch."""
    tables = open_warehouse(spark, data_dir)
    ledger = _copy_ledger(tables)
    ledger.withdraw_month(month)
    return ledger_audit.compute_withdrawal_impact(
        tables["assignment_ledger"], ledger.read()
    )


def _copy_ledger(tables: Warehouse) -> Ledger:
    ledger = Ledger.create(tables.spark, make_scratch_path(tables.spark, "ledger"))
    ledger.append(tables["assignment_ledger"])
    return ledger

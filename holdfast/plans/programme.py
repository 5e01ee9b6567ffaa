"""Build and store the programme-level tables: the monthly report and the treatment history."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_CONFIG, HoldoutConfig
from holdfast.functions.dates import parse_month
from holdfast.functions.values import first_match, total
from holdfast.operators import balance
from holdfast.operators.campaigns import build_campaign_members, measurable_effects
from holdfast.operators.history import (
    min_finite_aggs,
    aggregate_subscriber_months,
    with_group,
)
from holdfast.operators.ledger_audit import revalidate_batches
from holdfast.operators.programme import treatment_history
from holdfast.operators.reshape import collect_distinct_dates, combine_summaries
from holdfast.operators.suppression import audit_leakage
from holdfast.plans.selection import get_eligible_ids
from holdfast.session import run_concurrently
from holdfast.sources.files import JobOutput, write_parquet
from holdfast.sources.partitioned import PartitionedTable
from holdfast.sources.staging import stage, stage_with_count
from holdfast.sources.warehouse import CatalogWarehouse, Warehouse

log = logging.getLogger(__name__)

REPORT_INPUTS = ("monthly_mart", "assignment_ledger", "campaigns", "campaign_contacts")
REPORT_TABLE = "programme_report"
BALANCED = "balanced"
TREATMENT_HISTORY_SCHEMA = (
    "dt date, subs_id bigint, experiment_group string, assignment_dt date, contacts bigint, "
    "campaign_count bigint, prior_contacts bigint, baseline_revenue double, "
    "outcome_revenue double, outcome_active boolean"
)


def programme_report(
    warehouse: Warehouse, config: HoldoutConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report batch validity, subscriber base drift and incremental revenue for each mart month.

    A failed batch indicates a faulty split. If the batch passes but the full base fails, the
    groups have drifted apart since assignment.
    """
    mart, ledger, campaigns, contacts = (warehouse[name] for name in REPORT_INPUTS)
    tasks = {
        "batches": lambda: _compute_batch_metrics(ledger, mart, config),
        "base": lambda: _compute_base_metrics(ledger, mart, config),
        "campaigns": lambda: _compute_campaign_metrics(
            campaigns, contacts, ledger, mart
        ),
    }
    count_columns = ["campaign_count", "leaked_contacts", "measured_campaigns"]
    monthly_metrics = combine_summaries(
        *run_concurrently(warehouse.spark, tasks).values(), by=["dt"]
    )
    monthly_metrics = monthly_metrics.dropna(subset="base_ok").fillna(
        0, ["batch_rows", *count_columns]
    )
    diagnosis_rules = [
        (F.col("batch_rows") == 0, "no_batch"),
        (~F.col("batch_ok"), "split_faulty"),
        (~F.col("base_ok"), "base_drifted"),
    ]
    check_columns = [
        "batch_rows",
        "batch_ok",
        "control_share",
        "srm_failed",
        "ks_significant",
    ]
    diagnosis = first_match(diagnosis_rules, BALANCED).alias("diagnosis")
    return monthly_metrics.select(
        "dt", *check_columns, diagnosis, *count_columns, "incremental_revenue"
    )


def publish_report(
    warehouse: Warehouse,
    database: str,
    output_dir: str,
    config: HoldoutConfig = DEFAULT_CONFIG,
) -> JobOutput:
    """Publish :func:`programme_report` as a catalog table. Failed checks only log warnings.

    Data files are written to ``output_dir``. A rerun replaces the table and archives the old files.
    """
    path = write_parquet(programme_report(warehouse, config), output_dir, REPORT_TABLE)
    report = CatalogWarehouse(warehouse.spark, database).register(REPORT_TABLE, path)
    for row in (
        report.filter(F.col("diagnosis") != BALANCED)
        .select("dt", "diagnosis")
        .collect()
    ):
        log.warning("%s: %s", *row)
    return JobOutput(report, {"table": f"{database}.{REPORT_TABLE}", "files": path})


def save_treatment_history(
    warehouse: Warehouse,
    output_dir: str,
    month: str | date | None = None,
    config: HoldoutConfig = DEFAULT_CONFIG,
) -> JobOutput:
    """Write the treatment history partitioned by month.

    If ``month`` is given, only that partition is rebuilt.
    """
    months = [parse_month(month)] if month else None
    eligible_ids = get_eligible_ids(warehouse, months, config)
    mart = warehouse["monthly_mart"]
    ledger = warehouse["assignment_ledger"]
    contacts = warehouse["campaign_contacts"]
    staged_history = stage(treatment_history(eligible_ids, mart, ledger, contacts))
    path = f"{output_dir}/treatment_history"
    table = PartitionedTable(warehouse.spark, path, TREATMENT_HISTORY_SCHEMA, ["dt"])
    table.replace(staged_history)
    rebuilt_months = months or collect_distinct_dates(table.read(), "dt")
    for stale_month in set(rebuilt_months) - set(
        collect_distinct_dates(staged_history, "dt")
    ):
        table.retire(f"dt={stale_month}")
    return JobOutput(table.read(), {"history": path})


def _compute_batch_metrics(
    ledger: DataFrame, mart: DataFrame, config: HoldoutConfig
) -> DataFrame:
    batch_sizes = ledger.groupBy("assignment_dt").agg(F.count("*").alias("batch_rows"))
    check_results = revalidate_batches(ledger, mart, config).selectExpr(
        "assignment_dt", "ok AS batch_ok"
    )
    return stage(
        batch_sizes.join(check_results, "assignment_dt").withColumnRenamed(
            "assignment_dt", "dt"
        )
    )


def _compute_base_metrics(
    ledger: DataFrame, mart: DataFrame, config: HoldoutConfig
) -> DataFrame:
    subscribers = with_group(
        aggregate_subscriber_months(mart, min_finite_aggs(config.metrics)), ledger, "dt"
    )
    subscribers, row_count = stage_with_count(subscribers)
    check_results = balance.check_split(subscribers, config, ["dt"], row_count)
    select_exprs = [
        "dt",
        "control_share",
        "srm_failed",
        "ks_significant",
        "ok AS base_ok",
    ]
    return stage(check_results.selectExpr(*select_exprs))


def _compute_campaign_metrics(
    campaigns: DataFrame, contacts: DataFrame, ledger: DataFrame, mart: DataFrame
) -> DataFrame:
    campaign_metrics = combine_summaries(
        campaigns.selectExpr("campaign_id", "baseline_dt AS dt"),
        audit_leakage(contacts, ledger).select("campaign_id", "leaked_contacts"),
        measurable_effects(build_campaign_members(campaigns, mart, ledger)),
        by=["campaign_id"],
    )
    return stage(
        campaign_metrics.groupBy("dt").agg(
            F.count("*").alias("campaign_count"),
            total("leaked_contacts").alias("leaked_contacts"),
            F.count("effect").alias("measured_campaigns"),
            F.sum(F.col("test_n") * F.col("effect")).alias("incremental_revenue"),
        )
    )

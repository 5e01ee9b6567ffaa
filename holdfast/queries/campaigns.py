"""Queries for holdout suppression and campaign effect measurement."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import campaigns, suppression
from holdfast.operators.bootstrap import bootstrap_effects
from holdfast.operators.churn import compute_churn_scores
from holdfast.operators.effect_sizes import compute_min_detectable_effects
from holdfast.operators.history import with_group
from holdfast.operators.programme import compute_global_effect
from holdfast.plans.audiences import save_cleared_audiences
from holdfast.plans.programme import (
    REPORT_INPUTS,
    publish_report,
    save_treatment_history,
)
from holdfast.queries.months import REPORT_MONTH
from holdfast.sources.files import qualify_path
from holdfast.sources.staging import make_scratch_path
from holdfast.sources.warehouse import (
    CatalogWarehouse,
    FolderWarehouse,
    Warehouse,
    open_warehouse,
)


def suppress_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign audiences as exported for delivery, with the holdout excluded."""
    tables = open_warehouse(spark, data_dir)
    output_dir = make_scratch_path(spark, "audiences")
    return save_cleared_audiences(tables, tables["assignment_ledger"], output_dir).table


def holdout_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each campaign sent to holdout subscribers."""
    tables = open_warehouse(spark, data_dir)
    return suppression.audit_leakage(
        tables["campaign_contacts"], tables["assignment_ledger"]
    )


def campaign_control_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's effect on revenue and activity within its target population."""
    tables = open_warehouse(spark, data_dir)
    return campaigns.compute_campaign_effects(
        tables["campaigns"], _load_campaign_members(tables)
    )


def campaign_effect_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's revenue effect by targeting segment."""
    return campaigns.compute_effects_by_segment(
        _load_campaign_members(open_warehouse(spark, data_dir))
    )


def campaign_effect_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incremental revenue by campaign type and for the whole programme."""
    tables = open_warehouse(spark, data_dir)
    return campaigns.roll_up_effects(
        tables["campaigns"], _load_campaign_members(tables)
    )


def campaign_effect_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's revenue effect with a 95% bootstrap confidence interval."""
    return bootstrap_effects(_load_campaign_members(open_warehouse(spark, data_dir)))


def adjusted_campaign_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's revenue effect, adjusted for baseline group differences."""
    return campaigns.compute_adjusted_effects(
        _load_campaign_members(open_warehouse(spark, data_dir))
    )


def campaign_detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's minimum detectable effect (MDE) on revenue for its holdout size."""
    return compute_min_detectable_effects(
        _load_campaign_members(open_warehouse(spark, data_dir))
    )


def churn_risk_scores(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Return the group and churn score of each subscriber active in ``month``."""
    tables = open_warehouse(spark, data_dir)
    scores = compute_churn_scores(tables["monthly_mart"], month)
    scores_with_group = with_group(scores, tables["assignment_ledger"], "dt")
    return scores_with_group.select("subs_id", "experiment_group", "churn_score")


def global_holdout_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative incremental revenue from all marketing combined."""
    tables = open_warehouse(spark, data_dir)
    return compute_global_effect(tables["assignment_ledger"], tables["monthly_mart"])


def treatment_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible subscriber's group, subsequent contacts and outcomes by month."""
    tables = open_warehouse(spark, data_dir)
    return save_treatment_history(tables, make_scratch_path(spark, "history")).table


def programme_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report on group balance and campaign effects, as published to the catalog.

    Runs in a temporary sandbox database, where input files are registered as external tables.
    """
    tables = open_warehouse(spark, data_dir)
    output_dir = make_scratch_path(spark, "report")
    sandbox = CatalogWarehouse(spark, f"holdfast_{uuid.uuid4().hex}")
    location = qualify_path(spark, f"{output_dir}/database")
    spark.sql(
        f"CREATE DATABASE {sandbox.database} LOCATION {{location}}", location=location
    )
    try:
        if isinstance(tables, FolderWarehouse):
            for name in REPORT_INPUTS:
                sandbox.register(name, f"{tables.folder}/{name}.parquet")
            tables = sandbox
        return publish_report(tables, sandbox.database, output_dir).table
    finally:
        spark.sql(f"DROP DATABASE {sandbox.database} CASCADE")


def _load_campaign_members(tables: Warehouse) -> DataFrame:
    return campaigns.build_campaign_members(
        tables["campaigns"], tables["monthly_mart"], tables["assignment_ledger"]
    )

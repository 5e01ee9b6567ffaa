"""Queries for the monthly eligible population."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import eligibility, ledger_audit
from holdfast.operators.reconciliation import reconcile_sources
from holdfast.plans.selection import (
    build_eligibility_filter,
    get_eligible_ids,
    get_month_slice,
)
from holdfast.queries.months import REPORT_MONTH
from holdfast.sources.warehouse import open_warehouse


def eligible_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible subscriber IDs for each month."""
    return get_eligible_ids(open_warehouse(spark, data_dir))


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subscribers remaining after each exclusion rule, by month."""
    tables = open_warehouse(spark, data_dir)
    return build_eligibility_filter(tables).funnel(tables["subscription_snapshots"])


def population_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and departed eligible subscribers by month."""
    tables = open_warehouse(spark, data_dir)
    months_df = (
        eligibility.get_month_end_snapshots(tables["subscription_snapshots"])
        .select("dt")
        .distinct()
    )
    return eligibility.compute_population_flow(get_eligible_ids(tables), months_df)


def report_slice(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Return the monthly run's input: eligible subscribers' features and existing assignments."""
    tables = open_warehouse(spark, data_dir)
    return get_month_slice(tables, tables["assignment_ledger"], month)


def assignment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eligible subscribers with no assignment as of each month."""
    tables = open_warehouse(spark, data_dir)
    return ledger_audit.find_assignment_gaps(
        get_eligible_ids(tables), tables["monthly_mart"], tables["assignment_ledger"]
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers missing from the mart or snapshots, or duplicated in the mart."""
    tables = open_warehouse(spark, data_dir)
    mart_df = tables["monthly_mart"]
    snapshots_df = tables["subscription_snapshots"]
    return reconcile_sources(mart_df, snapshots_df, get_eligible_ids(tables))

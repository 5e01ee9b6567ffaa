"""Queries for selecting stratification columns and evaluating strata designs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import CANDIDATE_STRATA, CORE_STRATA, STORED_STRATA
from holdfast.functions.buckets import with_buckets
from holdfast.operators import design, design_search, policy, sketches
from holdfast.operators.design import SIZE_PERCENTILES, SMALL_STRATUM_THRESHOLDS, Design
from holdfast.plans.analysis import review_design, save_selection_form
from holdfast.queries.months import REPORT_MONTH
from holdfast.sources.staging import make_scratch_path
from holdfast.sources.warehouse import open_warehouse

CURRENT_CORE = Design("current_core", CORE_STRATA)
WITHOUT_BUCKETS = Design("without_buckets", STORED_STRATA)


def split_column_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which policy fields qualify as strata columns or balance metrics."""
    tables = open_warehouse(spark, data_dir)
    return policy.select_split_columns(
        tables["field_policy"], with_buckets(tables["monthly_mart"])
    )


def field_policy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics and a suggested decision for policy and requested fields."""
    tables = open_warehouse(spark, data_dir)
    mart_df = with_buckets(tables["monthly_mart"])
    report_df = policy.build_policy_report(
        tables["field_policy"], tables["field_requests"], mart_df
    )
    return report_df.drop("field_type")


def field_selection_template(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Build the business form for assigning field roles, with data types and quality metrics."""
    tables = open_warehouse(spark, data_dir)
    return save_selection_form(tables, month, make_scratch_path(spark, "form")).table


def strata_design_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stratum sizes for the core design with and without its bucket columns."""
    return _compare_designs(spark, data_dir, [WITHOUT_BUCKETS, CURRENT_CORE]).select(
        "dt",
        "design",
        "n_strata",
        "mean_strata_size",
        *SIZE_PERCENTILES,
        "largest_stratum",
        *[f"strata_lt_{size}" for size in (5, 10, 50)],
    )


def candidate_design_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each candidate column would fragment the core design."""
    return _compare_designs(
        spark, data_dir, design.build_candidate_designs(CURRENT_CORE)
    ).select(
        "dt",
        "design",
        "n_features",
        "n_strata",
        *SIZE_PERCENTILES,
        "strata_lt_10",
        "strata_lt_50",
        *[f"rows_share_lt_{size}_pct" for size in SMALL_STRATUM_THRESHOLDS],
        "verdict",
    )


def design_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the candidate designs' key metrics to long format."""
    return design.unpivot_key_metrics(candidate_design_sweep(spark, data_dir), ["dt"])


def design_depth_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fragmentation as the stored core columns are added one at a time."""
    depths = range(len(STORED_STRATA) + 1)
    designs = [Design(str(depth), extra=STORED_STRATA[:depth]) for depth in depths]
    metrics_df = _compare_designs(spark, data_dir, designs).withColumn(
        "depth", F.col("design").cast("int")
    )
    return metrics_df.select(
        "dt", "depth", "n_strata", *design.FRAGMENTATION_METRICS, "verdict"
    )


def design_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether each month's population supports more granular designs than the core."""
    mart_df = with_buckets(_load_mart(spark, data_dir))
    return design.evaluate_capacity(mart_df, design.build_capacity_designs(), ["dt"])


def strata_design_review_job(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Evaluate adding each policy field to the core design on a month's analysis dataset."""
    tables = open_warehouse(spark, data_dir)
    output_dir = make_scratch_path(spark, "design")
    return review_design(tables, month, output_dir).table


def strata_column_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change rate of each strata or candidate column."""
    return design_search.compute_column_stability(
        _load_mart(spark, data_dir), STORED_STRATA + CANDIDATE_STRATA
    )


def greedy_strata_selection(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Greedily select columns that best explain a month's revenue, within stratum size limits."""
    month_df = _load_mart(spark, data_dir).filter(F.col("dt") == month)
    return design_search.run_forward_selection(
        month_df, STORED_STRATA + CANDIDATE_STRATA, "revenue_total"
    )


def small_strata_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's stratum after collapsing small strata into coarser ones."""
    return design_search.collapse_small_strata(
        _load_mart(spark, data_dir), STORED_STRATA
    )


def approx_design_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many strata each remaining string or flag column would add."""
    mart_df = _load_mart(spark, data_dir)
    candidate_columns = [
        name
        for name, data_type in mart_df.dtypes
        if data_type in ("string", "smallint") and name not in STORED_STRATA
    ]
    return sketches.estimate_strata_growth(
        mart_df, STORED_STRATA, candidate_columns, ["dt"]
    )


def _load_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_warehouse(spark, data_dir)["monthly_mart"]


def _compare_designs(
    spark: SparkSession, data_dir: str, designs: Sequence[Design]
) -> DataFrame:
    return design.compare_designs(
        with_buckets(_load_mart(spark, data_dir)), designs, ["dt"]
    )

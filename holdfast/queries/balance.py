"""Monthly sample ratio and covariate balance checks for the control and test groups."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import BALANCE_METRICS, DEFAULT_CONFIG
from holdfast.functions.buckets import with_strata
from holdfast.operators import balance, drift
from holdfast.operators.effect_sizes import compute_standardized_differences
from holdfast.operators.history import (
    get_monthly_members,
    min_finite_aggs,
    aggregate_subscriber_months,
    with_group,
)
from holdfast.operators.raking import compute_raking_weights
from holdfast.operators.sampling import draw_sample
from holdfast.sources.staging import stage
from holdfast.sources.warehouse import open_warehouse


def group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers by month and group, including unassigned subscribers."""
    return balance.group_sizes(_load_subscribers(spark, data_dir, {}), ["dt"])


def srm_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each month's group sizes for sample ratio mismatch (SRM)."""
    return balance.run_ratio_test(_load_subscribers(spark, data_dir, {}), by=["dt"])


def ks_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the groups on each balance metric with a Kolmogorov-Smirnov (KS) test."""
    subscribers = _load_subscribers(spark, data_dir, min_finite_aggs(BALANCE_METRICS))
    return balance.ks_report(subscribers, by=["dt"])


def top_ks_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KS results with the strongest evidence of imbalance across all months."""
    return balance.strongest_signals(ks_balance_report(spark, data_dir), ["dt"])


def sampled_ks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KS statistics on a size-capped sample of each group."""
    subscribers = _load_subscribers(spark, data_dir, min_finite_aggs(BALANCE_METRICS))
    return balance.compute_sampled_ks_statistics(subscribers, BALANCE_METRICS, ["dt"])


def segment_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run KS tests per region, with false discovery rate (FDR) correction for multiple testing."""
    aggregations = {**min_finite_aggs(BALANCE_METRICS), "region": F.min("region")}
    subscribers = _load_subscribers(spark, data_dir, aggregations)
    return balance.ks_report(subscribers, by=["dt"], segments=["region"]).select(
        "dt",
        "region",
        "feature",
        "control_n",
        "test_n",
        "ks_stat",
        "p_value",
        "fdr_q_value",
        F.col("ks_significant_0_05").alias("significant"),
    )


def balance_effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag material standardized mean differences between the groups, regardless of sample size."""
    subscribers = _load_subscribers(spark, data_dir, min_finite_aggs(BALANCE_METRICS))
    return compute_standardized_differences(subscribers, ["dt"])


def capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, size-capped sample from each month's control and test groups."""
    members = stage(get_monthly_members(*_load_mart_and_ledger(spark, data_dir), {}))
    return draw_sample(members, ["dt", "experiment_group"])


def strata_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stratum's deviation from the target control share."""
    return balance.compute_strata_balance(
        _load_stratified_subscribers(spark, data_dir), DEFAULT_CONFIG, ["dt"]
    )


def top_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control share in each month's largest strata."""
    return balance.largest_strata(_load_stratified_subscribers(spark, data_dir), ["dt"])


def segment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment level's share of the control and test groups."""
    return drift.compute_segment_balance(*_load_mart_and_ledger(spark, data_dir))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and active subscribers by cohort, group and month."""
    return drift.compute_cohort_attrition(*_load_mart_and_ledger(spark, data_dir))


def group_propensity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the balance metrics jointly predict a subscriber's group."""
    return drift.fit_group_propensity(*_load_mart_and_ledger(spark, data_dir))


def control_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that match the holdout to the test group's segment totals."""
    return compute_raking_weights(*_load_mart_and_ledger(spark, data_dir))


def _load_mart_and_ledger(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = open_warehouse(spark, data_dir)
    return tables["monthly_mart"], tables["assignment_ledger"]


def _load_subscribers(
    spark: SparkSession, data_dir: str, figures: Mapping[str, Column]
) -> DataFrame:
    mart, ledger = _load_mart_and_ledger(spark, data_dir)
    return with_group(aggregate_subscriber_months(mart, figures), ledger, "dt")


def _load_stratified_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    mart, ledger = _load_mart_and_ledger(spark, data_dir)
    subscribers = aggregate_subscriber_months(
        with_strata(mart), {"strata_key": F.min("strata_key")}
    )
    return with_group(subscribers, ledger, "dt")

"""Measure drift between the control and test groups over time, while assignments stay fixed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import BALANCE_METRICS, CONTROL, GROUPS, STORED_STRATA
from holdfast.functions.labels import in_either_group, in_group
from holdfast.functions.values import level, safe_divide
from holdfast.operators.balance import group_counts
from holdfast.operators.history import (
    any_active,
    get_monthly_members,
    min_finite_aggs,
    aggregate_subscriber_months,
)
from holdfast.operators.logistic import fit_logistic, signed_log
from holdfast.operators.ranking import get_first_row_per_key
from holdfast.operators.reshape import (
    aggregate_by_value,
    collect_distinct_dates,
    typed_literal,
    create_literal_df,
)
from holdfast.sources.staging import stage

SEGMENTS = ("status", *STORED_STRATA)
PROPENSITY_PENALTY = 0.005


def compute_segment_balance(
    mart: DataFrame, ledger: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compute each segment level's share of control and test, and their difference, per month."""
    members = get_monthly_members(
        mart, ledger, {name: F.min(level(name)) for name in segments}
    )
    segment_columns = {name: F.col(name) for name in segments}
    level_counts = stage(
        aggregate_by_value(
            members, ["dt"], segment_columns, *group_counts(), name="segment"
        )
    )
    # Every segment covers the same members, so any one of them gives the group sizes.
    monthly_group_sizes = (
        level_counts.filter(F.col("segment") == segments[0])
        .groupBy("dt")
        .agg(*[F.sum(f"{group}_count").alias(f"{group}_size") for group in GROUPS])
    )
    return (
        level_counts.join(F.broadcast(monthly_group_sizes), "dt")
        .select(
            "dt",
            "segment",
            F.col("value").alias("level_name"),
            *[f"{g}_count" for g in GROUPS],
            *[
                safe_divide(f"{g}_count", f"{g}_size").alias(f"{g}_share")
                for g in GROUPS
            ],
        )
        .withColumn("share_gap", F.col("control_share") - F.col("test_share"))
    )


def compute_cohort_attrition(mart: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count present and active subscribers per first-assignment cohort, group and mart month."""
    cohort_keys = ["cohort_dt", "experiment_group"]
    sort_keys = ["cohort_dt", "created_at", "experiment_group"]
    assignments = ledger.withColumnRenamed("assignment_dt", "cohort_dt").select(
        "subs_id", *sort_keys
    )
    first_assignments = get_first_row_per_key(assignments, ["subs_id"], sort_keys)
    members = stage(first_assignments.filter(in_either_group()).drop("created_at"))
    monthly_counts = (
        aggregate_subscriber_months(mart, {"active": any_active()})
        .join(members, "subs_id")
        .groupBy(*cohort_keys, "dt")
        .agg(
            F.count("*").alias("present_count"),
            F.count_if("active").alias("active_count"),
        )
    )
    return (
        members.groupBy(*cohort_keys)
        .agg(F.count("*").alias("cohort_size"))
        .withColumn(
            "dt",
            F.explode(typed_literal(collect_distinct_dates(mart, "dt"), "array<date>")),
        )
        .filter(F.col("dt") >= F.col("cohort_dt"))
        .join(monthly_counts, [*cohort_keys, "dt"], "left")
        .fillna({"present_count": 0, "active_count": 0})
        .withColumn("active_share", safe_divide("active_count", "cohort_size"))
    )


def fit_group_propensity(
    mart: DataFrame, ledger: DataFrame, metrics: Sequence[str] = BALANCE_METRICS
) -> DataFrame:
    """Fit a propensity model of control membership for each month and return its coefficients.

    All coefficients except the intercept stay near zero while the groups are balanced.
    """
    feature_aggs = {
        name: signed_log(agg) for name, agg in min_finite_aggs(metrics).items()
    }
    members = stage(get_monthly_members(mart, ledger, feature_aggs).drop("subs_id"))
    month_key = F.unix_date("dt")
    models = fit_logistic(
        members, metrics, in_group(CONTROL), month_key, PROPENSITY_PENALTY
    )
    records = [
        {"dt": epoch_day, "term": term, "n": model.n, "coefficient": coefficient}
        for epoch_day, model in models.items()
        for term, coefficient in model.coefficients().items()
    ]
    schema = "dt int, term string, n bigint, coefficient double"
    coefficients = create_literal_df(mart.sparkSession, records, schema)
    return coefficients.withColumn("dt", F.date_from_unix_date("dt"))

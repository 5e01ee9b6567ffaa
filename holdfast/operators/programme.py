"""Programme-level treatment history and incremental revenue across all campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.config import GROUPS
from holdfast.functions.labels import in_either_group, in_group
from holdfast.functions.values import finite_or_null, total
from holdfast.operators.campaigns import OUTCOME_METRIC
from holdfast.operators.history import (
    any_active,
    next_month_value,
    aggregate_subscriber_months,
    with_assignment,
)
from holdfast.operators.ranking import get_first_row_per_key
from holdfast.operators.reshape import (
    collect_distinct_dates,
    typed_literal,
    combine_summaries,
)
from holdfast.operators.suppression import deduplicate_messages

# A cohort is included only if both groups are large enough to compute a sample variance.
MIN_GROUP_SIZE = 2


def treatment_history(
    eligible_df: DataFrame,
    mart_df: DataFrame,
    ledger_df: DataFrame,
    contacts_df: DataFrame,
) -> DataFrame:
    """Return the group and next month's contacts and outcome per eligible subscriber and mart month.

    Every input is first reduced to one row per ID and month, so that a single window over each
    ID's small partition can compute both prior contacts and next-month outcomes.
    """
    monthly_aggs = {
        "revenue": F.min(finite_or_null(OUTCOME_METRIC)),
        "active": any_active(),
    }
    contact_counts_df = (
        deduplicate_messages(contacts_df.dropna(subset="subs_id"))
        .groupBy(F.add_months(F.trunc("sent_at", "month"), -1).alias("dt"), "subs_id")
        .agg(
            F.count("*").alias("contacts"),
            F.count_distinct("campaign_id").alias("campaigns"),
        )
    )
    flagged_df = eligible_df.withColumn("eligible", F.lit(True))
    monthly_df = combine_summaries(
        flagged_df,
        aggregate_subscriber_months(mart_df, monthly_aggs),
        contact_counts_df,
        by=["dt", "subs_id"],
    )
    monthly_df = monthly_df.fillna(0, ["revenue", "contacts", "campaigns"])

    cumulative_contacts = F.sum("contacts").over(
        Window.partitionBy("subs_id").orderBy("dt")
    )
    has_next_month = F.add_months("dt", 1).isin(collect_distinct_dates(mart_df, "dt"))
    history_df = monthly_df.select(
        "dt",
        "subs_id",
        (F.col("eligible") & F.col("active").isNotNull()).alias("is_listed"),
        "contacts",
        F.col("campaigns").alias("campaign_count"),
        (cumulative_contacts - F.col("contacts")).alias("prior_contacts"),
        F.col("revenue").alias("baseline_revenue"),
        F.when(has_next_month, next_month_value("revenue", 0.0)).alias(
            "outcome_revenue"
        ),
        F.when(has_next_month, next_month_value("active", False)).alias(
            "outcome_active"
        ),
    )
    return with_assignment(
        history_df.filter("is_listed").drop("is_listed"), ledger_df, "dt"
    )


def compute_global_effect(
    ledger_df: DataFrame, mart_df: DataFrame, metric: str = OUTCOME_METRIC
) -> DataFrame:
    """Estimate the treatment effect per mart month, both monthly and cumulative since assignment.

    Each subscriber is counted once, under their first assignment, and missing monthly values are
    treated as zero. Test and control means are compared within each cohort, and cohorts are
    weighted by test group size.
    """
    order_cols = ["assignment_dt", "created_at", "experiment_group"]
    members_df = get_first_row_per_key(
        ledger_df.select("subs_id", *order_cols), ["subs_id"], order_cols
    )
    monthly_df = aggregate_subscriber_months(
        mart_df, {"value": F.min(finite_or_null(metric))}
    ).dropna(subset="value")
    series_df = monthly_df.groupBy("subs_id").agg(
        F.collect_list(F.struct("dt", "value")).alias("series")
    )

    def sum_values_after(start_date: Column) -> Column:
        in_range = F.filter(
            "series", lambda x: (x.dt > start_date) & (x.dt <= F.col("dt"))
        )
        range_sum = F.aggregate(
            F.sort_array(in_range), F.lit(0.0), lambda acc, x: acc + x.value
        )
        return F.coalesce(range_sum, F.lit(0.0))

    outcomes = {
        "": sum_values_after(F.date_sub("dt", 1)),
        "cumulative_": sum_values_after(F.col("assignment_dt")),
    }
    member_months_df = (
        members_df.filter(in_either_group())
        .join(series_df, "subs_id", "left")
        .withColumn(
            "dt",
            F.explode(
                typed_literal(collect_distinct_dates(mart_df, "dt"), "array<date>")
            ),
        )
        .filter("assignment_dt < dt")
        .withColumns({f"{prefix}value": value for prefix, value in outcomes.items()})
    )
    cohort_aggs = [F.count_if(in_group(group)).alias(f"{group}_n") for group in GROUPS]
    pooled_aggs = []
    for prefix in outcomes:
        control, test = (
            F.when(in_group(group), F.col(f"{prefix}value")) for group in GROUPS
        )
        variance = sum(
            F.try_divide(F.var_samp(arm), F.count(arm)) for arm in (control, test)
        )
        cohort_aggs += [
            (F.avg(test) - F.avg(control)).alias(f"{prefix}gap"),
            variance.alias(f"{prefix}var"),
        ]
        pooled_aggs += [
            F.expr(f"sum(test_n * {prefix}gap) / sum(test_n) AS {prefix}effect"),
            F.expr(
                f"sqrt(sum(pow(test_n, 2) * {prefix}var)) / sum(test_n) AS {prefix}std_error"
            ),
        ]
    cohorts_df = member_months_df.groupBy("dt", "assignment_dt").agg(*cohort_aggs)
    return (
        cohorts_df.filter(F.least("control_n", "test_n") >= MIN_GROUP_SIZE)
        .groupBy("dt")
        .agg(
            F.count("*").alias("cohort_count"),
            *[total(f"{group}_n").alias(f"{group}_n") for group in GROUPS],
            *pooled_aggs,
        )
        .withColumn("incremental_revenue", F.col("test_n") * F.col("effect"))
    )

"""Campaign effects, measured against the holdout members who match the campaign's targeting rule.

A campaign's population is selected from the mart in its baseline month, and its outcome is
measured in the following month. Comparing it with the whole holdout would introduce selection
bias from the targeting.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import GROUPS
from holdfast.functions.dates import add_one_month
from holdfast.functions.labels import in_either_group, in_group
from holdfast.functions.values import (
    MISSING,
    WHOLE_BASE,
    finite_or_null,
    level,
    safe_divide,
)
from holdfast.operators.history import with_group
from holdfast.operators.lookup import LookupTable
from holdfast.operators.reshape import (
    aggregate_by_value,
    collect_distinct_dates,
    typed_literal,
)

# Mart columns that a campaign can target through its matching "target_<name>" column.
TARGET_COLUMNS = ("active_ind", "status", "cust_level", "app_user")
OUTCOME_METRIC = "revenue_total"
GROUP_STAT_COLUMNS = ("control_n", "test_n", "control_mean", "test_mean")


def build_campaign_members(
    campaigns: DataFrame,
    mart: DataFrame,
    ledger: DataFrame,
    metric: str = OUTCOME_METRIC,
    segments: Sequence[str] = TARGET_COLUMNS,
) -> DataFrame:
    """Return one row per campaign and eligible control or test member, contacted or not.

    ``baseline`` and ``outcome`` hold the metric for the baseline month and the next month, with
    missing values filled with 0; ``active`` is 1 or 0 for the next month. If the next month is
    not in the mart yet, ``outcome`` and ``active`` are null. Each ``segments`` column holds the
    member's level.

    All shuffles move one row per month and subscriber, regardless of the number of campaigns.
    The targeting rules are joined last, in the same tasks that then aggregate the members.
    """
    rules = campaigns.select(
        "campaign_id",
        F.col("baseline_dt").alias("dt"),
        *[f"target_{name}" for name in TARGET_COLUMNS],
    )
    subscribers = _build_baseline_and_outcome(
        mart, collect_distinct_dates(rules, "dt"), metric, segments
    )
    members = with_group(subscribers, ledger, "dt").filter(in_either_group())

    def matches_rule(profile: Column) -> Column:
        targets = {name: F.col(f"target_{name}") for name in TARGET_COLUMNS}
        return reduce(
            and_, [t.isNull() | (t == profile[name]) for name, t in targets.items()]
        )

    def min_matching_level(name: str) -> Column:
        levels = F.filter("profiles", matches_rule)[name].cast("array<string>")
        return F.array_min(F.transform(levels, lambda x: F.coalesce(x, F.lit(MISSING))))

    targeted = LookupTable(rules, ["dt"], staged=True).attach(
        members, "inner", F.exists("profiles", matches_rule)
    )
    return targeted.withColumns({n: min_matching_level(n) for n in segments}).select(
        "campaign_id",
        "subs_id",
        *segments,
        "experiment_group",
        "baseline",
        "outcome",
        "active",
    )


def compute_campaign_effects(campaigns: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each campaign's effect, along with per-group size, mean outcome and active rate."""
    stats = members.groupBy("campaign_id").agg(
        *_group_size_and_mean_aggs(),
        *[
            F.var_samp(v).alias(f"{g}_variance")
            for g, v in _values_by_group("outcome").items()
        ],
        *[
            F.avg(v).alias(f"{g}_active_rate")
            for g, v in _values_by_group("active").items()
        ],
    )
    std_error = F.sqrt(
        safe_divide("control_variance", "control_n")
        + safe_divide("test_variance", "test_n")
    )
    return (
        campaigns.select("campaign_id")
        .join(stats, "campaign_id", "left")
        .fillna({"control_n": 0, "test_n": 0})
        .select(
            "campaign_id",
            *GROUP_STAT_COLUMNS,
            _effect_expr().alias("effect"),
            std_error.alias("std_error"),
            *[f"{group}_active_rate" for group in GROUPS],
        )
    )


def measurable_effects(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return sizes, means and ``effect`` for campaigns with non-null outcomes in both groups."""
    stats = members.groupBy("campaign_id").agg(
        *_group_size_and_mean_aggs(), *extra_aggs
    )
    return stats.withColumn("effect", _effect_expr()).filter(
        F.col("effect").isNotNull()
    )


def compute_effects_by_segment(
    members: DataFrame, segments: Sequence[str] = TARGET_COLUMNS
) -> DataFrame:
    """Compute each campaign's effect for every level of every segment."""
    level_stats = aggregate_by_value(
        members.filter(F.col("outcome").isNotNull()),
        ["campaign_id"],
        {name: F.col(name) for name in segments},
        *_group_size_and_mean_aggs(),
        name="segment",
    )
    effects = level_stats.withColumnRenamed("value", "level_name").withColumn(
        "effect", _effect_expr()
    )
    return effects.select(
        "campaign_id", "segment", "level_name", *GROUP_STAT_COLUMNS, "effect"
    )


def roll_up_effects(campaigns: DataFrame, members: DataFrame) -> DataFrame:
    """Roll up per-campaign effects into incremental revenue by campaign kind and in total."""
    kinds = campaigns.select(
        "campaign_id", level("campaign_kind").alias("campaign_kind")
    )
    return (
        measurable_effects(members)
        .join(kinds, "campaign_id")
        .rollup("campaign_kind")
        .agg(
            (F.grouping("campaign_kind") == 1).alias("is_total"),
            F.count("*").alias("campaign_count"),
            F.sum("test_n").alias("test_n"),
            F.sum(F.col("test_n") * F.col("effect")).alias("incremental_revenue"),
        )
        .fillna({"campaign_kind": WHOLE_BASE})
        .withColumn("effect", safe_divide("incremental_revenue", "test_n"))
    )


def compute_adjusted_effects(members: DataFrame) -> DataFrame:
    """Compute each campaign's effect adjusted for the groups' baseline difference (ANCOVA).

    This is the least-squares regression of the outcome on the group and the baseline. The baseline
    coefficient equals the pooled within-group slope, so a single aggregation is enough.
    """
    control, test = _values_by_group("baseline").values()
    has_variance = (F.max(control) > F.min(control)) | (F.max(test) > F.min(test))
    pooled_sxy = F.regr_sxy("outcome", control) + F.regr_sxy("outcome", test)
    pooled_sxx = F.regr_sxx("outcome", control) + F.regr_sxx("outcome", test)
    fitted = measurable_effects(
        members,
        F.when(has_variance, safe_divide(pooled_sxy, pooled_sxx))
        .otherwise(0.0)
        .alias("baseline_slope"),
        (F.avg(test) - F.avg(control)).alias("baseline_gap"),
    )
    return fitted.select(
        "campaign_id",
        "control_n",
        "test_n",
        F.col("effect").alias("raw_effect"),
        "baseline_slope",
        F.expr("effect - baseline_slope * baseline_gap AS adjusted_effect"),
    )


def _build_baseline_and_outcome(
    mart: DataFrame, months: Sequence[date], metric: str, segments: Sequence[str]
) -> DataFrame:
    """Aggregate distinct ``profiles`` and baseline and next-month values per baseline month and id."""
    next_month = {month: add_one_month(month) for month in months}
    baselines_by_month = defaultdict(list)
    for month in months:
        baselines_by_month[month].append(month)
        baselines_by_month[next_month[month]].append(month)
    rows = mart.filter(F.col("dt").isin(list(baselines_by_month)))
    available_months = collect_distinct_dates(rows, "dt")
    has_next_month = F.col("dt").isin(
        [month for month in months if next_month[month] in available_months]
    )

    entries = [
        {"key": dt, "value": baselines} for dt, baselines in baselines_by_month.items()
    ]
    baseline_map = F.map_from_entries(
        typed_literal(entries, "array<struct<key: date, value: array<date>>>")
    )
    is_baseline = F.col("row_dt") == F.col("dt")
    value = finite_or_null(metric)
    profile = F.struct(*dict.fromkeys([*TARGET_COLUMNS, *segments]))
    return (
        rows.withColumnRenamed("dt", "row_dt")
        .withColumn("dt", F.explode(baseline_map[F.col("row_dt")]))
        .groupBy("dt", "subs_id")
        .agg(
            F.collect_set(F.when(is_baseline, profile)).alias("profiles"),
            F.min(F.when(is_baseline, value)).alias("baseline"),
            F.min(F.when(~is_baseline, value)).alias("outcome"),
            F.max(F.when(~is_baseline & (F.col("active_ind") == 1), 1.0)).alias(
                "active"
            ),
        )
        .fillna(0.0, ["baseline", "outcome", "active"])
        .withColumns(
            {
                name: F.when(has_next_month, F.col(name))
                for name in ("outcome", "active")
            }
        )
    )


def _values_by_group(name: str) -> Mapping[str, Column]:
    return {group: F.when(in_group(group), F.col(name)) for group in GROUPS}


def _group_size_and_mean_aggs() -> list[Column]:
    sizes = [F.count_if(in_group(group)).alias(f"{group}_n") for group in GROUPS]
    return sizes + [
        F.avg(v).alias(f"{g}_mean") for g, v in _values_by_group("outcome").items()
    ]


def _effect_expr() -> Column:
    return F.col("test_mean") - F.col("control_mean")

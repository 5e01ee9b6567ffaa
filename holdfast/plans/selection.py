"""Select the monthly input: eligible subscribers, their features and existing assignments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_CONFIG, HoldoutConfig
from holdfast.functions.buckets import get_source_columns
from holdfast.functions.dates import month_end
from holdfast.operators.eligibility import (
    SNAPSHOT_COLUMNS,
    EligibilityFilter,
    deduplicate_by_id,
)
from holdfast.operators.history import attach_history
from holdfast.operators.reshape import collect_distinct_dates
from holdfast.sources.schemas import require_columns
from holdfast.sources.warehouse import Warehouse

# Mart columns included in a slice, in mart order. This order also breaks ties when deduplicating.
SLICE_COLUMNS = (
    "cust_level",
    "status",
    "periodicity",
    "balance_end",
    "tranz_flag",
    "days_without_payment",
    "total_recharge",
    "flag_4g",
    "usage_internet",
    "revenue_total_interconnect",
    "revenue_total",
    "active_ind",
    "region",
    "flag_abonka",
    "total_mou",
    "first_sim",
    "app_user",
    "balance_user",
    "multiplay",
    "lifetime_total",
)


def build_eligibility_filter(
    warehouse: Warehouse, config: HoldoutConfig = DEFAULT_CONFIG
) -> EligibilityFilter:
    """Build the eligibility filter from the warehouse's package and carrier lookup tables."""
    packages = warehouse["subscription_packages"]
    carriers = warehouse["carrier_numbers"]
    return EligibilityFilter(packages, carriers, config.eligibility)


def get_eligible_ids(
    warehouse: Warehouse,
    months: Sequence[date] | None = None,
    config: HoldoutConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the eligible ``subs_id`` values per ``dt`` for ``months`` (default: all months)."""
    snapshots = warehouse["subscription_snapshots"]
    require_columns(snapshots, SNAPSHOT_COLUMNS, "The subscription snapshot")
    if months is None:
        months = {
            day.replace(day=1) for day in collect_distinct_dates(snapshots, "eff_dt")
        }
    # Filter on literal dates so predicate pushdown can skip the mid-month snapshots.
    snapshots = snapshots.filter(F.col("eff_dt").isin(sorted(map(month_end, months))))
    return build_eligibility_filter(warehouse, config).ids(snapshots)


def get_eligible_subscribers(
    warehouse: Warehouse, months: Sequence[date], config: HoldoutConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one mart row per eligible subscriber and ``dt``, with the columns a split requires."""
    mart = warehouse["monthly_mart"]
    columns = list(
        dict.fromkeys(
            [*SLICE_COLUMNS, *get_source_columns(config.strata), *config.metrics]
        )
    )
    require_columns(mart, ["dt", "subs_id", *columns], "The monthly mart")
    # For a single month, key on subs_id alone so the join with history reuses the same shuffle.
    join_keys = ["subs_id"] if len(months) == 1 else ["dt", "subs_id"]
    deduplicated = deduplicate_by_id(
        mart.filter(F.col("dt").isin(list(months))), columns, join_keys
    )
    eligible = deduplicated.join(
        get_eligible_ids(warehouse, months, config), join_keys, "left_semi"
    )
    return (
        eligible if "dt" in join_keys else eligible.withColumn("dt", F.lit(months[0]))
    )


def get_month_slice(
    warehouse: Warehouse,
    history: DataFrame,
    month: date,
    config: HoldoutConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return :func:`get_eligible_subscribers` with each assignment as of ``month``, if any."""
    subscribers = get_eligible_subscribers(warehouse, [month], config).drop("dt")
    return attach_history(subscribers, history, month)

"""Monthly eligibility: live, commercial, own-brand lines, excluding machine-to-machine (M2M)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_RULES, EligibilityRules
from holdfast.functions.values import first_match, total
from holdfast.operators.lookup import LookupTable
from holdfast.operators.ranking import get_first_row_per_key
from holdfast.sources.schemas import require_columns

SNAPSHOT_COLUMNS = (
    "subscription_id",
    "eff_dt",
    "subs_termination_time",
    "subs_msisdn",
    "subs_category",
)
PACKAGE_COLUMNS = ("subscription_id", "package_code", "subspack_deactivated_at")


class EligibilityFilter:
    """Exclusion rules and their lookup tables, prepared once and reusable across snapshots."""

    def __init__(
        self,
        packages: DataFrame,
        carriers: DataFrame,
        rules: EligibilityRules = DEFAULT_RULES,
    ) -> None:
        self._machines = get_m2m_subscriptions(packages, rules)
        self._excluded = LookupTable(
            get_excluded_numbers(carriers, rules), ["subs_msisdn"], staged=True
        )
        self._is_commercial = is_commercial(rules)

    def ids(self, snapshots: DataFrame) -> DataFrame:
        """Return one row per month ``dt`` and ``subs_id`` that is eligible at month end.

        A single line must be live, commercial and own-brand at once. Lines are deduplicated before
        the join on the id, so a reseller with many lines does not skew the join.
        """
        lines = get_month_end_snapshots(snapshots).filter(
            F.col("subs_id").isNotNull() & is_live() & self._is_commercial
        )
        own_brand_lines = self._excluded.attach(lines, "left_anti")
        candidates = own_brand_lines.select("dt", "subs_id").distinct()
        return candidates.join(self._machines, _is_m2m(), "left_anti")

    def funnel(self, snapshots: DataFrame) -> DataFrame:
        """Count the ids remaining after each successive exclusion, per month.

        Each line is scored by the number of consecutive filters it passes, and each id takes its
        maximum line score. This needs one aggregation instead of five distinct counts.
        """
        lines = self._excluded.attach(get_month_end_snapshots(snapshots))
        is_live_own_brand = is_live() & F.col("is_excluded").isNull()
        score_cases = [
            (is_live_own_brand & self._is_commercial, 3),
            (is_live_own_brand, 2),
            (is_live(), 1),
        ]
        id_scores = lines.groupBy("dt", "subs_id").agg(
            F.max(first_match(score_cases, 0)).alias("passed")
        )
        steps = {
            "listed": F.col("passed") >= 0,
            "live": F.col("passed") >= 1,
            "own_brand": F.col("passed") >= 2,
            "commercial": F.col("passed") >= 3,
            "eligible": (F.col("passed") >= 3) & F.col("machine_id").isNull(),
        }
        return (
            id_scores.join(self._machines, _is_m2m(), "left")
            .groupBy("dt")
            .agg(
                *[
                    F.count(F.when(cond, F.col("subs_id"))).alias(name)
                    for name, cond in steps.items()
                ]
            )
        )


def compute_population_flow(eligible: DataFrame, months: DataFrame) -> DataFrame:
    """Count new, retained, returned and departed subscribers for each ``dt`` in ``months``."""
    subscriber_window = Window.partitionBy("subs_id").orderBy("dt")
    month = F.col("dt")
    next_month = F.add_months("dt", 1)
    with_adjacent_months = eligible.withColumns(
        {
            "before": F.lag("dt").over(subscriber_window),
            "after": F.lead("dt").over(subscriber_window),
        }
    )
    entry_status = first_match(
        [
            (F.col("before").isNull(), "new"),
            (F.add_months("before", 1) == month, "retained"),
        ],
        "returned",
    )
    exit_status = F.when(~F.col("after").eqNullSafe(next_month), "left")
    stacked = F.stack(F.lit(2), month, entry_status, next_month, exit_status)
    transitions = with_adjacent_months.select(stacked.alias("dt", "move"))
    transition = F.col("move")
    return (
        months.join(transitions.groupBy("dt", "move").count(), "dt", "left")
        .groupBy("dt")
        .agg(
            total("count", transition != "left").alias("eligible_count"),
            *[
                total("count", transition == status).alias(f"{status}_count")
                for status in ("new", "retained", "returned", "left")
            ],
        )
    )


def deduplicate_by_id(
    mart: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Deduplicate mart rows on ``keys``, keeping the first when sorted by ``columns``, nulls last.

    NaN is treated as null. The ordering depends only on values, so reruns are deterministic.
    """
    df = mart.select(*keys, *columns)
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    df = df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_columns}
    )
    sort_keys = [sort_key for name in columns for sort_key in (F.isnull(name), name)]
    return get_first_row_per_key(df, keys, sort_keys)


def get_month_end_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshot rows for each month's last day, with the month's first day as ``dt``."""
    require_columns(snapshots, SNAPSHOT_COLUMNS, "The subscription snapshot")
    return (
        snapshots.filter(F.col("eff_dt") == F.last_day("eff_dt"))
        .select(*SNAPSHOT_COLUMNS, F.trunc("eff_dt", "month").alias("dt"))
        .withColumnRenamed("subscription_id", "subs_id")
    )


def is_live() -> Column:
    """Return whether a line's termination date is after the first of the month; null if unknown."""
    return F.col("subs_termination_time").cast("date") > F.col("dt")


def is_commercial(rules: EligibilityRules = DEFAULT_RULES) -> Column:
    """Return whether a line has a non-null category that is not excluded (staff or testing)."""
    category = F.lower("subs_category")
    condition = category.isNotNull()
    for keyword in rules.excluded_categories:
        condition &= ~category.contains(keyword.lower())
    return condition


def get_excluded_numbers(
    carriers: DataFrame, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the phone numbers of the excluded carrier as ``subs_msisdn``."""
    require_columns(carriers, ["msisdn", "carrier"], "The carrier dictionary")
    excluded = carriers.filter(F.col("carrier") == rules.excluded_carrier)
    return excluded.select(
        F.col("msisdn").alias("subs_msisdn"), F.lit(True).alias("is_excluded")
    )


def get_m2m_subscriptions(
    packages: DataFrame, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Return each id that ever had the M2M package, with an active flag and last deactivation time."""
    require_columns(packages, PACKAGE_COLUMNS, "The package history")
    return (
        packages.filter(F.col("package_code") == rules.machine_package)
        .groupBy(F.col("subscription_id").alias("machine_id"))
        .agg(
            F.bool_or(F.isnull("subspack_deactivated_at")).alias("still_machine"),
            F.max("subspack_deactivated_at").alias("machine_until"),
        )
    )


def _is_m2m() -> Column:
    last_day_start = F.last_day("dt").cast("timestamp_ntz")
    is_active = F.col("still_machine") | (F.col("machine_until") > last_day_start)
    return (F.col("subs_id") == F.col("machine_id")) & is_active

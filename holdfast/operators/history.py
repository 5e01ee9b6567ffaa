"""Point-in-time lookups of subscriber assignments in the ledger."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import latest_first_sort_key
from holdfast.functions.labels import in_either_group
from holdfast.functions.values import finite_or_null
from holdfast.operators.ranking import get_first_row_per_key

LEDGER_COLUMNS = (
    "subs_id",
    "first_seen_dt",
    "assignment_dt",
    "experiment_group",
    "is_control",
    "split_hash",
    "control_share",
    "salt",
    "assignment_version",
    "created_at",
)
# Ledger columns included in a monthly slice, each with the prefix "existing_".
HISTORY_COLUMNS = (
    "experiment_group",
    "is_control",
    "assignment_dt",
    "first_seen_dt",
    "split_hash",
    "control_share",
    "salt",
    "assignment_version",
)


def latest_assignments(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each id's most recently written row from its latest batch up to ``as_of``.

    Remaining ties are broken by group and then by the other columns, in ascending order, so the
    result never depends on row order.
    """
    if as_of is not None:
        ledger = ledger.filter(F.col("assignment_dt") <= as_of)
    sort_keys = [
        latest_first_sort_key("assignment_dt"),
        latest_first_sort_key("created_at"),
        "experiment_group",
    ]
    return get_first_row_per_key(ledger.select(*LEDGER_COLUMNS), ["subs_id"], sort_keys)


def attach_history(subscribers: DataFrame, ledger: DataFrame, as_of: date) -> DataFrame:
    """Add the assignment in effect on ``as_of`` as ``existing_`` columns, null if there is none."""
    existing = latest_assignments(ledger, as_of).select(
        "subs_id", *[F.col(name).alias(f"existing_{name}") for name in HISTORY_COLUMNS]
    )
    return subscribers.join(existing, "subs_id", "left")


def get_batch_groups(ledger: DataFrame) -> DataFrame:
    """Return one row per batch and id, with the most recently written group."""
    latest_record = F.min(
        F.struct(latest_first_sort_key("created_at"), "experiment_group")
    )
    return ledger.groupBy("assignment_dt", "subs_id").agg(
        latest_record["experiment_group"].alias("experiment_group")
    )


def build_group_periods(ledger: DataFrame) -> DataFrame:
    """Build each id's group validity periods, from ``valid_from`` to ``valid_until`` (exclusive).

    An id has at most one period per batch, even if it has duplicate ledger rows.
    """
    subscriber_window = Window.partitionBy("subs_id").orderBy("assignment_dt")
    return get_batch_groups(ledger).select(
        "subs_id",
        "experiment_group",
        F.col("assignment_dt").alias("valid_from"),
        F.lead("assignment_dt").over(subscriber_window).alias("valid_until"),
    )


def in_period(time_col: str) -> Column:
    """Return whether the date of ``time_col`` is in a period from :func:`build_group_periods`."""
    event_date = F.col(time_col).cast("date")
    valid_until = F.col("valid_until")
    return (F.col("valid_from") <= event_date) & (
        valid_until.isNull() | (event_date < valid_until)
    )


def with_group(df: DataFrame, ledger: DataFrame, time_col: str) -> DataFrame:
    """Add the ``experiment_group`` in effect on each row's date; null if there is none.

    Aggregate ``df`` first, so that each id has at most one row per day and campaign. For raw
    rows, wrap :func:`build_group_periods` in a ``LookupTable``.
    """
    return _with_period(df, ledger, time_col).drop("valid_from")


def with_assignment(df: DataFrame, ledger: DataFrame, time_col: str) -> DataFrame:
    """Add the group as :func:`with_group` does, along with its ``assignment_dt``."""
    return _with_period(df, ledger, time_col).withColumnRenamed(
        "valid_from", "assignment_dt"
    )


def _with_period(df: DataFrame, ledger: DataFrame, time_col: str) -> DataFrame:
    periods = build_group_periods(ledger).withColumnRenamed("subs_id", "_assigned_id")
    id_matches = F.col("subs_id") == F.col("_assigned_id")
    joined = df.join(periods, id_matches & in_period(time_col), "left")
    return joined.drop("_assigned_id", "valid_until")


def aggregate_subscriber_months(
    mart: DataFrame, aggs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate the mart to one row per month and id, using the given named aggregates."""
    if not aggs:
        return mart.select("dt", "subs_id").distinct()
    return mart.groupBy("dt", "subs_id").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )


def next_month_value(name: str, default: object) -> Column:
    """Return the id's value of column ``name`` one month later, or ``default`` if there is none.

    Use this on the output of :func:`aggregate_subscriber_months`.
    """
    epoch_day = F.unix_date("dt")
    # A month is 28 to 31 days; the filter below excludes other dates that fall in this range.
    lookahead_window = (
        Window.partitionBy("subs_id").orderBy(epoch_day).rangeBetween(28, 31)
    )
    candidates = F.collect_list(F.struct("dt", name)).over(lookahead_window)
    matches = F.filter(candidates, lambda row: row["dt"] == F.add_months("dt", 1))
    return F.coalesce(F.get(matches, 0)[name], F.lit(default))


def get_monthly_members(
    mart: DataFrame, ledger: DataFrame, aggs: Mapping[str, Column]
) -> DataFrame:
    """Return monthly aggregates and the group for each id in control or test that month."""
    subscriber_months = with_group(
        aggregate_subscriber_months(mart, aggs), ledger, "dt"
    )
    return subscriber_months.filter(in_either_group())


def min_finite_aggs(metrics: Sequence[str]) -> dict[str, Column]:
    """Return aggregates that deduplicate an id's metrics by taking each minimum finite value."""
    return {name: F.min(finite_or_null(name)) for name in metrics}


def any_active() -> Column:
    """Return an aggregate that is true if any of an id's rows is marked active."""
    return F.count_if(F.col("active_ind") == 1) > 0

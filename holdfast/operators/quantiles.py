"""Exact, linearly interpolated quantiles from tables of value counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import magnitude_block
from holdfast.operators.ranking import with_running_totals


def interpolated_quantile(value: str, weight: str, p: float) -> Column:
    """Return an aggregate for the ``p`` quantile of ``value`` over :func:`with_running_totals` output."""
    rank = f"({weight}_total - 1) * {p}D"
    lower = f"min({value}) FILTER (WHERE {weight}_upto > floor({rank}))"
    upper = f"min({value}) FILTER (WHERE {weight}_upto > ceil({rank}))"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")


def covers_rank(ranks: Iterable[str], weight: str) -> Column:
    """Check whether a row's running total range contains any of the given ranks.

    ``ranks`` are zero-based SQL expressions. A fractional rank matches both its floor and ceiling.
    """
    conditions = [
        f"({r} > {weight}_upto - {weight} - 1 AND {r} < {weight}_upto)" for r in ranks
    ]
    return F.expr(" OR ".join(conditions) or "false")


def compute_exact_quantiles(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
    value: str = "value",
    weight: str = "rows",
    at_most: int | None = None,
) -> DataFrame:
    """Return one row per group with a quantile column for each named probability.

    ``counts_df`` is a materialized table of finite values and their frequencies. Spark's
    ``percentile`` would buffer all of a group's values in one task's memory; this sorts only the
    few values near each target rank. ``at_most`` is an upper bound on the row count, if known.
    """
    ranks = [f"({weight}_total - 1) * {p}D" for p in probabilities.values()]
    target_rows_df = with_running_totals(
        counts_df.filter(F.col(value).isNotNull()).select(*group_cols, value, weight),
        group_cols,
        [value],
        [weight],
        at_most=at_most,
        staged=True,
        block=magnitude_block(value),
        keep=covers_rank(ranks, weight),
    )
    return target_rows_df.groupBy(*group_cols).agg(
        *[
            interpolated_quantile(value, weight, p).alias(name)
            for name, p in probabilities.items()
        ]
    )

"""Exact moments, quantiles and outlier rates of numeric columns, without shuffling raw values.

The first scan counts each column by magnitude block, which allows map-side aggregation and finds
the blocks containing the target ranks. The second scan counts distinct values in those blocks only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.values import (
    finite_or_null,
    magnitude_block,
    percent,
    safe_divide,
    total,
)
from holdfast.operators.lookup import LookupTable
from holdfast.operators.quantiles import compute_exact_quantiles, covers_rank
from holdfast.operators.reshape import (
    create_literal_df,
    explode_with_position,
    combine_summaries,
    replace_position_with_name,
)
from holdfast.sources.staging import stage, stage_with_count

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
IQR_MULTIPLIER = 1.5
Z_SCORE_THRESHOLD = 3.0
MIN_VALUES_FOR_OUTLIERS = 20
MOMENT_ORDERS = (2, 3, 4)


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a materialized table to ``group_cols``, ``feature``, ``value`` (null unless finite)."""
    return replace_position_with_name(
        _unpivot_with_position(df, columns, group_cols), columns
    )


def profile_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Return each column's finite value count ``n``, zero rate, range, moments and quantiles."""
    counts_df, num_rows = stage_with_count(
        count_values_near_ranks(df, columns, [], probabilities)
    )
    n = total("rows", F.isnotnull("value"))
    stats_df = counts_df.groupBy("feature").agg(
        n.alias("n"),
        percent(F.sum("zeros"), F.sum("rows")).alias("zero_pct"),
        F.min("value").alias("min_value"),
        F.max("highest").alias("max_value"),
        F.max("mean").alias("mean"),
        *spread_and_shape_exprs(
            n,
            F.max("unit"),
            *[safe_divide(F.sum(f"power_{k}"), n) for k in MOMENT_ORDERS],
        ),
    )
    quantiles_df = compute_exact_quantiles(
        counts_df, ["feature"], probabilities, at_most=num_rows
    )
    features_df = create_literal_df(
        df.sparkSession, [{"feature": c} for c in columns], "feature string"
    )
    return combine_summaries(
        features_df, stats_df, quantiles_df, by=["feature"]
    ).fillna({"n": 0})


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return the named quantiles for each group and column with at least one finite value."""
    counts_df = count_values_near_ranks(df, columns, group_cols, probabilities)
    staged_df, num_rows = stage_with_count(
        counts_df.select(*group_cols, "feature", "value", "rows")
    )
    return compute_exact_quantiles(
        staged_df, [*group_cols, "feature"], probabilities, at_most=num_rows
    )


def compute_outlier_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and the :func:`outlier_share_aggs` rates per column, using a third scan."""
    quartiles = {name: QUANTILES[name] for name in ("p25", "p75")}
    column_stats_df = stage(profile_numeric_columns(df, columns, quartiles))
    values_df = (
        unpivot_finite_values(df, columns)
        .dropna()
        .join(F.broadcast(column_stats_df), "feature")
    )
    rates_df = values_df.groupBy("feature").agg(
        *outlier_share_aggs(F.col("value"), F.lit(1))
    )
    return combine_summaries(
        column_stats_df.select("feature", "n"), rates_df, by=["feature"]
    )


def outlier_share_aggs(value: Column, row_count: Column) -> list[Column]:
    """Return aggregate expressions for the IQR and z-score outlier percentages."""
    n = F.sum(row_count)
    iqr_margin = IQR_MULTIPLIER * (F.col("p75") - F.col("p25"))
    rules = {
        "iqr_outlier_pct": (iqr_margin > 0)
        & ~value.between(F.col("p25") - iqr_margin, F.col("p75") + iqr_margin),
        "z_outlier_pct": safe_divide(F.abs(value - F.col("mean")), "std_pop")
        > Z_SCORE_THRESHOLD,
    }
    return [
        F.when(
            n >= MIN_VALUES_FOR_OUTLIERS, percent(total(row_count, is_outlier), n)
        ).alias(name)
        for name, is_outlier in rules.items()
    ]


def center_and_scale_exprs(
    min_value: Column, max_value: Column, mean: Column
) -> list[Column]:
    """Return a ``mean`` and scale (``unit``) that avoid cancellation and overflow in fourth powers."""
    return [
        F.when(max_value > min_value, mean).otherwise(min_value).alias("mean"),
        F.when(max_value > min_value, max_value - min_value)
        .otherwise(1.0)
        .alias("unit"),
    ]


def spread_and_shape_exprs(
    n: Column, scale: Column, m2: Column, m3: Column, m4: Column
) -> list[Column]:
    """Return standard deviations and bias-corrected skewness and excess kurtosis.

    ``m2``, ``m3`` and ``m4`` are the central moments of the values after dividing by ``scale``.
    """
    n = n.cast("double")
    skew = safe_divide(m3, m2**1.5) * F.sqrt(n * (n - 1)) / (n - 2)
    kurtosis = (
        ((n + 1) * (safe_divide(m4, m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
    )
    return [
        (scale * F.sqrt(safe_divide(m2 * n, n - 1))).alias("std"),
        (scale * F.sqrt(m2)).alias("std_pop"),
        F.when(n > 3, F.coalesce(skew, F.lit(0.0))).alias("skew"),
        F.when(n > 3, F.coalesce(kurtosis, F.lit(0.0))).alias("kurtosis"),
    ]


def count_values_near_ranks(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Count rows per ``value`` in the magnitude blocks that contain the target ranks.

    Every other block is aggregated to a single row, with its minimum as the ``value``.
    """
    keys = [*group_cols, "_position"]
    value = F.col("value")
    values_df = _unpivot_with_position(df, columns, group_cols).withColumn(
        "block", magnitude_block(value)
    )
    blocks = values_df.dropna(subset="value").groupBy(*keys, "block")
    blocks = blocks.agg(
        F.count("*").alias("rows"),
        F.sum(value).alias("sum"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    running_total_exprs = {
        "rows_upto": F.sum("rows").over(Window.partitionBy(*keys).orderBy("block")),
        "rows_total": F.sum("rows").over(Window.partitionBy(*keys)),
    }
    is_target_block = covers_rank(
        [f"(rows_total - 1) * {p}D" for p in probabilities.values()], "rows"
    )
    summary_df = (
        blocks.withColumns(running_total_exprs)
        .groupBy(*keys)
        .agg(
            *center_and_scale_exprs(
                F.min("lowest"), F.max("highest"), F.sum("sum") / F.sum("rows")
            ),
            F.collect_list(F.when(is_target_block, F.col("block"))).alias("wanted"),
        )
    )
    if group_cols:
        joined_df = LookupTable(summary_df, keys).attach(values_df)
    else:
        column_stats_df = F.broadcast(summary_df)
        joined_df = values_df.join(column_stats_df, keys, "left")
    value_key = F.when(F.array_contains("wanted", F.col("block")), value).otherwise(0.0)
    deviation = (value - F.col("mean")) / F.col("unit")
    squared = deviation * deviation
    powers = dict(zip(MOMENT_ORDERS, (squared, squared * deviation, squared * squared)))
    counts_df = joined_df.groupBy(*keys, "block", value_key.alias("detail")).agg(
        F.count("*").alias("rows"),
        F.count_if(value == 0).alias("zeros"),
        F.min(value).alias("value"),
        F.max(value).alias("highest"),
        *[F.max(name).alias(name) for name in ("mean", "unit")],
        *[F.sum(power).alias(f"power_{k}") for k, power in powers.items()],
    )
    return replace_position_with_name(counts_df, columns)


def _unpivot_with_position(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    exploded_df = explode_with_position(
        df, {name: finite_or_null(name) for name in columns}, in_column_groups=True
    )
    return exploded_df.select(*group_cols, "_position", F.col("_value").alias("value"))

"""Winsorize heavy-tailed metrics at exact percentiles, for models and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import finite_or_null, safe_divide
from holdfast.operators.lookup import LookupTable
from holdfast.operators.measures import compute_column_quantiles, unpivot_finite_values
from holdfast.operators.reshape import union_by_name
from holdfast.sources.staging import stage

TAIL_QUANTILES = {"low": 0.01, "high": 0.99}
HISTOGRAM_BINS = 40


def winsorize(df: DataFrame, metrics: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Clip each metric to its 1st and 99th percentiles per ``by``. Non-finite values become null."""
    bounds = compute_column_quantiles(df, metrics, by, TAIL_QUANTILES)
    wide_bounds = bounds.groupBy(*by).agg(
        *[
            F.max(F.when(F.col("feature") == name, F.col(side))).alias(
                f"_{name}_{side}"
            )
            for name in metrics
            for side in TAIL_QUANTILES
        ]
    )
    clipped = {
        name: _clip(finite_or_null(name), f"_{name}_low", f"_{name}_high")
        for name in metrics
    }
    return (
        LookupTable(wide_bounds, by).attach(df).withColumns(clipped).select(*df.columns)
    )


def compute_clipped_histogram(
    df: DataFrame, metrics: Sequence[str], num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of each clipped metric, including empty bins.

    A metric that is constant after clipping has a single bin.
    """
    values = unpivot_finite_values(df, metrics).dropna().withColumn("rows", F.lit(1))
    metric_bounds = stage(compute_column_quantiles(df, metrics, [], TAIL_QUANTILES))
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_no = F.col("bin_no")
    bin_index = F.floor(
        safe_divide(num_bins * (_clip(F.col("value"), "low", "high") - low), span)
    )
    binned = values.join(F.broadcast(metric_bounds), "feature").withColumn(
        "bin_no",
        F.least(F.coalesce(bin_index, F.lit(0)) + 1, F.lit(num_bins)).cast("int"),
    )
    all_bin_nos = F.explode(
        F.sequence(F.lit(1), F.when(span > 0, num_bins).otherwise(1))
    )
    empty_bins = metric_bounds.withColumns({"bin_no": all_bin_nos, "rows": F.lit(0)})
    return (
        union_by_name([binned, empty_bins])
        .groupBy("feature", "bin_no", "low", "high")
        .agg(F.sum("rows").alias("row_count"))
        .select(
            "feature",
            "bin_no",
            (low + (bin_no - 1) * span / num_bins).alias("bin_low"),
            (low + bin_no * span / num_bins).alias("bin_high"),
            "row_count",
        )
    )


def _clip(value: Column, low_col: str, high_col: str) -> Column:
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.col(low_col)), F.col(high_col))
    )

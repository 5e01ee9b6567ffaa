"""Tail probabilities and multiple-testing correction as column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from holdfast.functions import kernels

# Midpoint rule for the complementary error function (Hunter and Regan, 1972). This step size and
# node count achieve double precision.
_QUADRATURE_STEP = 0.5
_SQUARED_NODES = [((k + 0.5) * _QUADRATURE_STEP) ** 2 for k in range(13)]


def erfc(x: Column) -> Column:
    """Compute the complementary error function for ``x >= 0``; Spark has no built-in for it."""
    x_squared = x * x
    series = F.aggregate(
        F.lit(_SQUARED_NODES),
        F.lit(0.0),
        lambda acc, node: acc + F.exp(-node) / (x_squared + node),
    )
    pole_term = F.when(
        x < math.pi / _QUADRATURE_STEP,
        2 / (1 + F.exp(x * (2 * math.pi / _QUADRATURE_STEP))),
    ).otherwise(0.0)
    return x * (2 * _QUADRATURE_STEP / math.pi) * F.exp(-x_squared) * series + pole_term


def chi2_p_value(chi2: str) -> Column:
    """Return the upper-tail p-value of a chi-square statistic with one degree of freedom."""
    return erfc(F.sqrt(F.col(chi2) / 2))


def ks_p_value(statistic: str, first_n: str, second_n: str) -> Column:
    """Return the two-sided p-value of a two-sample Kolmogorov-Smirnov test; one row per test."""
    return F.arrow_udf(kernels.ks_p_values, "double")(statistic, first_n, second_n)


def fdr_q_value(p_value: str, partition_cols: Sequence[str] = ()) -> Column:
    """Return Benjamini-Hochberg q-values per partition; null p-values do not count as tests."""
    window = Window.partitionBy(*partition_cols).orderBy(F.desc_nulls_last(p_value))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_tests = F.count(p_value).over(full_window)
    ascending_rank = num_tests - F.count(p_value).over(running_window) + 1
    adjusted = F.min(F.col(p_value) * num_tests / ascending_rank).over(running_window)
    return F.when(F.col(p_value).isNotNull(), F.least(adjusted, F.lit(1.0)))

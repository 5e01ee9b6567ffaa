"""Standardized mean differences and minimum detectable effects for control and test groups."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import BALANCE_METRICS, GROUPS
from holdfast.functions.labels import in_group
from holdfast.functions.values import finite_or_null, percent, safe_divide
from holdfast.operators.reshape import melt

# Conventional threshold for a negligible difference, in standard deviations.
NEGLIGIBLE_DIFFERENCE = 0.1


def compute_standardized_differences(
    subjects: DataFrame,
    by: Sequence[str] = (),
    metrics: Sequence[str] = BALANCE_METRICS,
) -> DataFrame:
    """Compute the standardized mean difference (test minus control) per population and metric.

    Unlike a p-value, it does not scale with sample size, so it separates material drift from drift
    that is merely detectable. It is null if neither group varies or either has under two values.
    Two constant groups with different values are fully separated and are flagged as material.
    """
    melted = melt(
        subjects,
        [*by, "experiment_group"],
        {name: finite_or_null(name) for name in metrics},
    )
    control, test = (F.when(in_group(group), F.col("value")) for group in GROUPS)
    has_variance = (F.max(control) > F.min(control)) | (F.max(test) > F.min(test))
    pooled_stddev = F.when(
        has_variance, F.sqrt((F.var_samp(control) + F.var_samp(test)) / 2)
    )
    standardized_diff = safe_divide(F.avg(test) - F.avg(control), pooled_stddev)
    has_enough_values = F.least(F.count(control), F.count(test)) >= 2
    is_material = F.when(has_variance, F.abs(standardized_diff) > NEGLIGIBLE_DIFFERENCE)
    return melted.groupBy(*by, "feature").agg(
        F.count(control).alias("control_n"),
        F.count(test).alias("test_n"),
        standardized_diff.alias("standardized_difference"),
        is_material.when(has_enough_values, F.min(test) != F.min(control)).alias(
            "is_material"
        ),
    )


def compute_min_detectable_effects(
    members: DataFrame, alpha: float = 0.05, power: float = 0.8
) -> DataFrame:
    """Compute each campaign's minimum detectable effect at ``power``, using its own control group.

    Only the baseline month is used, so this can be computed before the campaign is sent.
    """
    z_multiplier = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    control_n, test_n = (F.count_if(in_group(group)) for group in GROUPS)
    variance = F.var_samp("baseline")
    min_effect = z_multiplier * F.sqrt(
        safe_divide(variance, control_n) + safe_divide(variance, test_n)
    )
    return members.groupBy("campaign_id").agg(
        control_n.alias("control_n"),
        test_n.alias("test_n"),
        F.avg("baseline").alias("baseline_mean"),
        min_effect.alias("detectable_effect"),
        percent(min_effect, F.abs(F.avg("baseline"))).alias("detectable_effect_pct"),
    )

"""Data quality risks derived from a profile: missing values, sentinel dates, outliers and skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.reshape import typed_literal, melt, position, within

# Minimum metric value at which a feature is flagged. Any sentinel date counts as a risk.
RISK_THRESHOLDS = {"missing": 30, "sentinel": 0, "outliers": 5, "skew": 2}
# Maximum number of features in each risk's ranking.
RANKING_LENGTHS = {"missing": 15, "sentinel": 10, "outliers": 15, "skew": 15}


def compute_risk_metrics(
    stats: DataFrame, non_measure_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``risk`` and ``feature`` for which the metric is defined.

    ``stats`` is a feature passport or a full profile. Outliers and skew are skipped for
    ``non_measure_cols``, numeric columns such as ids for which they are not meaningful.
    """
    is_measure = ~F.col("feature").isin(list(non_measure_cols))
    metrics = {
        "missing": F.col("missing_pct"),
        "sentinel": F.col("sentinel_pct"),
        "outliers": F.when(is_measure, F.col("iqr_outlier_pct")),
        "skew": F.when(is_measure, F.abs("skew")),
    }
    long_df = melt(stats, ["feature"], metrics, name="risk").dropna(subset="value")
    return long_df.select("risk", "feature", F.col("value").alias("metric_value"))


def features_at_risk(metrics: DataFrame) -> DataFrame:
    """Return the features that reach a risk's threshold, with the count of such features per risk."""
    value = F.col("metric_value")
    threshold = typed_literal(RISK_THRESHOLDS, "map<string,double>")[F.col("risk")]
    at_risk = metrics.filter((value > 0) & (value >= threshold))
    return at_risk.withColumn(
        "features_at_risk", within(["risk"], F.count("*")).cast("int")
    )


def worst_features(metrics: DataFrame) -> DataFrame:
    """Return the top features per risk by metric value, whether or not they reach the threshold."""
    is_zero_rate = F.col("risk").isin("missing", "sentinel") & (
        F.col("metric_value") == 0
    )
    rank = position(F.desc(F.round("metric_value", 6)), "feature", by=["risk"])
    top_n = typed_literal(RANKING_LENGTHS, "map<string,int>")[F.col("risk")]
    ranked = metrics.filter(~is_zero_rate).withColumn("sort_no", rank)
    return ranked.filter(F.col("sort_no") <= top_n)

"""Churn scoring with one model for both groups, so one targeting rule applies to test and control."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import BALANCE_METRICS, CANDIDATE_STRATA
from holdfast.functions.values import level
from holdfast.operators.history import (
    any_active,
    min_finite_aggs,
    aggregate_subscriber_months,
)
from holdfast.operators.logistic import fit_logistic, signed_log
from holdfast.operators.lookup import LookupTable
from holdfast.operators.reshape import collect_distinct_dates
from holdfast.sources.staging import stage

# Behavioural features only. Never use the experiment group, identifiers, gender or age.
NUMERIC_FEATURES = (
    *BALANCE_METRICS,
    "flag_4g",
    "flag_abonka",
    "app_user",
    *CANDIDATE_STRATA,
)
CATEGORICAL_FEATURES = ("status", "periodicity", "cust_level")
# Pseudo-count used to smooth each level's churn rate towards the base rate.
LEVEL_PRIOR_WEIGHT = 20
L2_PENALTY = 0.0005


def compute_churn_scores(
    mart: DataFrame,
    month: date,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Predict the probability that each subscriber active in ``month`` is inactive a month later.

    A logistic regression is trained on all earlier months whose following month is in the mart as
    of ``month``. If the training set is empty or has a single class, every subscriber gets the
    smoothed base rate. Categorical columns are target-encoded: every level, however rare, is
    represented by its own smoothed churn rate.
    """
    history = mart.filter(F.col("dt") <= month)
    feature_aggs = {
        name: signed_log(value) for name, value in min_finite_aggs(numeric_cols).items()
    }
    feature_aggs |= {name: F.min(level(name)) for name in categorical_cols}
    active = stage(
        aggregate_subscriber_months(
            history, {**feature_aggs, "active": any_active()}
        ).filter("active")
    )
    retained = active.select(
        F.col("dt").alias("next_dt"), "subs_id", F.lit(False).alias("churned")
    )
    train_df = stage(
        active.withColumn("next_dt", F.add_months("dt", 1))
        .filter(F.col("next_dt").isin(collect_distinct_dates(history, "dt")))
        .join(retained, ["next_dt", "subs_id"], "left")
        .fillna({"churned": True})
        .select(*feature_aggs, "churned")
    )
    base_rate = train_df.agg(
        (F.count_if("churned") + 0.5) / (F.count("*") + 1)
    ).first()[0]
    scoring_df = active.filter(F.col("dt") == month)
    for name in categorical_cols:
        encoding = LookupTable(
            _compute_level_log_odds(train_df, name, base_rate), [name]
        )
        train_df, scoring_df = (
            encoding.attach(df).fillna({f"{name}_risk": 0})
            for df in (train_df, scoring_df)
        )
    features = [*numeric_cols, *[f"{name}_risk" for name in categorical_cols]]
    model = fit_logistic(
        stage(train_df), features, F.col("churned"), F.lit(0), L2_PENALTY
    ).get(0)
    score = model.probability() if model else F.lit(base_rate)
    return scoring_df.select("dt", "subs_id", score.alias("churn_score"))


def _compute_level_log_odds(
    train_df: DataFrame, column: str, base_rate: float
) -> DataFrame:
    """Compute each level's smoothed log odds ratio of churn relative to the base rate."""
    rate = (F.count_if("churned") + LEVEL_PRIOR_WEIGHT * base_rate) / (
        F.count("*") + LEVEL_PRIOR_WEIGHT
    )
    odds_ratio = rate / (1 - rate) * (1 - base_rate) / base_rate
    return train_df.groupBy(column).agg(F.log(odds_ratio).alias(f"{column}_risk"))

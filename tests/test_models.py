"""Tests for profiling, strata design, resampling and model fitting against known results."""

import math
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.operators import design, profile, sketches
from holdfast.operators.bootstrap import bootstrap_effects
from holdfast.operators.campaigns import compute_adjusted_effects
from holdfast.operators.churn import compute_churn_scores
from holdfast.operators.design_search import run_forward_selection
from holdfast.operators.logistic import fit_logistic
from holdfast.operators.raking import compute_raking_weights
from holdfast.operators.tails import compute_clipped_histogram
from tests.builders import FEBRUARY, JANUARY, assignments
from tests.support import assert_same_rows, make_df, collect_records

MEMBERS_SCHEMA = (
    "campaign_id bigint, experiment_group string, baseline double, outcome double"
)


def test_profile_statistics_match_known_values(spark):
    skewed_values = [1.0, 2.0, 3.0, 4.0, 10.0, 50.0, math.nan, math.inf] + [None] * 12
    rows = [
        (x, k if k < 20 else 1000, 0.1, Decimal(2**64 - k))
        for k, x in enumerate(skewed_values, 1)
    ]
    df = make_df(spark, "x double, spike int, flat double, id decimal(20,0)", rows)
    stats_df = profile.Profile(df.withColumnRenamed("x", "odd.name")).everything()
    stats_by_feature = {row.feature: row for row in stats_df.collect()}
    x = stats_by_feature["odd.name"]
    spike = stats_by_feature["spike"]
    flat = stats_by_feature["flat"]
    assert (x.p01, x.p99, x.skew, x.kurtosis) == pytest.approx(
        (1.05, 48, 2.306746, 5.405650)
    )
    assert (x.missing_pct, x.iqr_outlier_pct) == (70, None)
    assert (spike.iqr_outlier_pct, spike.z_outlier_pct) == (5, 5)
    assert (flat.mean, flat.std, flat.skew, flat.kurtosis, flat.z_outlier_pct) == (
        0.1,
        0,
        0,
        0,
        0,
    )
    assert stats_by_feature["id"].unique_values == 20


def test_histogram_has_one_bin_for_constant_column_and_none_for_null_column(spark):
    df = make_df(spark, "flat double, empty double", [(2.0, None)] * 3)
    assert compute_clipped_histogram(df, df.columns).collect() == [
        ("flat", 1, 2.0, 2.0, 3)
    ]


def test_sketches_stay_within_error_bounds_after_compression(spark):
    num_rows = 400_000
    df = spark.range(0, num_rows, 1, 8).selectExpr(
        "0 AS part", "double(id) AS x", "id % 977 AS y"
    )
    (estimate,) = sketches.estimate_quantiles(df, ["x"], ["part"]).collect()
    for name, p in profile.QUANTILES.items():
        assert estimate[name] / num_rows == pytest.approx(p, abs=0.001)
    counts = sketches.estimate_cardinalities(df, ["part"]).select(
        "feature", "approx_unique"
    )
    assert dict(counts.collect()) == pytest.approx({"x": num_rows, "y": 977}, rel=0.03)


def test_every_design_verdict_is_reachable(spark):
    df = spark.range(3000).selectExpr(
        "id % 10 AS core", "id % 5 AS implied", "id div 150 AS finer", "id AS single"
    )
    core = design.Design("core", ("core",))
    designs = [
        core,
        *[core.plus(name, name) for name in ("implied", "finer", "single")],
    ]
    verdicts = dict(
        design.compare_designs(df, designs).select("design", "verdict").collect()
    )
    assert [verdicts[d.name] for d in designs] == ["yes", "yes", "borderline", "no"]
    capacity_verdicts = dict(
        design.evaluate_capacity(df, designs).select("design", "verdict").collect()
    )
    assert [capacity_verdicts[d.name] for d in designs] == [
        "baseline",
        "acceptable",
        "borderline",
        "no",
    ]


def test_forward_selection_skips_columns_that_fragment_strata(spark):
    df = spark.range(400).selectExpr("id", "id % 2 AS weak", "id % 5 AS strong")
    df = df.selectExpr("*", "weak + 10 * strong AS revenue", "0.1D AS flat")
    steps = run_forward_selection(df, ["id", "weak", "strong"], "revenue").collect()
    assert [(step.feature, step.n_strata) for step in steps] == [
        ("strong", 5),
        ("weak", 10),
    ]
    assert steps[-1].explained_share == pytest.approx(1)
    assert run_forward_selection(df, ["weak"], "flat").isEmpty()


def test_adjustment_removes_baseline_imbalance_unless_baseline_is_constant(spark):
    rows = [(1, "control", x, 2.0 * x) for x in (1.0, 2.0, 3.0)]
    rows += [(1, "test", x, 2.0 * x + 5) for x in (11.0, 13.0)]
    rows += [(2, "control", 0.1, 1.0), (2, "control", 0.1, 3.0), (2, "test", 0.7, 6.0)]
    effects = (
        compute_adjusted_effects(make_df(spark, MEMBERS_SCHEMA, rows))
        .orderBy("campaign_id")
        .collect()
    )
    assert [row[3:] for row in effects] == [pytest.approx((25, 2, 5)), (4, 0, 4)]


@pytest.mark.parametrize("decimals", [-1, 6])
def test_multi_block_bootstrap_matches_normal_ci_and_is_deterministic(spark, decimals):
    rng = random.Random(6)
    groups = {
        group: [round(rng.gauss(100, 20), decimals) for _ in range(size)]
        for group, size in (("control", 400), ("test", 2000))
    }
    rows = [
        (1, group, 0.0, outcome)
        for group, outcomes in groups.items()
        for outcome in outcomes
    ]

    def run_bootstrap(input_rows):
        return bootstrap_effects(
            make_df(spark, MEMBERS_SCHEMA, input_rows), values_per_block=200
        ).first()

    result = run_bootstrap(rows)
    std_error = math.sqrt(
        sum(np.var(outcomes) / len(outcomes) for outcomes in groups.values())
    )
    assert (result.effect - result.ci_low) / std_error == pytest.approx(1.96, abs=0.3)
    assert (result.ci_high - result.effect) / std_error == pytest.approx(1.96, abs=0.3)
    assert tuple(run_bootstrap(rows[::-1])) == pytest.approx(tuple(result), rel=1e-9)


def test_fit_logistic_handles_separable_and_single_class_groups(spark):
    df = spark.range(400).selectExpr("id % 2 AS part", "id AS x", "3 AS flat")
    label = (F.col("x") > 390) & (F.col("part") == 0)
    models = fit_logistic(df, ["x", "flat"], label, F.col("part"), penalty=1e-7)
    assert [*models] == [0] and models[0].coefficients()["flat"] == 0
    mean_probability = (
        df.filter("part = 0").agg(F.avg(models[0].probability())).first()[0]
    )
    assert mean_probability == pytest.approx(4 / 200, rel=1e-4)


def test_raking_weights_match_for_single_task_and_join_strategies(any_spark):
    control = [("a", 0), ("a", 1), ("b", 1), (None, 0), ("lost", 0)]
    test = [("a", 0), ("a", 0), ("a", 0), ("a", 1), ("b", 0), (None, 1)]
    subscribers = [("control", *levels) for levels in control] + [
        ("test", *levels) for levels in test
    ]
    rows = [
        (JANUARY, subs_id, *subscriber[1:])
        for subs_id, subscriber in enumerate(subscribers)
    ]
    mart = make_df(any_spark, "dt date, subs_id bigint, region string, flag int", rows)
    ledger = assignments(
        any_spark,
        *[(i, JANUARY, subscriber[0]) for i, subscriber in enumerate(subscribers)],
    )
    weights = compute_raking_weights(
        mart, ledger, ["region", "flag"], sweeps=1
    ).orderBy("subs_id")
    assert [3 * row.weight for row in weights.collect()] == pytest.approx(
        [8, 4, 2, 4, 0]
    )


def test_churn_scores_ignore_future_months_and_sensitive_columns(small_tables):
    mart = small_tables.warehouse["monthly_mart"]
    restricted_mart = mart.filter(F.col("dt") <= FEBRUARY).drop(
        "gender", "age", "ctn", "imei"
    )
    assert_same_rows(
        *(
            collect_records(compute_churn_scores(df, FEBRUARY))
            for df in (restricted_mart, mart)
        )
    )
    first_month_scores = (
        compute_churn_scores(mart, date(2025, 10, 1)).select("churn_score").distinct()
    )
    assert first_month_scores.collect() == [(0.5,)]


def test_rare_predictive_category_affects_churn_score(spark):
    plans = {n: f"common {n % 8}" if n < 800 else "rare" for n in range(840)}
    january = [(JANUARY, n, 1, plan) for n, plan in plans.items() if n < 830]
    february = [
        (FEBRUARY, n, 1, plan) for n, plan in plans.items() if 80 <= n < 800 or n >= 830
    ]
    mart = make_df(
        spark, "dt date, subs_id long, active_ind int, plan string", january + february
    )
    scores = dict(
        compute_churn_scores(mart, FEBRUARY, [], ["plan"]).drop("dt").collect()
    )
    assert scores[100] < 0.15 and scores[835] > 0.8

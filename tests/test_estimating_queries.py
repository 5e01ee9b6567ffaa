"""Tests that approximate, sampling and model-based queries stay within their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from holdfast.queries import (
    balance,
    campaigns,
    campaigns_sql,
    design,
    profiling,
    splits,
)
from holdfast.queries.common_sql import (
    GROUPED_SUBSCRIBERS,
    METRICS,
    STORED_STRATA_COLUMNS,
)
from tests import brute_force
from tests.support import Tables, assert_same_rows, group_rows, only


def get_valid_values(rows, feature):
    values = (row[feature] for row in rows if row[feature] is not None)
    return [
        value
        for value in values
        if not isinstance(value, float) or math.isfinite(value)
    ]


def assert_near_rank(estimate, sorted_values, p, rank_error):
    n = len(sorted_values)
    low = max(1, math.floor((p - rank_error) * n))
    high = min(n, math.ceil((p + rank_error) * n) + 1)
    assert sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def compute_auc(scores, outcomes):
    ranks = pd.Series(scores).rank()
    outcomes = np.array(outcomes)
    return (ranks[outcomes].mean() - (outcomes.sum() + 1) / 2) / (~outcomes).sum()


@pytest.fixture
def mart_months(tables):
    return group_rows(tables.sql("SELECT * FROM monthly_mart"), "dt")


def test_approx_numeric_quantiles(tables, mart_months):
    estimates = tables.run(profiling.approx_numeric_quantiles)
    assert (
        len(estimates)
        == len(group_rows(estimates, "dt", "feature"))
        == 68 * len(mart_months)
    )
    for row in estimates:
        values = sorted(
            map(float, get_valid_values(mart_months[row["dt"]], row["feature"]))
        )
        assert row["n"] == len(values)
        for name in ("p01", "p25", "p50", "p75", "p99"):
            if values:
                assert_near_rank(row[name], values, int(name[1:]) / 100, 0.001)
            else:
                assert row[name] is None


def test_approx_cardinality_screen(tables, mart_months):
    estimates = tables.run(profiling.approx_cardinality_screen)
    assert (
        len(estimates)
        == len(group_rows(estimates, "dt", "feature"))
        == 96 * len(mart_months)
    )
    for row in estimates:
        values = get_valid_values(mart_months[row["dt"]], row["feature"])
        assert row["value_count"] == len(values)
        abs_tolerance = 2 if values else 0
        assert row["approx_unique"] == pytest.approx(
            len(set(values)), rel=0.05, abs=abs_tolerance
        )
        assert row["low_cardinality"] == (row["approx_unique"] <= 200)


def test_approx_design_screen(tables, mart_months):
    estimates = tables.run(design.approx_design_screen)
    assert (
        len(estimates)
        == len(group_rows(estimates, "dt", "feature"))
        == 23 * len(mart_months)
    )
    for row in estimates:
        rows = mart_months[row["dt"]]
        n_base_strata = len(group_rows(rows, *STORED_STRATA_COLUMNS))
        n_strata = len(group_rows(rows, *STORED_STRATA_COLUMNS, row["feature"]))
        assert row["row_count"] == len(rows)
        assert row["approx_base_strata"] == pytest.approx(
            n_base_strata, rel=0.05, abs=2
        )
        assert row["approx_strata"] == pytest.approx(n_strata, rel=0.05, abs=2)
        assert row["growth"] == row["approx_strata"] / row["approx_base_strata"]


def test_approx_quantile_buckets(tables):
    result = tables.run(splits.approx_quantile_buckets)
    subscribers = tables.sql(brute_force.SUBSCRIBER_MONTHS)
    expected = [
        {**row, "revenue": row["revenue_total_interconnect"]} for row in subscribers
    ]
    columns = ("dt", "subs_id", "revenue")
    assert_same_rows(only(result, *columns), only(expected, *columns))
    for rows in group_rows(result, "dt").values():
        positive_revenues = sorted(
            value for value in get_valid_values(rows, "revenue") if value > 0
        )
        buckets, lower_edge = group_rows(rows, "arpu_bucket"), 0
        for label, p in (("ARPU_LOW", 0.25), ("ARPU_MID", 0.5), ("ARPU_HIGH", 0.75)):
            if buckets[label]:
                (upper_edge,) = {row["upper_edge"] for row in buckets[label]}
                assert_near_rank(upper_edge, positive_revenues, p, 0.005)
                assert all(
                    lower_edge < row["revenue"] <= upper_edge for row in buckets[label]
                )
                lower_edge = upper_edge
        assert all(row["revenue"] > lower_edge for row in buckets["ARPU_TOP"])
        assert all(row["revenue"] == 0 for row in buckets["ARPU_ZERO"])
        assert all(
            row["revenue"] is None or row["revenue"] < 0 for row in buckets["UNKNOWN"]
        )
        rows_without_edge = (
            buckets["ARPU_TOP"] + buckets["ARPU_ZERO"] + buckets["UNKNOWN"]
        )
        assert all(row["upper_edge"] is None for row in rows_without_edge)


def test_capped_sample_keeps_all_rows_below_cap(tables):
    expected = tables.sql(f"""
        SELECT *, count(*) OVER (PARTITION BY dt, experiment_group) AS group_size
        FROM {GROUPED_SUBSCRIBERS} WHERE experiment_group IN ('control', 'test')
    """)
    assert_same_rows(tables.run(balance.capped_sample), expected)


def test_sampled_ks_report_is_exact_below_cap(tables):
    expected = [
        {
            "dt": dt,
            "control_sample_n": ks["control_n"],
            "test_sample_n": ks["test_n"],
            **ks,
        }
        for dt, rows in group_rows(
            tables.sql(brute_force.SUBSCRIBER_MONTHS), "dt"
        ).items()
        for ks in only(
            brute_force.run_ks_tests(rows), "feature", "control_n", "test_n", "ks_stat"
        )
    ]
    assert_same_rows(tables.run(balance.sampled_ks_report), expected)


def test_campaign_effect_bootstrap(tables):
    result = tables.run(campaigns.campaign_effect_bootstrap)
    expected = [
        r
        for r in tables.sql(campaigns_sql.CAMPAIGN_CONTROL_SLICE)
        if r["effect"] is not None
    ]
    columns = ("campaign_id", "control_n", "test_n", "effect")
    assert_same_rows(only(result, *columns), only(expected, *columns))

    members = group_rows(
        tables.sql(f"FROM {campaigns_sql.MEMBERS}"), "campaign_id", "is_test"
    )
    rng = np.random.default_rng(1)
    for row in result:
        if min(row["control_n"], row["test_n"]) < 30:
            assert row["ci_low"] is None and row["ci_high"] is None
            continue
        samples = [
            sorted(get_valid_values(members[row["campaign_id"], t], "outcome"))
            for t in (False, True)
        ]
        control_means, test_means = (
            rng.choice(sample, (5000, len(sample))).mean(axis=1) for sample in samples
        )
        bounds = np.percentile(test_means - control_means, [0.5, 6, 94, 99.5])
        assert bounds[0] - 1e-9 <= row["ci_low"] <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= row["ci_high"] <= bounds[3] + 1e-9


def test_group_propensity_check_matches_gradient_descent(tables):
    models = group_rows(tables.run(balance.group_propensity_check), "dt")
    for dt, rows in group_rows(tables.sql(brute_force.SUBSCRIBER_MONTHS), "dt").items():
        rows = [row for row in rows if row["experiment_group"] in ("control", "test")]
        labels = np.array([row["experiment_group"] == "control" for row in rows])
        if len(set(labels)) < 2:
            assert dt not in models
            continue
        raw_values = np.array([[row[name] or 0.0 for name in METRICS] for row in rows])
        log_values = np.sign(raw_values) * np.log1p(np.abs(raw_values))
        scale = np.where(np.ptp(log_values, axis=0) > 0, log_values.std(axis=0), np.inf)
        features = np.column_stack(
            [np.ones(len(rows)), (log_values - log_values.mean(axis=0)) / scale]
        )
        weights = np.zeros(9)
        l2_penalty = np.array([0] + [0.01] * 8)
        for _ in range(5000):
            residuals = 1 / (1 + np.exp(-features @ weights)) - labels
            weights -= 0.9 * (features.T @ residuals / len(rows) + l2_penalty * weights)
        coefficients = {row["term"]: row["coefficient"] for row in models[dt]}
        assert coefficients == pytest.approx(
            dict(zip(("intercept", *METRICS), weights)), abs=1e-4
        )
        assert {row["n"] for row in models[dt]} == {len(rows)}


def test_churn_risk_scores_cover_every_active_subscriber(tables):
    scores = tables.run(campaigns.churn_risk_scores)
    expected = tables.sql(f"""
        SELECT DISTINCT subs_id, experiment_group
        FROM monthly_mart JOIN {GROUPED_SUBSCRIBERS} USING (dt, subs_id)
        WHERE dt = DATE '2026-02-01' AND active_ind = 1
    """)
    assert_same_rows(only(scores, "subs_id", "experiment_group"), expected)
    assert all(0 <= row["churn_score"] <= 1 for row in scores)


def test_churn_risk_scores_beat_unpaid_days_baseline_out_of_time(spark, data_root):
    tables = Tables(spark, data_root / "sf0.1")
    active_rows = tables.sql("""
        WITH active AS (
            SELECT dt, subs_id, min(days_without_payment) AS unpaid
            FROM monthly_mart GROUP BY ALL HAVING bool_or(active_ind = 1)
        )
        SELECT now.*, now.dt = DATE '2026-02-01' AS is_scored, later.dt IS NULL AS churned
        FROM active now
        LEFT JOIN active later
            ON later.subs_id = now.subs_id AND later.dt = now.dt + INTERVAL 1 MONTH
        WHERE now.dt <= DATE '2026-02-01'
    """)
    by_is_scored = group_rows(active_rows, "is_scored")
    score_by_id = {
        row["subs_id"]: row["churn_score"]
        for row in tables.run(campaigns.churn_risk_scores)
    }
    scores = [score_by_id[row["subs_id"]] for row in by_is_scored[True]]
    outcomes = get_valid_values(by_is_scored[True], "churned")
    baseline_auc = compute_auc(get_valid_values(by_is_scored[True], "unpaid"), outcomes)
    assert compute_auc(scores, outcomes) > baseline_auc + 0.05
    assert np.mean(scores) == pytest.approx(
        np.mean(get_valid_values(by_is_scored[False], "churned")), abs=0.01
    )

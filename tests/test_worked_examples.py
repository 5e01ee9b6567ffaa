"""Tests against small hand-calculated examples, independent of any reference implementation."""

import math
from datetime import date, datetime

import pytest

from holdfast.operators import campaigns, design_search, drift, ledger_audit
from holdfast.operators.effect_sizes import (
    compute_min_detectable_effects,
    compute_standardized_differences,
)
from holdfast.operators.eligibility import compute_population_flow
from holdfast.operators.measures import profile_numeric_columns, compute_outlier_rates
from holdfast.operators.policy import select_split_columns
from holdfast.operators.programme import compute_global_effect, treatment_history
from holdfast.operators.suppression import audit_leakage
from holdfast.operators.tails import winsorize
from holdfast.sources.schemas import CONTACTS_SCHEMA
from holdfast.sources.staging import stage
from tests.builders import FEBRUARY, JANUARY, MARCH, assignments
from tests.support import assert_same_rows, make_df, collect_records

MART_SCHEMA = "dt date, subs_id bigint, revenue_total double, active_ind smallint, cust_level string"
# subs_id -> (group, level, January revenue, February revenue). Subscriber 6 churns after January.
BASE = {
    1: ("control", "B2C", 10, 10),
    2: ("control", "VIP", 20, 30),
    3: ("test", "B2C", 10, 25),
    4: ("test", "B2C", 20, 35),
    5: ("test", "VIP", 30, 60),
    6: ("test", "VIP", 30, None),
    7: ("pending", "B2C", 99, 99),
}


def assert_rows(df, columns, *expected):
    names = columns.split()
    assert_same_rows(
        collect_records(df.select(*names)), [dict(zip(names, row)) for row in expected]
    )


@pytest.fixture(scope="module")
def mart(spark):
    rows = [
        (month, subs_id, revenue, 1, level)
        for subs_id, (_, level, *revenues) in BASE.items()
        for month, revenue in zip((JANUARY, FEBRUARY), revenues)
        if revenue is not None
    ]
    duplicate_row = (FEBRUARY, 3, 500, 0, "B2C")
    return make_df(spark, MART_SCHEMA, [*rows, duplicate_row]).selectExpr(
        "*", "'on' status", "1S app_user"
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return assignments(
        spark, *[(subs_id, JANUARY, row[0]) for subs_id, row in BASE.items()]
    )


@pytest.fixture(scope="module")
def rules(spark):
    schema = "campaign_id bigint, campaign_kind string, baseline_dt date, target_cust_level string"
    rows = [
        (1, "mass", JANUARY, None),
        (2, "care", JANUARY, "VIP"),
        (3, "mass", FEBRUARY, None),
    ]
    target_exprs = [
        "1S target_active_ind",
        "string(NULL) target_status",
        "int(NULL) target_app_user",
    ]
    return make_df(spark, schema, rows).selectExpr("*", *target_exprs)


@pytest.fixture(scope="module")
def members(rules, mart, ledger):
    return stage(campaigns.build_campaign_members(rules, mart, ledger))


@pytest.fixture(scope="module")
def contacts(spark):
    december = datetime(2025, 12, 31)
    january = datetime(2026, 1, 1)
    february = datetime(2026, 2, 9)
    events = [
        (1, 1, december),
        (2, 1, january),
        (3, 1, february),
        (3, 1, february),
        (4, 3, february),
    ]
    return make_df(
        spark,
        CONTACTS_SCHEMA,
        [(n, 9, subs_id, "sms", ts) for n, subs_id, ts in events],
    )


def test_campaign_means_and_standard_error(rules, members):
    # Control revenues are 10 and 30 (variance 200); test are 25, 35, 60 and 0 (variance 1850 / 3).
    assert_rows(
        campaigns.compute_campaign_effects(rules, members),
        "campaign_id control_n test_n control_mean test_mean effect std_error test_active_rate",
        (1, 2, 4, 20.0, 30.0, 10.0, math.sqrt(200 / 2 + 1850 / 3 / 4), 0.75),
        (2, 1, 2, 30.0, 30.0, 0.0, None, 0.5),
        (3, 2, 3, None, None, None, None, None),
    )


def test_campaign_effects_by_segment(members):
    assert_rows(
        campaigns.compute_effects_by_segment(members, ["cust_level"]),
        "campaign_id level_name control_n test_n effect",
        (1, "B2C", 1, 2, 20.0),
        (1, "VIP", 1, 2, 0.0),
        (2, "VIP", 1, 2, 0.0),
    )


def test_campaign_roll_up(rules, members):
    assert_rows(
        campaigns.roll_up_effects(rules, members),
        "campaign_kind campaign_count test_n incremental_revenue effect",
        ("mass", 1, 4, 40.0, 10.0),
        ("care", 1, 2, 0.0, 0.0),
        ("ALL", 2, 6, 40.0, 40 / 6),
    )


def test_min_detectable_effect(members):
    # Baseline revenue has mean 20 and variance 80; the MDE is 1.96 + 0.84 standard errors.
    result = compute_min_detectable_effects(members).filter("campaign_id = 1").first()
    assert result.detectable_effect == pytest.approx(
        2.801585 * math.sqrt(80 / 2 + 80 / 4)
    )
    assert result.detectable_effect_pct == pytest.approx(5 * result.detectable_effect)


def test_global_effect_counts_churned_subscribers_as_zero_revenue(spark, mart, ledger):
    march_df = make_df(spark, MART_SCHEMA, [(MARCH, 6, 40, 1, "VIP")])
    assert_rows(
        compute_global_effect(
            ledger, mart.unionByName(march_df, allowMissingColumns=True)
        ),
        "dt control_n test_n effect std_error cumulative_effect incremental_revenue",
        (FEBRUARY, 2, 4, 10.0, math.sqrt(100 + 1850 / 12), 10.0, 40.0),
        (MARCH, 2, 4, 10.0, math.sqrt(400 / 4), 20.0, 40.0),
    )


def test_treatment_history(mart, ledger, contacts):
    eligible_df = mart.filter("subs_id IN (1, 6)").select("dt", "subs_id")
    assert_rows(
        treatment_history(eligible_df, mart, ledger, contacts),
        "dt subs_id experiment_group contacts prior_contacts outcome_revenue outcome_active",
        (JANUARY, 1, "control", 1, 2, 10.0, True),
        (FEBRUARY, 1, "control", 0, 3, None, None),
        (JANUARY, 6, "test", 0, 0, 0.0, False),
    )


def test_leakage_is_counted_from_assignment_date(contacts, ledger):
    assert_rows(
        audit_leakage(contacts, ledger),
        "contacts leaked_contacts leaked_subscribers unassigned_contacts leak_share first_leak_at",
        (4, 2, 1, 1, 0.5, datetime(2026, 1, 1)),
    )


def test_standardized_differences_flag_unequal_constant_groups(spark):
    rows = [
        ("control", 1, 0, 5),
        ("control", 3, 0, 5),
        ("test", 3, 1000, 5),
        ("test", 5, 1000, 5),
    ]
    subjects_df = make_df(
        spark, "experiment_group string, x double, apart double, same double", rows
    )
    assert_rows(
        compute_standardized_differences(subjects_df, metrics=["x", "apart", "same"]),
        "feature standardized_difference is_material",
        ("x", math.sqrt(2), True),
        ("apart", None, True),
        ("same", None, False),
    )


def test_segment_shares_drift_after_churn(mart, ledger):
    assert_rows(
        drift.compute_segment_balance(mart, ledger, ["cust_level"]).filter(
            "level_name = 'VIP'"
        ),
        "dt control_share test_share share_gap",
        (JANUARY, 0.5, 0.5, 0.0),
        (FEBRUARY, 0.5, 1 / 3, 1 / 6),
    )


def test_cohort_attrition(mart, ledger):
    assert_rows(
        drift.compute_cohort_attrition(mart, ledger).filter("dt > cohort_dt"),
        "experiment_group cohort_size present_count active_share",
        ("control", 2, 2, 1.0),
        ("test", 4, 3, 0.75),
    )


def test_population_flow_counts(spark):
    rows = [(JANUARY, 1), (JANUARY, 2), (FEBRUARY, 2), (FEBRUARY, 3), (MARCH, 1)]
    eligible_df = make_df(spark, "dt date, subs_id bigint", rows)
    assert_rows(
        compute_population_flow(eligible_df, eligible_df.select("dt").distinct()),
        "dt eligible_count new_count retained_count returned_count left_count",
        (JANUARY, 2, 2, 0, 0, 0),
        (FEBRUARY, 2, 1, 1, 0, 1),
        (MARCH, 1, 0, 0, 1, 2),
    )


def test_assignment_gaps_flag_later_assignments_that_block_rerun(spark, mart):
    eligible_df = make_df(
        spark, "dt date, subs_id bigint", [(JANUARY, n) for n in (1, 2, 3, 99)]
    )
    ledger_df = assignments(spark, (1, JANUARY, "test"), (2, MARCH, "test"))
    assert_rows(
        ledger_audit.find_assignment_gaps(eligible_df, mart, ledger_df),
        "subs_id later_assignment_dt blocks_rerun month_has_batch",
        (2, MARCH, True, True),
        (3, None, False, True),
    )


def test_integrity_check_reports_only_invalid_ledger_entries(spark):
    entries = [
        (1, JANUARY, "test"),
        (2, JANUARY, "test"),
        (2, MARCH, "control"),
        (3, MARCH, ""),
    ]
    assert_rows(
        ledger_audit.find_integrity_violations(assignments(spark, *entries)),
        "subs_id row_count group_changed unknown_group flag_mismatch hash_conflict",
        (2, 2, True, False, False, False),
        (3, 1, False, True, False, False),
    )


def test_small_strata_collapse_by_dropping_last_column_first(spark):
    rows = [
        (JANUARY, n, *levels) for n, levels in enumerate(["ax", "ax", "ay", "az", "bx"])
    ]
    df = make_df(spark, "dt date, subs_id bigint, first string, second string", rows)
    assert_rows(
        design_search.collapse_small_strata(df, ["first", "second"], min_size=2),
        "subs_id strata_key stratum_size",
        *[(0, "a|x", 2), (1, "a|x", 2), (2, "a", 2), (3, "a", 2), (4, "ALL", 1)],
    )


def test_stability_compares_consecutive_months_only(spark):
    rows = [
        (JANUARY, 1, "a"),
        (FEBRUARY, 1, None),
        (JANUARY, 2, "a"),
        (FEBRUARY, 2, "a"),
    ]
    rows += [(JANUARY, 3, "a"), (MARCH, 3, "b")]
    df = make_df(spark, "dt date, subs_id bigint, plan string", rows)
    stability_df = design_search.compute_column_stability(df, ["plan"])
    assert_rows(
        stability_df, "dt compared changed changed_share", (FEBRUARY, 2, 1, 0.5)
    )


@pytest.mark.parametrize("copies", [1, 200])
def test_stability_handles_edge_cases_consistently_for_rare_and_hot_keys(
    any_spark, copies
):
    # As strings, 10 sorts before 2, and MISSING sorts between "A" and "a".
    rows = [(JANUARY, 1, "a", 2), (JANUARY, 1, None, 10), (FEBRUARY, 1, "MISSING", 10)]
    rows += [(JANUARY, 2, "A", None), (JANUARY, 2, None, 1), (FEBRUARY, 2, "A ", None)]
    rows += [(JANUARY, None, "a", 1), (FEBRUARY, None, "b", 0), (None, 1, "", 0)]
    # March 28-31 are all compared with February 28; March 27 has no previous-month row.
    rows += [(date(2026, 2, day), 3, plan, 0) for day, plan in [(26, "x"), (28, "")]]
    rows += [(date(2026, 3, day), 3, "", day % 2) for day in (2, 27, 28, 31)]
    filler_rows = [(JANUARY, n, "a", 0) for n in range(10, 10_000)]
    schema = "dt date, subs_id bigint, plan string, flag smallint"
    df = make_df(any_spark, schema, rows * copies + filler_rows).coalesce(1)
    assert_rows(
        design_search.compute_column_stability(df, ["plan", "flag"]),
        "dt feature compared changed",
        *[(FEBRUARY, "plan", 2, 1), (FEBRUARY, "flag", 2, 1)],
        *[(date(2026, 3, 28), "plan", 1, 0), (date(2026, 3, 28), "flag", 1, 0)],
        *[(date(2026, 3, 31), "plan", 1, 0), (date(2026, 3, 31), "flag", 1, 1)],
    )


def test_stability_returns_no_rows_for_empty_mart(spark):
    df = make_df(spark, "dt date, subs_id bigint, plan string", [])
    assert design_search.compute_column_stability(df, ["plan"]).collect() == []


def test_split_columns_at_thresholds_are_accepted(spark):
    df = spark.range(200).selectExpr(
        "id % 100 AS hundred",
        "id % 101 AS more",
        "IF(id < 70, NULL, 'a') AS gappy",
        "IF(id < 71, NULL, 'a') AS gappier",
        "id AS number",
        "string(id) AS digits",
    )
    roles = [
        (name, "stratify") for name in ("hundred", "more", "gappy", "gappier", "absent")
    ]
    roles += [("number", "ks_check"), ("digits", "ks_check")]
    policy_df = make_df(spark, "field_name string, split_role string", roles)
    selection_df = select_split_columns(policy_df, df)
    assert_rows(
        selection_df.filter("accepted"),
        "field_name",
        ["hundred"],
        ["gappy"],
        ["number"],
    )


def test_winsorize_clips_within_each_group(any_spark):
    rows = [(1, float(x)) for x in range(101)] + [
        (2, 0.0),
        (2, 1000.0),
        (2, math.inf),
        (2, None),
    ]
    clipped_df = winsorize(
        make_df(any_spark, "part int, x double", rows), ["x"], ["part"]
    )
    expected_first_group = [(1, float(x)) for x in [1, *range(1, 100), 99]]
    assert_rows(
        clipped_df,
        "part x",
        *expected_first_group,
        (2, 10.0),
        (2, 990.0),
        (2, None),
        (2, None),
    )


def test_moments_quantiles_and_outliers(any_spark):
    skewed_values = [1.0, 2.0, 3.0, 4.0, 10.0, 50.0, math.nan, math.inf] + [None] * 12
    rows = [(x, k if k < 19 else 1000, 0.1, None) for k, x in enumerate(skewed_values)]
    df = make_df(any_spark, "x double, spike int, flat double, empty double", rows)
    profiles = {
        row.feature: row for row in profile_numeric_columns(df, df.columns).collect()
    }
    x = profiles["x"]
    flat = profiles["flat"]
    empty = profiles["empty"]
    assert (x.p01, x.p99, x.skew, x.kurtosis) == pytest.approx(
        (1.05, 48, 2.306746, 5.40565)
    )
    assert (flat.mean, flat.std, flat.skew, profiles["spike"].zero_pct) == (
        0.1,
        0,
        0,
        5,
    )
    assert (empty.n, empty.zero_pct, empty.mean, empty.p50) == (0, 0, None, None)
    rates_df = compute_outlier_rates(df, ["x", "spike"])
    assert_rows(
        rates_df, "n iqr_outlier_pct z_outlier_pct", (6, None, None), (20, 5.0, 5.0)
    )

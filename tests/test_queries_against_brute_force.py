"""Check queries against plain Python references when SQL cannot express the exact result."""

import math
import statistics
from datetime import date

from holdfast.queries import (
    balance,
    campaigns,
    campaigns_sql,
    design,
    ledger,
    runs,
    splits,
    splits_sql,
)
from holdfast.queries.common_sql import (
    CANDIDATES,
    CORE,
    GROUPED_SUBSCRIBERS,
    STORED_STRATA_COLUMNS,
    each,
)
from tests import brute_force
from tests.support import assert_same_rows, group_rows, only

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))
RECORDED_LEDGER = "SELECT * EXCLUDE (created_at) FROM assignment_ledger"


def assert_summary(actual, expected):
    """Assert that every column of the single-row result matches ``expected``."""
    assert_same_rows(actual, only([expected], *actual[0]))


def apply_existing_assignment(row):
    columns = ("experiment_group", "is_control", "split_hash")
    return {**row, **{name: row[f"existing_{name}"] for name in columns}}


def build_current_slice(tables, month):
    """Return the month's existing assignments and new assignments for the remaining subscribers."""
    rows = brute_force.load_stratified_slice(tables, month)
    existing = [
        apply_existing_assignment(row)
        for row in rows
        if row["existing_experiment_group"] is not None
    ]
    return existing, brute_force.split(
        [r for r in rows if r["existing_experiment_group"] is None]
    )


def test_stratified_assign(tables):
    monthly_units = group_rows(tables.sql(splits_sql.KEYED_SUBSCRIBERS), "dt").values()
    expected = [row for units in monthly_units for row in brute_force.split(units)]
    assert_same_rows(tables.run(splits.stratified_assign), expected)


def test_unstratified_assign(tables):
    units = tables.sql(
        "SELECT DISTINCT subscription_id AS subs_id, 'ALL' AS strata_key "
        "FROM subscription_snapshots WHERE subscription_id IS NOT NULL"
    )
    assert_same_rows(tables.run(splits.unstratified_assign), brute_force.split(units))


def test_current_assignment_slice(tables):
    existing, batch = build_current_slice(tables, FEBRUARY)
    rows = [{**row, "is_new": False, "strata_key": None} for row in existing]
    rows += [{**row, "is_new": True} for row in batch]
    columns = (
        "subs_id",
        "experiment_group",
        "is_control",
        "split_hash",
        "strata_key",
        "is_new",
    )
    assert_same_rows(tables.run(splits.current_assignment_slice), only(rows, *columns))


def test_monthly_holdout_job(tables):
    expected, _ = brute_force.run_month(tables, tables.sql(RECORDED_LEDGER), FEBRUARY)
    assert_same_rows(tables.run(runs.monthly_holdout_job), expected)


def test_monthly_holdout_dry_run(tables):
    existing, batch = build_current_slice(tables, FEBRUARY)
    expected = brute_force.verdict(existing + batch)
    refused = brute_force.is_batch_rejected(
        batch, tables.sql(RECORDED_LEDGER), FEBRUARY
    )
    expected |= {
        "report_dt": FEBRUARY,
        "status": "refused" if refused else "ok" if expected["ok"] else "warning",
        "eligible_rows": len(existing + batch),
        "new_rows": len(batch),
        "new_control": round(len(batch) * 0.1),
        "inserted_rows": 0,
        "deleted_rows": 0,
    }
    assert_summary(tables.run(runs.monthly_holdout_dry_run), expected)


def test_monthly_holdout_replay(tables):
    before = tables.sql(RECORDED_LEDGER)
    after, refused = brute_force.run_month(tables, before, JANUARY)
    old, new = (
        group_rows(group_rows(v, "assignment_dt")[JANUARY], "subs_id")
        for v in (before, after)
    )
    expected = []
    for subs_id in {*old, *new}:
        row = {"subs_id": subs_id, "refused": refused}
        for side, rows in (("old", old[subs_id]), ("new", new[subs_id])):
            row[f"{side}_rows"] = len(rows)
            row[f"{side}_group"] = min(
                (r["experiment_group"] for r in rows), default=None
            )
        if row["old_rows"] and row["new_rows"]:
            row["outcome"] = "kept" if row["old_group"] == row["new_group"] else "moved"
        else:
            row["outcome"] = "added" if row["new_rows"] else "removed"
        expected.append(row)
    assert_same_rows(tables.run(runs.monthly_holdout_replay), expected)


def test_holdout_backfill(tables):
    expected = []
    for row in tables.sql(
        "SELECT DISTINCT dt FROM monthly_mart WHERE day(dt) = 1 ORDER BY dt"
    ):
        expected, _ = brute_force.run_month(tables, expected, row["dt"])
    assert_same_rows(tables.run(runs.holdout_backfill), expected)


def test_holdout_monitoring_job(tables):
    rows = [
        apply_existing_assignment(row)
        for row in brute_force.load_stratified_slice(tables, JANUARY)
    ]
    ledger_rows = tables.sql(RECORDED_LEDGER)
    expected = brute_force.verdict(rows)
    expected |= {
        "report_dt": JANUARY,
        "status": "ok" if expected["ok"] else "warning",
        "eligible_rows": len(rows),
        "unassigned_rows": len(group_rows(rows, "experiment_group")[None]),
        "inserted_rows": len(group_rows(ledger_rows, "assignment_dt")[JANUARY]),
        "total_assigned": len(ledger_rows),
        "duplicate_rows_cnt": len(ledger_rows)
        - len(group_rows(ledger_rows, "subs_id")),
    }
    assert_summary(tables.run(runs.holdout_monitoring_job), expected)


def test_holdout_new_version(tables):
    rows = [
        {
            **row,
            "previous_group": row["existing_experiment_group"],
            "assignment_version": 2,
        }
        for row in brute_force.split(
            brute_force.load_stratified_slice(tables, MARCH), "holdout_v2"
        )
    ]
    columns = (
        "subs_id",
        "previous_group",
        "experiment_group",
        "split_hash",
        "assignment_version",
    )
    assert_same_rows(tables.run(runs.holdout_new_version), only(rows, *columns))


def test_holdout_design_revision_job(tables):
    strata_columns = (*CORE, "tranz_flag", "first_sim")
    expected, _ = brute_force.run_month(
        tables, tables.sql(RECORDED_LEDGER), FEBRUARY, strata_columns, 2
    )
    assert_same_rows(tables.run(runs.holdout_design_revision_job), expected)


def test_holdout_cycle_job(tables):
    ledger_rows = tables.sql(
        "FROM assignment_ledger ORDER BY created_at DESC, experiment_group"
    )
    for month in (FEBRUARY, MARCH):
        ledger_rows, _ = brute_force.run_month(tables, ledger_rows, month)
    rows_by_id = group_rows(ledger_rows, "subs_id")
    audience = tables.sql(
        "SELECT campaign_id, subs_id, min(queued_at) AS queued_at "
        "FROM campaign_audiences WHERE subs_id IS NOT NULL GROUP BY ALL"
    )
    for member in audience:
        queued_date = member["queued_at"].date()
        history = [
            row
            for row in rows_by_id[member["subs_id"]]
            if row["assignment_dt"] <= queued_date
        ]
        latest = max(history, key=lambda row: row["assignment_dt"], default={})
        member |= {
            name: latest.get(name) for name in ("experiment_group", "assignment_dt")
        }
        member["assigned_in_cycle"] = bool(latest) and "created_at" not in latest
        member["decision"] = (
            "suppress" if member["experiment_group"] == "control" else "send"
        )
    assert_same_rows(tables.run(runs.holdout_cycle_job), audience)


def test_programme_report_job(tables):
    batch_ok_by_month = {
        batch["assignment_dt"]: batch["ok"] for batch in compute_batch_verdicts(tables)
    }
    ledger_by_month = group_rows(tables.sql(RECORDED_LEDGER), "assignment_dt")
    campaign_stats = tables.sql(f"""
        SELECT baseline_dt, coalesce(leaked_contacts, 0) AS leaked, test_n * effect AS gain
        FROM campaigns
        LEFT JOIN ({campaigns_sql.HOLDOUT_LEAKAGE_AUDIT}) USING (campaign_id)
        LEFT JOIN ({campaigns_sql.CAMPAIGN_CONTROL_SLICE}) USING (campaign_id)
    """)
    expected = []
    for dt, rows in group_rows(tables.sql(brute_force.SUBSCRIBER_MONTHS), "dt").items():
        base_verdict, month_campaigns = (
            brute_force.verdict(rows),
            group_rows(campaign_stats, "baseline_dt")[dt],
        )
        gains = [row["gain"] for row in month_campaigns if row["gain"] is not None]
        batch_diagnosis = {None: "no_batch", False: "split_faulty"}.get(
            batch_ok_by_month.get(dt)
        )
        base_diagnosis = "balanced" if base_verdict["ok"] else "base_drifted"
        expected.append(
            {
                "dt": dt,
                "batch_rows": len(ledger_by_month[dt]),
                "batch_ok": batch_ok_by_month.get(dt),
                **only([base_verdict], "control_share", "srm_failed", "ks_significant")[
                    0
                ],
                "diagnosis": batch_diagnosis or base_diagnosis,
                "campaign_count": len(month_campaigns),
                "leaked_contacts": sum(row["leaked"] for row in month_campaigns),
                "measured_campaigns": len(gains),
                "incremental_revenue": sum(gains) if gains else None,
            }
        )
    assert_same_rows(tables.run(campaigns.programme_report_job), expected)


def test_study_split_verdict(tables):
    rows_by_id = {
        row["subs_id"]: row
        for row in brute_force.load_stratified_slice(tables, FEBRUARY)
    }
    rows = [
        {**rows_by_id[row["subs_id"]], **row}
        for row in tables.sql(splits_sql.STUDY_SPLIT_JOB)
    ]
    strata = group_rows(rows, "strata_key").values()
    deviations = [
        abs(brute_force.run_srm_test(s)["control_share"] - 0.1) for s in strata
    ]
    expected = brute_force.verdict(rows)
    expected |= {
        "rows_assigned": len(rows),
        "n_strata": len(strata),
        "max_strata_abs_deviation": max(deviations, default=None),
        "balanced": expected["ok"],
    }
    assert_summary(tables.run(splits.study_split_verdict), expected)


def test_srm_test(tables):
    rows_by_month = group_rows(tables.sql(f"SELECT * FROM {GROUPED_SUBSCRIBERS}"), "dt")
    expected = [
        {"dt": dt, **brute_force.run_srm_test(rows)}
        for dt, rows in rows_by_month.items()
    ]
    assert_same_rows(tables.run(balance.srm_test), expected)


def test_ks_balance_report_and_top_ks_signals(tables):
    expected = [
        {"dt": dt, **ks_result}
        for dt, rows in group_rows(
            tables.sql(brute_force.SUBSCRIBER_MONTHS), "dt"
        ).items()
        for ks_result in brute_force.add_q_values(brute_force.run_ks_tests(rows))
    ]
    assert_same_rows(tables.run(balance.ks_balance_report), expected)

    expected.sort(
        key=lambda row: (round(row["fdr_q_value"], 9), row["dt"], row["feature"])
    )
    top_signals = [
        {**row, "sort_no": rank, "score": -math.log10(max(row["fdr_q_value"], 1e-12))}
        for rank, row in enumerate(expected[:15], 1)
    ]
    columns = ("dt", "feature", "ks_stat", "fdr_q_value", "score", "sort_no")
    assert_same_rows(tables.run(balance.top_ks_signals), only(top_signals, *columns))


def test_segment_ks_drift(tables):
    expected = []
    for dt, rows in group_rows(tables.sql(brute_force.SUBSCRIBER_MONTHS), "dt").items():
        ks_results = [
            {"dt": dt, "region": region, **ks_result}
            for region, members in group_rows(rows, "region").items()
            for ks_result in brute_force.run_ks_tests(members)
        ]
        for ks_result in brute_force.add_q_values(ks_results):
            expected.append(
                {**ks_result, "significant": ks_result["ks_significant_0_05"]}
            )
    columns = (
        "dt",
        "region",
        "feature",
        "control_n",
        "test_n",
        "ks_stat",
        "p_value",
        "fdr_q_value",
    )
    assert_same_rows(
        tables.run(balance.segment_ks_drift), only(expected, *columns, "significant")
    )


def compute_batch_verdicts(tables):
    members = tables.sql(f"""
        SELECT * FROM (
            SELECT DISTINCT ON (dt, subs_id) assignment_dt AS dt, subs_id, experiment_group
            FROM assignment_ledger ORDER BY dt, subs_id, created_at DESC, experiment_group
        )
        LEFT JOIN (
            SELECT dt, subs_id, {brute_force.MIN_METRICS_SQL} FROM monthly_mart GROUP BY ALL
        ) USING (dt, subs_id)
    """)
    batches = group_rows(members, "dt").items()
    return [{"assignment_dt": dt, **brute_force.verdict(rows)} for dt, rows in batches]


def test_pre_insert_gate_and_batch_check_errors(tables):
    verdicts = compute_batch_verdicts(tables)
    columns = (
        "assignment_dt",
        "control_count",
        "test_count",
        "srm_p_value",
        "srm_failed",
    )
    expected = only(
        verdicts, *columns, "ks_features_checked", "ks_failed_features", "ok"
    )
    assert_same_rows(tables.run(ledger.pre_insert_gate), expected)

    errors = group_rows(tables.run(ledger.batch_check_errors), "assignment_dt")
    for batch in verdicts:
        messages = [row["error"] for row in errors[batch["assignment_dt"]]]
        assert len(messages) == batch["srm_failed"] + bool(batch["ks_significant"])
        assert batch["ks_failed_features"] in "".join(messages)


def test_greedy_strata_selection(tables):
    rows = tables.sql(
        "FROM monthly_mart WHERE dt = DATE '2026-02-01' AND isfinite(revenue_total)"
    )
    revenue = [row["revenue_total"] for row in rows]
    expected = []
    while len(set(revenue)) > 1:
        selected, candidates = [step["feature"] for step in expected], []
        mean, total_sum_of_squares = statistics.fmean(revenue), statistics.pvariance(
            revenue
        ) * len(rows)
        for feature in (
            name for name in STORED_STRATA_COLUMNS + CANDIDATES if name not in selected
        ):
            strata = group_rows(rows, feature, *selected).values()
            sizes = [len(stratum) for stratum in strata]
            means = [
                statistics.fmean(row["revenue_total"] for row in s) for s in strata
            ]
            explained_share = (
                sum(n * (m - mean) ** 2 for n, m in zip(sizes, means))
                / total_sum_of_squares
            )
            if statistics.median(sizes) >= 10 and 10 * sum(
                n for n in sizes if n < 10
            ) <= len(rows):
                candidates.append(
                    dict(
                        feature=feature,
                        n_strata=len(sizes),
                        explained_share=explained_share,
                    )
                )
        if not candidates:
            break
        best = max(candidates, key=lambda step: round(step["explained_share"], 9))
        expected.append({"step_no": len(expected) + 1, **best})
    assert_same_rows(tables.run(design.greedy_strata_selection), expected)


def test_control_raking_weights(tables):
    segments = ("active_ind", "flag_4g", "app_user", "periodicity", "region")
    members = tables.sql(f"""
        SELECT dt, subs_id, experiment_group, 1e0 AS weight, {each("min({0}) AS {0}", segments)}
        FROM monthly_mart JOIN {GROUPED_SUBSCRIBERS} USING (dt, subs_id) GROUP BY ALL
    """)
    for segment in segments * 20:
        for level_rows in group_rows(members, "dt", segment).values():
            groups = group_rows(level_rows, "experiment_group")
            control_weight = sum(row["weight"] for row in groups["control"])
            for row in groups["control"]:
                row["weight"] *= (
                    len(groups["test"]) / control_weight if control_weight else 1
                )
    expected = only(
        group_rows(members, "experiment_group")["control"], "dt", "subs_id", "weight"
    )
    assert_same_rows(tables.run(balance.control_raking_weights), expected)

"""Tests for the ledger-writing jobs: stored rows, validation, reports and failure recovery."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from holdfast.config import HoldoutConfig
from holdfast.plans import backfill as backfill_module
from holdfast.plans import cycle
from holdfast.plans.gate import refusal_reasons
from holdfast.plans.monitoring import monitor_month
from holdfast.plans.monthly import run_month
from holdfast.plans.versions import request_run, start_version
from holdfast.sources.designs import DesignError
from holdfast.sources.ledger import Ledger
from holdfast.sources.partitioned import CommitInProgressError
from holdfast.sources.schemas import AUDIENCES_SCHEMA
from tests import brute_force
from tests.builders import FEBRUARY, JANUARY, MARCH, assignments, make_uniform_warehouse
from tests.support import make_df, read_csv, read_json, stopping_after


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger.create(spark, tmp_path / "ledger")


def entries(ledger):
    rows = (
        ledger.read().select("subs_id", "assignment_dt", "experiment_group").collect()
    )
    return sorted(map(tuple, rows))


def build_expected_batch(month, ids, salt="holdout_v1"):
    split = brute_force.split(
        [{"subs_id": subs_id, "strata_key": ""} for subs_id in ids], salt
    )
    return [(row["subs_id"], month, row["experiment_group"]) for row in split]


def make_imbalanced_warehouse(spark):
    """Build a February warehouse where only the control group has non-zero ``total_mou``."""
    warehouse = make_uniform_warehouse(spark, {FEBRUARY: range(100)})
    control_ids = [
        entry[0]
        for entry in build_expected_batch(FEBRUARY, range(100))
        if "control" in entry
    ]
    mart_df = warehouse.tables["monthly_mart"]
    control_flag = F.col("subs_id").isin(control_ids).cast("double")
    warehouse.tables["monthly_mart"] = mart_df.withColumn("total_mou", control_flag)
    return warehouse


def test_run_defaults_to_dry_run_and_real_run_overwrites_partial_month(
    spark, ledger, tmp_path
):
    warehouse = make_uniform_warehouse(spark, {FEBRUARY: range(60)})
    imbalanced_rows = [(subs_id, JANUARY, "control") for subs_id in range(20)]
    ledger.append(assignments(spark, *imbalanced_rows, (20, FEBRUARY, "pending")))

    dry_run = run_month(warehouse, ledger, "2026-02", tmp_path)
    assert (dry_run.dry_run, dry_run.batch_rows, dry_run.change) == (True, 39, (0, 0))
    assert entries(ledger) == [*imbalanced_rows, (20, FEBRUARY, "pending")]

    run = run_month(warehouse, ledger, "2026-02-01", tmp_path, dry_run=False)
    assert (run.status, run.change) == ("warning", (1, 40))
    assert entries(ledger) == imbalanced_rows + build_expected_batch(
        FEBRUARY, range(20, 60)
    )
    assert (
        ledger.read().filter("subs_id >= 20").select("created_at").distinct().count()
        == 1
    )

    assert run.reports.keys() == dry_run.reports.keys()
    (summary,) = read_json(run.reports["summary"])
    assert (
        summary["eligible_rows"],
        summary["new_control"],
        summary["deleted_rows"],
    ) == (60, 4, 1)
    assert read_json(run.reports["checks"])[0]["srm_failed"]
    assert read_json(run.reports["ledger_month"])[0]["control_share_inserted"] == 0.1
    assert read_json(run.reports["ledger_total"])[0]["total_assigned"] == 60
    assert read_json(dry_run.reports["ledger_total"])[0]["total_assigned"] == 21
    assert len(read_csv(run.reports["ks_report"])) == 8


def test_refused_run_reports_all_reasons_and_keeps_existing_rows(
    spark, ledger, tmp_path
):
    warehouse = make_imbalanced_warehouse(spark)
    existing_rows = [(1, FEBRUARY, "test"), (7, MARCH, "test")]
    ledger.append(assignments(spark, *existing_rows))

    run = run_month(warehouse, ledger, FEBRUARY, tmp_path, dry_run=False)
    assert entries(ledger) == existing_rows
    assert [*run.reports] == ["verdict"]
    (verdict,) = read_json(run.reports["verdict"])
    assert (verdict["status"], run.change) == ("refused", (0, 0))
    assert verdict["refusal_reasons"] == [
        "The groups differ in: total_mou",
        "Ids are already assigned after 2026-02-01, starting with: 7",
    ]


def test_validation_reports_first_ten_duplicate_ids_and_sample_ratio_mismatch(spark):
    batch_df = spark.range(100).selectExpr(
        "id % 50 AS subs_id", "'test' AS experiment_group", "id"
    )
    srm_reason, duplicates_reason = refusal_reasons(
        batch_df, FEBRUARY, HoldoutConfig(metrics=("id",))
    )
    assert "0 control, 100 test" in srm_reason
    assert duplicates_reason.endswith(": 0, 1, 2, 3, 4, 5, 6, 7, 8, 9")


def test_run_fails_fast_on_invalid_input(spark, ledger, tmp_path):
    warehouse = make_uniform_warehouse(spark, {FEBRUARY: range(10)})
    warehouse.tables["monthly_mart"] = warehouse.tables["monthly_mart"].drop(
        "region", "total_mou"
    )
    with pytest.raises(ValueError, match="first day"):
        run_month(warehouse, ledger, "2026-02-10", tmp_path)
    with pytest.raises(FileNotFoundError):
        run_month(warehouse, Ledger(spark, tmp_path / "absent"), FEBRUARY, tmp_path)
    with pytest.raises(ValueError, match="region, total_mou"):
        run_month(warehouse, ledger, FEBRUARY, tmp_path)


def test_monitoring_without_groups_skips_balance_report(spark, tmp_path):
    warehouse = make_uniform_warehouse(spark, {JANUARY: range(5)})
    monitoring, paths = monitor_month(warehouse, assignments(spark), JANUARY, tmp_path)
    assert (monitoring.figures["status"], monitoring.figures["unassigned_rows"]) == (
        "ok",
        5,
    )
    assert "ks_report" not in paths
    assert read_csv(paths["group_sizes"])[0]["subs_cnt"] == "5"
    assert read_csv(paths["largest_strata"])[0]["total_rows"] == "5"


def test_backfill_resumes_and_preserves_existing_assignments(
    spark, tmp_path, monkeypatch
):
    ids_by_month = {JANUARY: range(30), FEBRUARY: range(20, 50), MARCH: range(70)}
    warehouse = make_uniform_warehouse(spark, ids_by_month)
    ledger = Ledger(spark, tmp_path / "ledger")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill_module, "record_run", raise_interrupted)
        backfill_module.backfill(warehouse, ledger, tmp_path)
    assert ledger.months() == [JANUARY]

    runs = backfill_module.backfill(warehouse, ledger, tmp_path)
    new_ids_by_month = {
        JANUARY: range(30),
        FEBRUARY: range(30, 50),
        MARCH: range(50, 70),
    }
    assert entries(ledger) == [
        row for item in new_ids_by_month.items() for row in build_expected_batch(*item)
    ]
    assert [run.month for run in runs] == [FEBRUARY, MARCH]
    verdict_paths = sorted(tmp_path.glob("*/backfill/verdict.json"))
    assert [read_json(path)[0]["inserted_rows"] for path in verdict_paths] == [
        30,
        20,
        20,
    ]
    assert backfill_module.backfill(warehouse, ledger, tmp_path) == []


def test_new_version_requires_separate_ledger(spark, ledger, tmp_path):
    warehouse = make_uniform_warehouse(spark, {MARCH: range(30)})
    old_rows = [(1, JANUARY, "control")]
    ledger.append(assignments(spark, *old_rows))
    config = HoldoutConfig(salt="second", version=2)
    new_ledger = Ledger(spark, tmp_path / "second")
    with pytest.raises(ValueError, match="needs its own"):
        start_version(warehouse, ledger.read(), ledger, MARCH, tmp_path, config)

    start_version(warehouse, ledger.read(), new_ledger, MARCH, tmp_path, config)
    assert entries(ledger) == old_rows
    assert entries(new_ledger) == build_expected_batch(MARCH, range(30), "second")
    versions_df = new_ledger.read().select("salt", "assignment_version").distinct()
    assert versions_df.collect() == [("second", 2)]
    with pytest.raises(DesignError, match="salt is 'holdout_v1' instead of 'second'"):
        run_month(warehouse, new_ledger, MARCH, tmp_path, dry_run=False)
    assert entries(new_ledger) == build_expected_batch(MARCH, range(30), "second")


def test_refused_version_is_returned_but_not_written(spark, tmp_path):
    warehouse = make_imbalanced_warehouse(spark)
    new_ledger = Ledger(spark, tmp_path / "second")
    history_df = assignments(spark)
    config = HoldoutConfig(version=2)
    with pytest.raises(DesignError, match="new salt"):
        start_version(warehouse, history_df, new_ledger, FEBRUARY, tmp_path, config)
    previous_config = HoldoutConfig(salt="older")
    run, transitions_df = start_version(
        warehouse, history_df, new_ledger, FEBRUARY, tmp_path, config, previous_config
    )
    assert (run.status, transitions_df.count(), new_ledger.exists()) == (
        "refused",
        100,
        False,
    )


def test_next_run_recovers_interrupted_partition_swap_without_reassigning(
    spark, ledger, tmp_path
):
    february_rows = [(subs_id, FEBRUARY, "control") for subs_id in range(10)]
    ledger.append(assignments(spark, *february_rows[:5]))
    with stopping_after(2):
        ledger.replace_month(FEBRUARY, assignments(spark, *february_rows))
    assert not (tmp_path / "ledger" / "assignment_dt=2026-02-01").exists()
    with pytest.raises(CommitInProgressError):
        ledger.read()

    run_month(
        make_uniform_warehouse(spark, {MARCH: range(30)}),
        ledger,
        MARCH,
        tmp_path,
        dry_run=False,
    )
    assert entries(ledger) == february_rows + build_expected_batch(MARCH, range(10, 30))


def test_refused_request_reports_reason(spark, ledger, tmp_path):
    warehouse = make_uniform_warehouse(spark, {MARCH: range(30)})
    run = request_run(warehouse, ledger, MARCH, tmp_path, HoldoutConfig(salt="a/b"))
    (verdict,) = read_json(run.reports["verdict"])
    assert (
        verdict["status"] == "refused"
        and "salt is 'a/b'" in verdict["refusal_reasons"][0]
    )
    assert entries(ledger) == []


def test_restarted_cycle_preserves_previous_verdicts(spark, ledger, tmp_path):
    warehouse = make_uniform_warehouse(
        spark, {FEBRUARY: range(10), MARCH: range(10, 30)}
    )
    audience_rows = [(1, subs_id, "sms", datetime(2026, 3, 2)) for subs_id in range(30)]
    warehouse.tables["campaign_audiences"] = make_df(
        spark, AUDIENCES_SCHEMA, audience_rows
    )
    # This row fails February's validation, but March overwrites it, so a February retry would pass.
    ledger.append(assignments(spark, (1, MARCH, "control")))

    for _ in range(2):
        result = cycle.run_cycle(warehouse, ledger, [FEBRUARY, MARCH], tmp_path)
        assert entries(ledger) == build_expected_batch(MARCH, range(10, 30))
    suppressed = spark.read.parquet(
        f"{result.paths['audiences']}/decision=suppress"
    ).collect()
    assert {r.subs_id for r in suppressed} == {
        e[0] for e in entries(ledger) if "control" in e
    }
    totals = [
        read_json(path)[0] for path in sorted(tmp_path.glob("*/run/ledger_total.json"))
    ]
    assert [total["total_assigned"] for total in totals] == [1, 20]

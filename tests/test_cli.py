"""End-to-end CLI tests, from creating a ledger to withdrawing a month."""

import json

import pyarrow.parquet as pq
import pytest

from holdfast import cli
from holdfast.plans.programme import REPORT_INPUTS
from holdfast.sources.warehouse import CatalogWarehouse
from tests.support import read_csv


@pytest.fixture
def holdfast(spark, data_root, tmp_path, capsys):
    """Provide a CLI runner that supplies the path flags and returns the exit code and output."""
    paths = {
        "--warehouse": data_root / "sf0.001",
        "--ledger": tmp_path / "ledger",
        "--output": tmp_path / "out",
    }

    def run(command, *args):
        _, accepted_flags = cli.COMMANDS[command]
        path_args = [
            f"{flag}={path}" for flag, path in paths.items() if flag in accepted_flags
        ]
        code = cli.main([command, *path_args, *args])
        captured = capsys.readouterr()
        return code, json.loads(captured.out) if captured.out else captured.err

    return run


def test_ledger_lifecycle(holdfast):
    code, message = holdfast("monthly", "2026-02")
    assert code == 2 and "create it first" in message
    assert holdfast("create-ledger")[0] == 0

    code, run = holdfast("monthly", "2026-02", "--write", "--control-share", "0.05")
    assert (code, run["dry_run"]) == (0, False)
    assert run["summary"]["control_count"] == round(run["inserted_rows"] * 0.05) > 0
    (summary,) = pq.read_table(
        holdfast("query", "ledger_summary")[1]["result"]
    ).to_pylist()
    snapshot = pq.read_table(
        holdfast("stream-assignments", "--snapshot")[1]["snapshot"]
    )
    assert summary["total_assigned"] == snapshot.num_rows == run["inserted_rows"]
    code, message = holdfast("monthly", "2026-03", "--write", "--salt=other")
    assert code == 2 and "salt is 'other'" in message

    code, out_of_order_run = holdfast("monthly", "2026-01")
    assert (code, out_of_order_run["status"], out_of_order_run["dry_run"]) == (
        3,
        "refused",
        True,
    )
    assert holdfast("withdraw", "2026-02") == (
        0,
        {"deleted_rows": run["inserted_rows"]},
    )


def test_downstream_commands_use_loaded_ledger(holdfast, tmp_path):
    holdfast("create-ledger")
    assert len(holdfast("load-ledger")[1]["inserted_rows"]) == 6
    cleared_audiences = pq.read_table(holdfast("clear-audiences")[1]["audiences"])
    assert "control" not in cleared_audiences["experiment_group"].to_pylist()
    decisions = pq.read_table(holdfast("stream-audiences")[1]["table"])
    assert {"send", "suppress"} <= set(decisions["decision"].to_pylist())
    code, message = holdfast(
        "new-version", "2026-03", f"--new-ledger={tmp_path}/second"
    )
    assert code == 2 and "--salt" in message


def test_catalog_supports_queries_and_reports_but_not_streaming(
    holdfast, spark, data_root, tmp_path
):
    spark.sql(f"CREATE DATABASE carrier LOCATION '{tmp_path}/carrier'")
    catalog = CatalogWarehouse(spark, "carrier")
    catalog_args = ["--warehouse=catalog:carrier", "--ledger="]
    code, message = holdfast("report", "--database=carrier", *catalog_args)
    assert code == 2 and "monthly_mart" in message
    for name in REPORT_INPUTS:
        catalog.register(name, f"{data_root}/sf0.001/{name}.parquet")

    _, output = holdfast("query", "ledger_batch_summary", *catalog_args)
    assert pq.read_table(output["result"]).num_rows == 6
    code, message = holdfast("stream-assignments", *catalog_args)
    assert code == 2 and "folder of files" in message
    for output_dir in ("first", "second"):
        _, output = holdfast(
            "report",
            "--database=carrier",
            *catalog_args,
            f"--output={tmp_path}/{output_dir}",
        )
        report = spark.table(output["table"])
        assert report.count() == 6 and f"/{output_dir}/" in report.inputFiles()[0]


def test_history_rebuild_overwrites_only_requested_partition(holdfast, tmp_path):
    before = pq.read_table(holdfast("history", "--ledger=")[1]["history"])
    original_files = set(tmp_path.glob("out/treatment_history/dt=*/*.parquet"))
    after = pq.read_table(
        holdfast("history", "--ledger=", "--month=2026-01")[1]["history"]
    )
    assert {path.parent.name for path in original_files if not path.exists()} == {
        "dt=2026-01-01"
    }
    assert sorted(map(str, after.to_pylist())) == sorted(map(str, before.to_pylist()))


def test_selection_form_preserves_order_and_notes(holdfast, data_root):
    form = read_csv(holdfast("selection-form", "2026-02")[1]["form"])
    policy = pq.read_table(data_root / "sf0.001" / "field_policy.parquet").to_pylist()
    assert [int(row["sort_no"]) for row in form] == list(range(1, len(policy) + 1))
    notes = {row["field_name"]: row["short_description"] for row in form}
    assert notes == {row["field_name"]: row["note"] or "" for row in policy}


def test_missing_input_is_reported_in_one_line(holdfast, tmp_path):
    code, message = holdfast("passport", f"{tmp_path}/absent")
    assert code == 2 and "absent" in message.splitlines()[-1]


def test_results_persist_after_command_exits(holdfast):
    _, extract = holdfast("extract", "2026-02")
    assert pq.read_table(extract["path"]).num_rows == extract["rows"] > 0
    holdfast("create-ledger")
    holdfast("load-ledger")
    _, output = holdfast("query", "latest_assignment_asof", "--month=2025-09")
    assert {str(day) for day in pq.read_table(output["result"])["assignment_dt"]} == {
        "2025-09-01"
    }
    assert holdfast("query", "ledger_summary", "--month=2025-09")[0] == 2


@pytest.mark.parametrize(
    "request_",
    [
        ("monthly", "2026-02-15"),
        ("export", "2026-02-01", "--tables", "payroll"),
        ("query", "none"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(holdfast, request_):
    with pytest.raises(SystemExit, match="2"):
        holdfast(*request_)

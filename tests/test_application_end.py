"""Tests for cleanup of the shared checkpoint directory on application exit."""

import subprocess
import sys
from pathlib import Path

APPLICATION_SCRIPT = """
import os, sys
from holdfast.queries.runs import ledger_withdraw_month
from holdfast.session import build_session

data, shared = sys.argv[1:]
ledger_withdraw_month(build_session("local[1]", {"spark.checkpoint.dir": shared}), data)
print(*[name for _, folders, _ in os.walk(shared) for name in folders])
"""


def test_exit_removes_query_sandbox_and_preserves_other_files(data_root, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    command = [
        sys.executable,
        "-c",
        APPLICATION_SCRIPT,
        data_root / "sf0.001",
        tmp_path,
    ]
    listing_before_exit = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], text=True
    )
    assert "assignment_dt=" in listing_before_exit
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "notes.txt"
    ]

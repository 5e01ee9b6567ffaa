"""Monthly pipeline: assign new subscribers, validate and store the batch, then run monitoring."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_CONFIG, HoldoutConfig
from holdfast.functions.buckets import with_strata
from holdfast.functions.dates import parse_month
from holdfast.operators.assignment import (
    ASSIGNED_COLUMNS,
    assign,
    merge_assignments,
    filter_unassigned,
)
from holdfast.operators.reshape import create_literal_df
from holdfast.plans.gate import refusal_reasons
from holdfast.plans.monitoring import (
    OK,
    REFUSED,
    MonitoringResult,
    monitor,
    monitor_and_save,
    save_validations,
)
from holdfast.plans.selection import get_month_slice
from holdfast.session import run_concurrently
from holdfast.sources.files import write_json
from holdfast.sources.ledger import NO_CHANGE, Ledger, ReplaceResult, build_ledger_rows
from holdfast.sources.staging import StagedTable, stage_with_count
from holdfast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VERDICT = "verdict"
RUN_RECORD_SCHEMA = (
    "report_dt date, status string, dry_run boolean, refusal_reasons array<string>, "
    "batch_rows bigint, deleted_rows bigint, inserted_rows bigint"
)


@dataclass(frozen=True)
class RunResult:
    """The outcome of a monthly run.

    Attributes:
        month: The report month.
        batch_rows: The batch's row count, whether or not it was stored.
        refusal_reasons: Why the batch failed validation; empty if it passed.
        dry_run: Whether this was a dry run.
        change: Counts of rows deleted from and inserted into the ledger.
        monitoring: Test results for the full slice, if monitoring ran.
        reports: The path of each report written.
    """

    month: date
    batch_rows: int
    refusal_reasons: list[str] = field(default_factory=list)
    dry_run: bool = False
    change: ReplaceResult = NO_CHANGE
    monitoring: MonitoringResult | None = None
    reports: dict[str, str] = field(default_factory=dict)

    @property
    def status(self) -> str:
        """``refused`` if validation failed, ``warning`` if only monitoring failed, else ``ok``."""
        if self.refusal_reasons:
            return REFUSED
        return self.monitoring.figures["status"] if self.monitoring else OK

    def record(self) -> dict:
        """Return the run status and row counts as a JSON-serializable dictionary."""
        return {
            "report_dt": self.month.isoformat(),
            "status": self.status,
            "dry_run": self.dry_run,
            "refusal_reasons": self.refusal_reasons,
            "batch_rows": self.batch_rows,
            **self.change._asdict(),
        }


def run_month(
    warehouse: Warehouse,
    ledger: Ledger,
    month: str | date,
    report_dir: str,
    config: HoldoutConfig = DEFAULT_CONFIG,
    *,
    dry_run: bool = True,
) -> RunResult:
    """Run or rerun one month. The ledger is only modified when ``dry_run`` is false.

    A live run ignores the month's existing rows and overwrites them only after validation passes.
    The batch therefore depends only on other months, which makes the run idempotent: restarting
    after a failure at any point produces the same ledger. A config that conflicts with the
    ledger's declared design raises ``DesignError`` before any subscriber is assigned.
    """
    month = parse_month(month)
    if not dry_run:
        ledger.recover()
    history = ledger.read()
    config = ledger.designs.settings_for(month, config)
    if dry_run:
        return dry_run_month(warehouse, history, month, report_dir, config)

    run_dir = f"{report_dir}/{month}/run"
    prior_history = history.filter(F.col("assignment_dt") < month)
    batch, staged_slice = split_new_subscribers(warehouse, prior_history, month, config)
    result = validate_and_store_batch(ledger, batch, month, config, history)
    if not result.refusal_reasons:
        updated_history = ledger.read()
        ledger_change = result.change
        monitoring, report_paths = monitor_and_save(
            staged_slice, updated_history, month, run_dir, config, ledger_change
        )
        result = replace(result, monitoring=monitoring, reports=report_paths)
    return record_run(warehouse.spark, result, run_dir)


def dry_run_month(
    warehouse: Warehouse,
    history: DataFrame,
    month: str | date,
    report_dir: str,
    config: HoldoutConfig = DEFAULT_CONFIG,
) -> RunResult:
    """Simulate a run, keeping the month's stored assignments and assigning remaining subscribers.

    Requires only read access to the ledger. Reports go to a separate directory, so a dry run
    never overwrites the reports of a live run.
    """
    month = parse_month(month)
    run_dir = f"{report_dir}/{month}/dry_run"
    batch, staged_slice = split_new_subscribers(warehouse, history, month, config)
    tasks = {
        "refusal_reasons": lambda: refusal_reasons(
            batch.table, month, config, history, batch.rows
        ),
        "monitoring": lambda: monitor(staged_slice, month, config),
    }
    result = RunResult(
        month, batch.rows, dry_run=True, **run_concurrently(warehouse.spark, tasks)
    )
    if not result.refusal_reasons:
        report_paths = result.monitoring.save(run_dir) | save_validations(
            history, month, run_dir
        )
        result = replace(result, reports=report_paths)
    return record_run(warehouse.spark, result, run_dir)


def split_new_subscribers(
    warehouse: Warehouse,
    history: DataFrame,
    month: date,
    config: HoldoutConfig = DEFAULT_CONFIG,
) -> tuple[StagedTable, StagedTable]:
    """Assign subscribers with no group in ``history``; return that batch and the full slice."""
    subscribers = with_strata(
        get_month_slice(warehouse, history, month, config), config.strata
    )
    existing_columns = [f"existing_{name}" for name in ASSIGNED_COLUMNS]
    assignment_input = subscribers.select(
        "subs_id", "strata_key", *config.metrics, *existing_columns
    )
    subscribers, row_count = stage_with_count(assignment_input)
    batch = stage_with_count(assign(filter_unassigned(subscribers), config))
    return batch, StagedTable.of(merge_assignments(subscribers, batch.table), row_count)


def validate_and_store_batch(
    ledger: Ledger,
    batch: StagedTable,
    month: date,
    config: HoldoutConfig,
    history: DataFrame | None = None,
) -> RunResult:
    """Validate a batch and, only if it passes, overwrite the month's ledger rows with it."""
    if reasons := refusal_reasons(batch.table, month, config, history, batch.rows):
        return RunResult(month, batch.rows, reasons)
    ledger_change = ledger.replace_month(
        month, build_ledger_rows(batch.table, month, config)
    )
    return RunResult(month, ledger_change.inserted_rows, change=ledger_change)


def record_run(spark: SparkSession, result: RunResult, run_dir: str) -> RunResult:
    """Log the run result and save it as ``verdict.json``, the last file that any run writes."""
    for reason in result.refusal_reasons:
        log.error("The batch for %s is refused. %s", result.month, reason)
    log.info("Run finished: %s", result.record())
    path = write_json(
        create_literal_df(spark, [result.record()], RUN_RECORD_SCHEMA), run_dir, VERDICT
    )
    return replace(result, reports={**result.reports, VERDICT: path})

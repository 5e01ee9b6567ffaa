"""Design versioning: revise strata for new subscribers, or re-randomize into a new ledger."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_CONFIG, HoldoutConfig
from holdfast.functions.buckets import with_strata
from holdfast.functions.dates import parse_month
from holdfast.operators.assignment import assign
from holdfast.plans.gate import refusal_reasons
from holdfast.plans.monthly import RunResult, record_run, run_month
from holdfast.plans.selection import get_month_slice
from holdfast.sources.designs import DeclaredDesign, DesignError
from holdfast.sources.ledger import Ledger, build_ledger_rows
from holdfast.sources.staging import stage
from holdfast.sources.warehouse import Warehouse


def revise_strata(
    ledger: Ledger, start_month: str | date, version: int, strata: Sequence[str]
) -> bool:
    """Declare new strata effective from ``start_month``; return whether the design changed.

    The salt and all existing assignments are preserved.
    """
    start_month = parse_month(start_month)
    active_design = ledger.designs.in_force(start_month)
    return ledger.designs.declare(
        replace(active_design, version=version, strata=(*strata,), start=start_month)
    )


def request_run(
    warehouse: Warehouse,
    ledger: Ledger,
    month: str | date,
    report_dir: str,
    config: HoldoutConfig,
) -> RunResult:
    """Execute a live run, or record a rejection if ``config`` conflicts with the declared design."""
    month = parse_month(month)
    try:
        return run_month(warehouse, ledger, month, report_dir, config, dry_run=False)
    except DesignError as error:
        run_dir = f"{report_dir}/{month}/rejected_{config.version}_{quote(config.salt, safe='')}"
        return record_run(warehouse.spark, RunResult(month, 0, [str(error)]), run_dir)


def start_version(
    warehouse: Warehouse,
    old_history: DataFrame,
    new_ledger: Ledger,
    month: str | date,
    report_dir: str,
    config: HoldoutConfig,
    old_design: HoldoutConfig | DeclaredDesign = DEFAULT_CONFIG,
) -> tuple[RunResult, DataFrame]:
    """Reassign the full monthly slice using the salt and version in ``config``.

    If validation passes, the split becomes the first batch of ``new_ledger``, and later months are
    regular monthly runs on that ledger. The old ledger is only read, to look up previous groups.
    Returns the run result and each subscriber's old and new group, even if validation fails.
    """
    month = parse_month(month)
    if config.salt == old_design.salt or config.version <= old_design.version:
        raise DesignError(
            "A new version needs a new salt and a higher number than the old one"
        )
    if new_ledger.exists():
        new_ledger.recover()
        if set(new_ledger.months()) - {month}:
            raise ValueError(
                f"{new_ledger.path} holds other batches; a new version needs its own"
            )
        config = new_ledger.designs.settings_for(month, config)

    subscribers = with_strata(
        get_month_slice(warehouse, old_history, month, config), config.strata
    )
    previous_group = F.col("existing_experiment_group").alias("previous_group")
    assignment_input = subscribers.select(
        "subs_id", "strata_key", previous_group, *config.metrics
    )
    batch = stage(assign(assignment_input, config))
    if reasons := refusal_reasons(batch, month, config):
        result = RunResult(month, batch.count(), reasons)
    else:
        if not new_ledger.exists():
            Ledger.create(warehouse.spark, new_ledger.path, config)
        ledger_change = new_ledger.replace_month(
            month, build_ledger_rows(batch, month, config)
        )
        result = RunResult(month, ledger_change.inserted_rows, change=ledger_change)

    version = F.lit(config.version).cast("bigint").alias("assignment_version")
    group_transitions = batch.select(
        "subs_id", "previous_group", "experiment_group", "split_hash", version
    )
    run_dir = f"{report_dir}/{month}/version_{config.version}"
    return record_run(warehouse.spark, result, run_dir), group_transitions

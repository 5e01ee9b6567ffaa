"""Backfill the ledger by processing every month of the mart in chronological order."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from holdfast.config import DEFAULT_CONFIG, HoldoutConfig
from holdfast.functions.buckets import get_source_columns, with_strata
from holdfast.operators.assignment import assign
from holdfast.operators.reshape import collect_distinct_dates
from holdfast.plans.monthly import (
    VERDICT,
    RunResult,
    record_run,
    validate_and_store_batch,
)
from holdfast.plans.selection import get_eligible_subscribers
from holdfast.sources.files import exists
from holdfast.sources.ledger import Ledger, ReplaceResult
from holdfast.sources.staging import stage, stage_with_count
from holdfast.sources.warehouse import Warehouse


def backfill(
    warehouse: Warehouse,
    ledger: Ledger,
    report_dir: str,
    config: HoldoutConfig = DEFAULT_CONFIG,
) -> list[RunResult]:
    """Create the ledger if needed and assign each subscriber in their first eligible month.

    A month that fails validation stores nothing; its subscribers stay unassigned until they are
    next eligible. Each month is written atomically, so the ledger doubles as a checkpoint: a
    restart resumes after the last stored month and returns results for the later months only.
    The warehouse is read once for all of those months.
    """
    spark = warehouse.spark
    if not ledger.exists():
        Ledger.create(spark, ledger.path, config)
    ledger.recover()
    months = [
        month
        for month in collect_distinct_dates(warehouse["monthly_mart"], "dt")
        if month.day == 1
    ]
    if stored_months := ledger.months():
        _write_verdict_if_missing(ledger, stored_months[-1], report_dir)
        months = [month for month in months if month > stored_months[-1]]

    month_configs = {
        month: ledger.designs.settings_for(month, config) for month in months
    }
    all_strata = tuple(
        dict.fromkeys(name for cfg in month_configs.values() for name in cfg.strata)
    )
    subscribers = get_eligible_subscribers(
        warehouse, months, replace(config, strata=all_strata)
    )
    required_cols = dict.fromkeys(
        ["dt", "subs_id", *get_source_columns(all_strata), *config.metrics]
    )
    subscribers = stage(subscribers.select(*required_cols), partition_by=["dt"])
    results = []
    for month, month_config in month_configs.items():
        eligible = with_strata(
            subscribers.filter(F.col("dt") == month), month_config.strata
        )
        unassigned = eligible.join(ledger.read(), "subs_id", "left_anti")
        batch = stage_with_count(assign(unassigned, month_config))
        result = validate_and_store_batch(ledger, batch, month, month_config)
        results.append(record_run(spark, result, _get_report_dir(report_dir, month)))
    return results


def _write_verdict_if_missing(ledger: Ledger, month: date, report_dir: str) -> None:
    """Write a stored month's verdict file if the job was interrupted before recording it."""
    run_dir = _get_report_dir(report_dir, month)
    if not exists(ledger.spark, f"{run_dir}/{VERDICT}.json"):
        row_count = ledger.rows_of(month)
        record_run(
            ledger.spark,
            RunResult(month, row_count, change=ReplaceResult(0, row_count)),
            run_dir,
        )


def _get_report_dir(report_dir: str, month: date) -> str:
    return f"{report_dir}/{month}/backfill"

"""Validation checks that a batch must pass before the ledger is modified."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_CONFIG, HoldoutConfig
from holdfast.operators.balance import check_split
from holdfast.operators.ledger_audit import MAX_REPORTED_IDS, revalidate_batches
from holdfast.session import run_concurrently
from holdfast.sources.staging import stage
from holdfast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refusal_reasons(
    batch: DataFrame,
    month: date,
    config: HoldoutConfig,
    history: DataFrame | None = None,
    row_count: int | None = None,
) -> list[str]:
    """Return all validation errors for the staged ``batch``, or an empty list if it can be inserted.

    In addition to the size and balance tests, ids must be unique and must not appear in a later
    batch in ``history``; otherwise a month run out of order would assign an id twice. Pass the
    batch's ``row_count`` to avoid recounting it.
    """
    duplicate_ids = batch.groupBy("subs_id").count().filter(F.col("count") > 1)
    checks = {
        "tests": lambda: check_split(batch, config, rows=row_count)
        .select("errors")
        .first()
        .errors,
        "repeats": lambda: _format_offending_ids(
            "Ids occur more than once in the batch", duplicate_ids
        ),
    }
    if history is not None:
        later_ids = (
            history.filter(F.col("assignment_dt") > month).select("subs_id").distinct()
        )
        conflicts = batch.join(later_ids, "subs_id", "left_semi")
        checks["order"] = lambda: _format_offending_ids(
            f"Ids are already assigned after {month}", conflicts
        )
    errors_by_check = run_concurrently(batch.sparkSession, checks)
    return [error for errors in errors_by_check.values() for error in errors]


def audit_batches(
    warehouse: Warehouse, history: DataFrame, config: HoldoutConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Revalidate every stored batch, log each failed test and return one result row per batch."""
    batch_results = stage(
        revalidate_batches(history, warehouse["monthly_mart"], config)
    )
    for month, errors in sorted(
        batch_results.select("assignment_dt", "errors").collect()
    ):
        for error in errors:
            log.warning("The batch for %s should have been stopped. %s", month, error)
    return batch_results


def _format_offending_ids(message: str, invalid_df: DataFrame) -> list[str]:
    first_rows = invalid_df.select("subs_id").orderBy("subs_id").take(MAX_REPORTED_IDS)
    formatted_ids = ", ".join(str(row.subs_id) for row in first_rows)
    return [f"{message}, starting with: {formatted_ids}"] if first_rows else []

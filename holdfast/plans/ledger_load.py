"""Load externally recorded assignments into an existing ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.reshape import collect_distinct_dates
from holdfast.sources.ledger import Ledger, validate_ledger_batch
from holdfast.sources.staging import stage


def load_batches(ledger: Ledger, assignments: DataFrame) -> dict[date, int]:
    """Append rows missing from the ledger as is, and return the inserted row count per date.

    Duplicate input rows are preserved. The load is idempotent, so it can be restarted after a
    failure or rerun to pick up late-arriving rows.
    """
    validate_ledger_batch(assignments)
    ledger.recover()
    missing_rows = assignments.exceptAll(ledger.read().select(*assignments.columns))
    batches = stage(missing_rows, partition_by=["assignment_dt"])
    return {
        month: ledger.append(batches.filter(F.col("assignment_dt") == month))
        for month in collect_distinct_dates(batches, "assignment_dt")
    }

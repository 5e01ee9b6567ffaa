"""Run monthly assignments against one stored ledger, then screen the campaign audiences."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from holdfast.config import DEFAULT_CONFIG, HoldoutConfig
from holdfast.functions.dates import parse_month
from holdfast.operators.suppression import decide_audiences
from holdfast.plans.monitoring import REFUSED, save_validations
from holdfast.plans.monthly import RUN_RECORD_SCHEMA, VERDICT, record_run, run_month
from holdfast.sources.files import JobOutput, exists, write_parquet
from holdfast.sources.ledger import Ledger
from holdfast.sources.warehouse import Warehouse


def run_cycle(
    warehouse: Warehouse,
    ledger: Ledger,
    months: Sequence[str | date],
    output_dir: str,
    config: HoldoutConfig = DEFAULT_CONFIG,
) -> JobOutput:
    """Run the months in order, then save the campaign audiences partitioned by ``decision``.

    A refused month leaves the ledger unchanged and does not stop the cycle. Months that already
    have a verdict file in ``output_dir`` are skipped, so restarts are idempotent.
    """
    stored_months = [
        month
        for month in sorted(map(parse_month, months))
        if _run_month_once(warehouse, ledger, month, output_dir, config) != REFUSED
    ]
    decisions = decide_audiences(warehouse["campaign_audiences"], ledger.read())
    in_cycle = F.col("assignment_dt").isNotNull() & F.col("assignment_dt").isin(
        stored_months
    )
    screened = decisions.select(
        *decisions.columns[:-1], in_cycle.alias("assigned_in_cycle"), "decision"
    )
    path = write_parquet(
        screened, output_dir, "screened_audiences", partition_by=["decision"]
    )
    return JobOutput(
        warehouse.spark.read.schema(screened.schema).parquet(path), {"audiences": path}
    )


def _run_month_once(
    warehouse: Warehouse,
    ledger: Ledger,
    month: date,
    output_dir: str,
    config: HoldoutConfig,
) -> str:
    """Run the month unless this cycle has already recorded it, and return the run status."""
    spark = warehouse.spark
    run_dir = f"{output_dir}/{month}/cycle"
    if exists(spark, f"{run_dir}/{VERDICT}.json"):
        return (
            spark.read.json(f"{run_dir}/{VERDICT}.json", RUN_RECORD_SCHEMA)
            .first()
            .status
        )
    result = run_month(warehouse, ledger, month, output_dir, config, dry_run=False)
    if result.status == REFUSED:
        save_validations(ledger.read(), month, f"{output_dir}/{month}/run")
    return record_run(spark, result, run_dir).status

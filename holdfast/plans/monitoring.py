"""Monitor the full monthly slice and the ledger. Failed checks warn but never block a run."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import CONTROL, DEFAULT_CONFIG, HoldoutConfig
from holdfast.functions.buckets import ARPU, with_strata
from holdfast.functions.dates import parse_month
from holdfast.functions.labels import in_group
from holdfast.operators import balance, ledger_audit
from holdfast.operators.assignment import with_stored_groups
from holdfast.operators.reshape import materialize_as_literal
from holdfast.plans.selection import get_month_slice
from holdfast.session import run_concurrently
from holdfast.sources.files import archive_entry, write_reports
from holdfast.sources.ledger import NO_CHANGE, ReplaceResult
from holdfast.sources.staging import StagedTable, stage_with_count
from holdfast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OK, WARNING, REFUSED = "ok", "warning", "refused"
CHECK_COLUMNS = (
    "report_dt",
    "status",
    "srm_failed",
    "srm_p_value",
    "ks_failed_features",
    "errors",
)


@dataclass(frozen=True)
class MonitoringResult:
    """Statistical test results for one monthly slice.

    Attributes:
        month: The report month.
        current: All eligible subscribers with their group, stratum and metrics.
        ks_report: Kolmogorov-Smirnov (KS) test results, one row per metric.
        summary: A single row with the run's counts and all test results.
        figures: The summary row as a dictionary.
    """

    month: date
    current: DataFrame
    ks_report: DataFrame
    summary: DataFrame
    figures: dict

    def save(self, report_dir: str) -> dict[str, str]:
        """Write the reports and chart data, and return their paths."""
        json_reports = {
            "summary": self.summary,
            "checks": self.summary.select(*CHECK_COLUMNS),
        }
        csv_reports = {
            "group_sizes": balance.group_sizes(self.current),
            "largest_strata": balance.largest_strata(self.current),
        }
        ks_reports = {
            "ks_report": self.ks_report.orderBy("p_value", "feature"),
            "strongest_signals": balance.strongest_signals(self.ks_report),
        }
        if self.figures["ks_features_checked"]:
            csv_reports |= ks_reports
        else:
            for name in ks_reports:
                archive_entry(self.current.sparkSession, report_dir, f"{name}.csv")
        paths = write_reports(report_dir, csv_reports, json_reports)
        log.info("Reports written: %s", ", ".join(paths.values()))
        return paths


def save_validations(
    history: DataFrame, month: date, report_dir: str
) -> dict[str, str]:
    """Write validation summaries for the month's batch, the full ledger and its groups."""
    json_reports = {
        "ledger_month": ledger_audit.summarize_batches(
            history.filter(F.col("assignment_dt") == month)
        ),
        "ledger_total": ledger_audit.ledger_summary(history),
        "ledger_groups": ledger_audit.summarize_groups(history),
    }
    return write_reports(report_dir, {}, json_reports)


def monitor_and_save(
    staged_slice: StagedTable,
    history: DataFrame,
    month: date,
    report_dir: str,
    config: HoldoutConfig = DEFAULT_CONFIG,
    ledger_change: ReplaceResult = NO_CHANGE,
) -> tuple[MonitoringResult, dict[str, str]]:
    """Test the slice and validate the ledger concurrently; return the results and report paths."""
    tasks = {
        "tests": lambda: monitor(staged_slice, month, config, ledger_change),
        "validations": lambda: save_validations(history, month, report_dir),
    }
    monitoring, validation_paths = run_concurrently(
        history.sparkSession, tasks
    ).values()
    return monitoring, monitoring.save(report_dir) | validation_paths


def monitor(
    staged_slice: StagedTable,
    month: date,
    config: HoldoutConfig = DEFAULT_CONFIG,
    ledger_change: ReplaceResult = NO_CHANGE,
) -> MonitoringResult:
    """Run sample ratio mismatch (SRM) and KS tests on a staged slice and summarize the run."""
    subscribers, row_count = staged_slice
    ks_report, _ = materialize_as_literal(
        balance.ks_report(subscribers, config, at_most=row_count)
    )
    is_new = F.col("is_new")
    counts = subscribers.agg(
        F.count("*").alias("eligible_rows"),
        F.count_if(F.col("experiment_group").isNull()).alias("unassigned_rows"),
        F.count_if(is_new).alias("new_rows"),
        F.count_if(is_new & in_group(CONTROL)).alias("new_control"),
        *balance.group_counts(),
    )
    test_results = balance.combine_test_results(
        balance.with_ratio_test(counts, config), ks_report
    )
    summary, (summary_row,) = materialize_as_literal(
        test_results.select(
            F.lit(month).alias("report_dt"),
            F.when(F.col("ok"), OK).otherwise(WARNING).alias("status"),
            F.lit(config.design_name).alias("split_version"),
            F.lit(ARPU.source).alias("monetization_source"),
            F.lit(len(config.strata)).alias("n_strata_features"),
            *[
                F.lit(count).cast("bigint").alias(name)
                for name, count in ledger_change._asdict().items()
            ],
            "*",
        ).drop("ok")
    )
    for error in summary_row["errors"]:
        log.warning("%s: %s", month, error)
    return MonitoringResult(month, subscribers, ks_report, summary, summary_row)


def monitor_month(
    warehouse: Warehouse,
    history: DataFrame,
    month: str | date,
    report_dir: str,
    config: HoldoutConfig = DEFAULT_CONFIG,
) -> tuple[MonitoringResult, dict[str, str]]:
    """Monitor a completed month using its stored groups; return the results and report paths."""
    month = parse_month(month)
    subscribers = with_strata(
        get_month_slice(warehouse, history, month, config), config.strata
    )
    required_columns = [
        "subs_id",
        "experiment_group",
        "is_new",
        "strata_key",
        *config.metrics,
    ]
    staged_slice = stage_with_count(
        with_stored_groups(subscribers).select(*required_columns)
    )
    return monitor_and_save(
        staged_slice, history, month, f"{report_dir}/{month}/monitoring", config
    )

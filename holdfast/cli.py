"""Command-line interface: ``python -m holdfast <command>``.

Every command prints its result as a single JSON document. The exit code is 0 on success, 2 if the
request or its input is invalid, and 3 if a batch is rejected.
"""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import asdict, fields, replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from holdfast.config import DEFAULT_CONFIG, HASH_ALGORITHMS, HoldoutConfig
from holdfast.functions.dates import parse_month
from holdfast.operators.history import LEDGER_COLUMNS
from holdfast.plans import analysis, exports, programme
from holdfast.plans.audiences import save_cleared_audiences
from holdfast.plans.backfill import backfill
from holdfast.plans.cycle import run_cycle
from holdfast.plans.ledger_load import load_batches
from holdfast.plans.monitoring import REFUSED, monitor_month
from holdfast.plans.monthly import RunResult, run_month
from holdfast.plans.selection import build_eligibility_filter
from holdfast.plans.study import STUDY_CONFIG, run_study
from holdfast.plans.versions import start_version
from holdfast.queries.catalog import QUERIES
from holdfast.session import build_session
from holdfast.sources.designs import DeclaredDesign
from holdfast.sources.files import write_parquet
from holdfast.sources.ledger import Ledger
from holdfast.sources.partitioned import CommitInProgressError
from holdfast.sources.staging import scratch_scope
from holdfast.sources.warehouse import (
    CATALOG_PREFIX,
    Warehouse,
    WarehouseWithLedger,
    open_warehouse,
)
from holdfast.streaming import assignments, campaigns
from holdfast.streaming.job import StreamJob

EXIT_BAD_REQUEST = 2
EXIT_REFUSED = 3
BAD_REQUEST_ERRORS = (
    ValueError,
    FileNotFoundError,
    FileExistsError,
    CommitInProgressError,
    AnalysisException,
)


def _create_ledger(spark: SparkSession, args: Namespace) -> dict:
    """Create an empty ledger for the given salt, version and strata."""
    ledger = Ledger.create(
        spark, args.ledger, _build_config(args), drop_existing=args.drop_existing
    )
    return {"ledger": ledger.path}


def _declare_design(spark: SparkSession, args: Namespace) -> dict:
    """Declare the version and strata that ledger batches must use from the given month onward."""
    ledger = Ledger(spark, args.ledger)
    ledger.require_existence()
    is_new = ledger.designs.declare(DeclaredDesign.of(_build_config(args), args.month))
    return {
        "is_new": is_new,
        "designs": [asdict(design) for design in ledger.designs.all()],
    }


def _recover(spark: SparkSession, args: Namespace) -> dict:
    """Complete a pending ledger commit left by an interrupted job."""
    return {"recovered": Ledger(spark, args.ledger).recover()}


def _load_ledger(spark: SparkSession, args: Namespace) -> dict:
    """Append the warehouse's recorded assignments to the ledger."""
    assignments_df = open_warehouse(spark, args.warehouse)["assignment_ledger"].select(
        *LEDGER_COLUMNS
    )
    inserted_counts = load_batches(Ledger(spark, args.ledger), assignments_df)
    return {
        "inserted_rows": {
            str(month): row_count for month, row_count in inserted_counts.items()
        }
    }


def _withdraw_batch(spark: SparkSession, args: Namespace) -> dict:
    """Delete one month's batch from the ledger."""
    return {"deleted_rows": Ledger(spark, args.ledger).withdraw_month(args.month)}


def _run_monthly(spark: SparkSession, args: Namespace) -> dict:
    """Run the monthly assignment; this is a dry run unless --write is set."""
    warehouse = _open_warehouse(spark, args)
    ledger = Ledger(spark, args.ledger)
    return _summarize_run(
        run_month(
            warehouse,
            ledger,
            args.month,
            args.output,
            _build_config(args),
            dry_run=not args.write,
        )
    )


def _run_cycle(spark: SparkSession, args: Namespace) -> dict:
    """Run and commit the given months, then filter all campaign audiences against the ledger."""
    warehouse = _open_warehouse(spark, args)
    ledger = Ledger(spark, args.ledger)
    return run_cycle(
        warehouse, ledger, args.months, args.output, _build_config(args)
    ).paths


def _backfill(spark: SparkSession, args: Namespace) -> dict:
    """Backfill a ledger from every month in the data mart."""
    runs = backfill(
        _open_warehouse(spark, args),
        Ledger(spark, args.ledger),
        args.output,
        _build_config(args),
    )
    return {"months": [run.record() for run in runs]}


def _monitor(spark: SparkSession, args: Namespace) -> dict:
    """Run the monitoring checks for a completed month and validate the ledger."""
    warehouse = _open_warehouse(spark, args)
    history_df = Ledger(spark, args.ledger).read()
    monitoring, paths = monitor_month(
        warehouse, history_df, args.month, args.output, _build_config(args)
    )
    return {"summary": monitoring.figures, "reports": paths}


def _create_version(spark: SparkSession, args: Namespace) -> dict:
    """Re-randomize all subscribers into a new ledger."""
    if args.salt is None or args.version is None:
        raise ValueError("A new version needs its own --salt and --version")
    old_ledger = Ledger(spark, args.ledger)
    new_ledger = Ledger(spark, args.new_ledger)
    warehouse = _open_warehouse(spark, args)
    history_df = old_ledger.read()
    design = old_ledger.designs.in_force(args.month)
    run, _ = start_version(
        warehouse,
        history_df,
        new_ledger,
        args.month,
        args.output,
        _build_config(args),
        design,
    )
    return _summarize_run(run)


def _filter_audiences(spark: SparkSession, args: Namespace) -> dict:
    """Save the campaign audiences with holdout subscribers excluded."""
    history_df = Ledger(spark, args.ledger).read()
    return save_cleared_audiences(
        _open_warehouse(spark, args), history_df, args.output
    ).paths


def _export(spark: SparkSession, args: Namespace) -> dict:
    """Export one day's snapshot of the selected tables, sorted by subscriber."""
    return exports.export_snapshots(
        _open_warehouse(spark, args), args.day, args.output, args.tables
    )


def _extract(spark: SparkSession, args: Namespace) -> dict:
    """Run a SQL file for the given month and save the result."""
    extract = exports.extract_month(
        _open_warehouse(spark, args), args.month, args.output, args.sql_file
    )
    return extract._asdict()


def _build_dataset(spark: SparkSession, args: Namespace) -> dict:
    """Build a month's analysis dataset."""
    return analysis.build_dataset(
        _open_warehouse(spark, args), args.month, args.output
    ).paths


def _profile_dataset(spark: SparkSession, args: Namespace) -> dict:
    """Profile every column of a saved dataset."""
    return analysis.save_passport(
        analysis.load_dataset(spark, args.dataset), args.output
    ).paths


def _recommend_features(spark: SparkSession, args: Namespace) -> dict:
    """Recommend how to use a saved dataset's columns as model features."""
    dataset = analysis.load_dataset(spark, args.dataset)
    return analysis.save_modeling_advice(dataset, args.output).paths


def _export_design_review(spark: SparkSession, args: Namespace) -> dict:
    """Export the tables used to review the stratification design."""
    warehouse = _open_warehouse(spark, args)
    return analysis.review_design(
        warehouse, args.month, args.output, _build_config(args)
    ).paths


def _export_selection_form(spark: SparkSession, args: Namespace) -> dict:
    """Export the form that business users fill in to assign each field a role."""
    return analysis.save_selection_form(
        _open_warehouse(spark, args), args.month, args.output
    ).paths


def _publish_report(spark: SparkSession, args: Namespace) -> dict:
    """Publish the report on group quality and campaign effects as a catalog table."""
    warehouse = _open_warehouse(spark, args)
    return programme.publish_report(
        warehouse, args.database, args.output, _build_config(args)
    ).paths


def _build_history(spark: SparkSession, args: Namespace) -> dict:
    """Save the treatment history, or rebuild a single month if --month is set."""
    return programme.save_treatment_history(
        _open_warehouse(spark, args), args.output, args.month
    ).paths


def _run_split_study(spark: SparkSession, args: Namespace) -> dict:
    """Evaluate a trial split of the full subscriber base using quantile buckets."""
    config = _build_config(args, STUDY_CONFIG)
    return run_study(
        _open_warehouse(spark, args), args.month, args.output, config
    ).paths


def _stream_audiences(spark: SparkSession, args: Namespace) -> dict:
    """Screen the campaign audience stream against the ledger."""
    stream_df = _open_warehouse(spark, args).stream("campaign_audiences")
    return _run_stream(
        campaigns.screen_audiences(stream_df, Ledger(spark, args.ledger), args.output),
        args,
    )


def _stream_leakage(spark: SparkSession, args: Namespace) -> dict:
    """Count messages sent to holdout subscribers in the campaign contact stream."""
    stream_df = _open_warehouse(spark, args).stream("campaign_contacts")
    return _run_stream(
        campaigns.track_daily_leakage(
            stream_df, Ledger(spark, args.ledger), args.output
        ),
        args,
    )


def _stream_unassigned(spark: SparkSession, args: Namespace) -> dict:
    """Track eligible but unassigned subscribers in the snapshot stream."""
    warehouse = _open_warehouse(spark, args)
    ledger = Ledger(spark, args.ledger)
    stream_df = warehouse.stream("subscription_snapshots")
    eligibility = build_eligibility_filter(warehouse)
    return _run_stream(
        assignments.track_unassigned_subscribers(
            stream_df, eligibility, ledger, args.output
        ),
        args,
    )


def _stream_assignments(spark: SparkSession, args: Namespace) -> dict:
    """Maintain the current assignments from the ledger stream."""
    stream_df = _open_warehouse(spark, args).stream("assignment_ledger")
    return _run_stream(
        assignments.track_current_assignments(stream_df, args.output), args
    )


def _stream_batches(spark: SparkSession, args: Namespace) -> dict:
    """Monitor each batch's group sizes in the ledger stream."""
    stream_df = _open_warehouse(spark, args).stream("assignment_ledger")
    return _run_stream(
        assignments.monitor_ledger(stream_df, args.output, _build_config(args)), args
    )


def _run_query(spark: SparkSession, args: Namespace) -> dict:
    """Run a predefined query and save the result."""
    query = QUERIES[args.query]
    options = {"month": args.month} if args.month else {}
    if options and "month" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.query} covers all months and takes no --month")
    result_df = query(spark, _open_warehouse(spark, args), **options)
    return {"result": write_parquet(result_df, args.output, args.query)}


def _parse_month_arg(text: str) -> date:
    try:
        return parse_month(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


ARGUMENTS = {
    "month": {"type": _parse_month_arg, "help": "YYYY-MM, or the month's first day"},
    "months": {"type": _parse_month_arg, "nargs": "+", "help": "each YYYY-MM"},
    "day": {"type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "dataset": {"help": "path of a saved dataset"},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
    "--warehouse": {
        "required": True,
        "help": f"folder of tables, or {CATALOG_PREFIX}<database>",
    },
    "--ledger": {"required": True, "help": "path of the ledger"},
    "[--ledger]": {
        "help": "read this ledger instead of the warehouse's assignment_ledger"
    },
    "--database": {"required": True, "help": "catalog database for the result"},
    "--new-ledger": {"required": True, "help": "path for the new version's ledger"},
    "--output": {"required": True, "help": "folder for results and reports"},
    "--month": {"type": _parse_month_arg, "help": "the one month to look at"},
    "--write": {
        "action": "store_true",
        "help": "change the ledger instead of rehearsing",
    },
    "--drop-existing": {
        "action": "store_true",
        "help": "empty the ledger if there is one",
    },
    "--tables": {
        "nargs": "+",
        "choices": exports.SNAPSHOT_TABLES,
        "default": tuple(exports.SNAPSHOT_TABLES),
    },
    "--sql-file": {
        "default": exports.ELIGIBLE_BASE_SQL,
        "help": "a query that uses :month",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--snapshot": {
        "action": "store_true",
        "help": "when caught up, also save one plain table",
    },
    "--control-share": {"type": float, "help": "fraction to hold out"},
    "--salt": {"help": "text mixed into each id's hash"},
    "--version": {"type": int, "help": "number stored with each assignment"},
    "--hash-algorithm": {"choices": HASH_ALGORITHMS},
    "--strata": {
        "type": lambda text: tuple(text.split(",")),
        "help": "columns, with commas",
    },
}
_DESIGN_OPTIONS = "--salt --version --hash-algorithm --strata"
_CONFIG_OPTIONS = f"--control-share {_DESIGN_OPTIONS}"
_STREAM_OPTIONS = "--warehouse --output --every --snapshot"
COMMANDS = {
    "create-ledger": (_create_ledger, f"--ledger --drop-existing {_DESIGN_OPTIONS}"),
    "declare-design": (_declare_design, f"month --ledger {_DESIGN_OPTIONS}"),
    "recover": (_recover, "--ledger"),
    "load-ledger": (_load_ledger, "--warehouse --ledger"),
    "withdraw": (_withdraw_batch, "month --ledger"),
    "monthly": (
        _run_monthly,
        f"month --warehouse --ledger --output --write {_CONFIG_OPTIONS}",
    ),
    "cycle": (_run_cycle, f"months --warehouse --ledger --output {_CONFIG_OPTIONS}"),
    "backfill": (_backfill, f"--warehouse --ledger --output {_CONFIG_OPTIONS}"),
    "monitor": (_monitor, f"month --warehouse --ledger --output {_CONFIG_OPTIONS}"),
    "new-version": (
        _create_version,
        f"month --warehouse --ledger --new-ledger --output {_CONFIG_OPTIONS}",
    ),
    "clear-audiences": (_filter_audiences, "--warehouse --ledger --output"),
    "export": (_export, "day --warehouse --output --tables"),
    "extract": (_extract, "month --warehouse --output --sql-file"),
    "dataset": (_build_dataset, "month --warehouse --output"),
    "passport": (_profile_dataset, "dataset --output"),
    "advice": (_recommend_features, "dataset --output"),
    "design-review": (_export_design_review, "month --warehouse --output --strata"),
    "study": (_run_split_study, f"month --warehouse --output {_CONFIG_OPTIONS}"),
    "selection-form": (_export_selection_form, "month --warehouse --output"),
    "report": (
        _publish_report,
        "--warehouse [--ledger] --database --output --control-share",
    ),
    "history": (_build_history, "--warehouse [--ledger] --output --month"),
    "stream-audiences": (_stream_audiences, f"{_STREAM_OPTIONS} --ledger"),
    "stream-leakage": (_stream_leakage, f"{_STREAM_OPTIONS} --ledger"),
    "stream-waiting": (_stream_unassigned, f"{_STREAM_OPTIONS} --ledger"),
    "stream-assignments": (_stream_assignments, f"{_STREAM_OPTIONS} [--ledger]"),
    "stream-batches": (
        _stream_batches,
        f"{_STREAM_OPTIONS} [--ledger] --control-share",
    ),
    "query": (_run_query, "query --warehouse [--ledger] --output --month"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = ArgumentParser(
        prog="holdfast", description="Keep a permanent marketing holdout."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument.strip("[]"), **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            result = args.run(spark, args)
    except BAD_REQUEST_ERRORS as error:
        print("holdfast:", str(error).partition("\n")[0], file=sys.stderr)
        return EXIT_BAD_REQUEST
    print(json.dumps(result, indent=2, default=str))
    return EXIT_REFUSED if result.get("status") == REFUSED else 0


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = open_warehouse(spark, args.warehouse)
    ledger_path = getattr(args, "ledger", None)
    return (
        WarehouseWithLedger(warehouse, Ledger(spark, ledger_path))
        if ledger_path
        else warehouse
    )


def _build_config(
    args: Namespace, defaults: HoldoutConfig = DEFAULT_CONFIG
) -> HoldoutConfig:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(defaults)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _run_stream(job: StreamJob, args: Namespace) -> dict:
    job.start(args.every).awaitTermination()
    snapshot_paths = (
        {"snapshot": write_parquet(job.read(), job.folder, "snapshot")}
        if args.snapshot
        else {}
    )
    return {"table": f"{job.folder}/table", **snapshot_paths}


def _summarize_run(run: RunResult) -> dict:
    summary = run.monitoring.figures if run.monitoring else None
    return {**run.record(), "summary": summary, "reports": run.reports}

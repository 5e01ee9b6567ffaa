"""Jobs that build and profile the monthly analysis dataset and evaluate its strata design."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import (
    BUCKET_COLUMNS,
    CANDIDATE_STRATA,
    DEFAULT_CONFIG,
    HoldoutConfig,
)
from holdfast.functions.buckets import with_buckets
from holdfast.functions.dates import decode_epoch_dates, parse_month
from holdfast.operators import design, passport, policy, profile, risks
from holdfast.operators.lookup import LookupTable
from holdfast.operators.reshape import union_by_name
from holdfast.plans.exports import ELIGIBLE_BASE_SQL, extract_month
from holdfast.plans.selection import get_eligible_ids
from holdfast.session import run_concurrently
from holdfast.sources.files import JobOutput, write_csv, write_parquet, write_reports
from holdfast.sources.schemas import find_first_column
from holdfast.sources.staging import stage
from holdfast.sources.warehouse import Warehouse, lower_case_columns


def get_eligible_dataset(
    warehouse: Warehouse, month: date, config: HoldoutConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the full mart rows of the month's eligible subscribers, including duplicates."""
    return _get_eligible_rows(
        warehouse, month, _build_eligible_lookup(warehouse, month, config)
    )


def build_dataset(
    warehouse: Warehouse,
    month: str | date,
    output_dir: str,
    config: HoldoutConfig = DEFAULT_CONFIG,
) -> JobOutput:
    """Save the :func:`get_eligible_dataset` result, its column summary and its two raw inputs."""
    month, spark = parse_month(month), warehouse.spark
    raw_dir = f"{output_dir}/raw"
    processed_dir = f"{output_dir}/processed"
    eligible_ids = _build_eligible_lookup(warehouse, month, config)
    eligible_df = _get_eligible_rows(warehouse, month, eligible_ids)
    write_tasks = {
        "base": lambda: extract_month(warehouse, month, raw_dir).path,
        "ids": partial(
            write_parquet, eligible_ids.table, raw_dir, f"eligible_ids_{month}"
        ),
        "dataset": partial(
            write_parquet, eligible_df, processed_dir, f"dataset_{month}"
        ),
    }
    paths = run_concurrently(spark, write_tasks)
    dataset = load_dataset(spark, paths["dataset"])
    summary = profile.Profile(dataset).describe()
    return JobOutput(
        dataset,
        {**paths, "summary": write_csv(summary, processed_dir, f"summary_{month}")},
    )


def load_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved dataset and decode its epoch dates. A subscriber id column is required."""
    dataset = lower_case_columns(spark.read.parquet(path))
    find_first_column(dataset, profile.ID_COLUMNS, "subscriber id")
    return decode_epoch_dates(dataset)


def save_passport(dataset: DataFrame, output_dir: str) -> JobOutput:
    """Save the feature passport (per-column profile), dataset overview and risk reports."""
    dataset_profile = profile.Profile(dataset)
    passport_df = stage(passport.feature_passport(dataset_profile))
    risk_metrics = risks.compute_risk_metrics(passport_df)
    reports = {
        "feature_passport": passport_df.orderBy("sort_no"),
        "overview": profile.overview(dataset, counts=dataset_profile.counts),
        "features_at_risk": risks.features_at_risk(risk_metrics),
        "worst_features": risks.worst_features(risk_metrics),
    }
    return JobOutput(passport_df, write_reports(output_dir, reports))


def save_modeling_advice(dataset: DataFrame, output_dir: str) -> JobOutput:
    """Save recommendations on which columns to use, transform or exclude in models."""
    advice_df = stage(passport.build_modeling_advice(dataset))
    sorted_df = advice_df.orderBy("shortlist", "family", *profile.quality_sort_order())
    return JobOutput(
        advice_df, write_reports(output_dir, {"modeling_recommendations": sorted_df})
    )


def review_design(
    warehouse: Warehouse,
    month: str | date,
    output_dir: str,
    config: HoldoutConfig = DEFAULT_CONFIG,
) -> JobOutput:
    """Save the strata design reports for business review and return the impact table."""
    month = parse_month(month)
    core_strata = config.strata
    field_policy = warehouse["field_policy"]
    requests = warehouse["field_requests"]
    dataset = with_buckets(
        get_eligible_dataset(warehouse, month, config), [*BUCKET_COLUMNS, *core_strata]
    )
    present_fields = policy.get_present_fields(
        union_by_name([field_policy, requests]), dataset
    )
    dataset = stage(
        dataset.select(
            *dict.fromkeys([*core_strata, *CANDIDATE_STRATA, *present_fields])
        )
    )
    report_tasks = {
        "addition_impact": lambda: stage(
            design.addition_impact(dataset, field_policy, core_strata)
        ),
        "design_capacity": lambda: design.evaluate_capacity(
            dataset, design.build_capacity_designs(core_strata)
        ),
        "field_selection": lambda: stage(
            policy.build_policy_report(field_policy, requests, dataset, core_strata)
        ),
        "requested_fields": lambda: policy.resolve_requests(
            requests, dataset, core_strata
        ),
    }
    reports = run_concurrently(warehouse.spark, report_tasks)
    reports["field_selection"] = policy.build_selection_template(
        reports["field_selection"]
    )
    return JobOutput(
        reports["addition_impact"], write_reports(f"{output_dir}/{month}", reports)
    )


def save_selection_form(
    warehouse: Warehouse,
    month: str | date,
    output_dir: str,
    config: HoldoutConfig = DEFAULT_CONFIG,
) -> JobOutput:
    """Save the field role selection form, with statistics from the month's dataset, as one CSV."""
    month = parse_month(month)
    dataset = with_buckets(get_eligible_dataset(warehouse, month, config))
    form = stage(policy.selection_form(warehouse["field_policy"], dataset))
    sorted_df = form.coalesce(1).sortWithinPartitions("sort_no")
    return JobOutput(
        form, {"form": write_csv(sorted_df, output_dir, f"field_selection_{month}")}
    )


def _build_eligible_lookup(
    warehouse: Warehouse, month: date, config: HoldoutConfig
) -> LookupTable:
    return LookupTable(
        get_eligible_ids(warehouse, [month], config).select("subs_id"), ["subs_id"]
    )


def _get_eligible_rows(
    warehouse: Warehouse, month: date, eligible_ids: LookupTable
) -> DataFrame:
    return eligible_ids.attach(
        warehouse.sql_file(ELIGIBLE_BASE_SQL, month=month), "left_semi"
    )

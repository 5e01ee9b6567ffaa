"""Bucketing, quota and split queries that do not write to the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import BUCKET_COLUMNS, STORED_STRATA
from holdfast.functions.buckets import PAYMENT_GAP_BANDS, with_strata
from holdfast.functions.values import strata_key
from holdfast.operators.assignment import ASSIGNED_COLUMNS, allocate_quotas, assign
from holdfast.operators.history import min_finite_aggs, aggregate_subscriber_months
from holdfast.operators.quantile_buckets import (
    ARPU_QUARTILES,
    get_behavior_quartiles,
    with_estimated_buckets,
    with_quantile_buckets,
)
from holdfast.plans import study
from holdfast.plans.monthly import split_new_subscribers
from holdfast.queries.months import REPORT_MONTH
from holdfast.sources.staging import make_scratch_path
from holdfast.sources.warehouse import open_warehouse

# Minimum and maximum holdout size allowed by the business, in percent.
ALLOWED_CONTROL_PCTS = (5, 10)


def behavior_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed buckets and strata key of every mart row."""
    mart = open_warehouse(spark, data_dir)["monthly_mart"]
    return with_strata(mart).select("dt", "subs_id", *BUCKET_COLUMNS, "strata_key")


def payment_gap_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each mart row by days without payment, using the legacy design's boundaries."""
    mart = open_warehouse(spark, data_dir)["monthly_mart"]
    return mart.select(
        "dt", "subs_id", PAYMENT_GAP_BANDS.label().alias("payment_gap_bucket")
    )


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's exact revenue and traffic quartiles within each month."""
    mart = open_warehouse(spark, data_dir)["monthly_mart"]
    bucket_specs = get_behavior_quartiles(mart)
    subscribers_df = aggregate_subscriber_months(
        mart, min_finite_aggs([spec.source for spec in bucket_specs.values()])
    )
    return with_quantile_buckets(subscribers_df, bucket_specs, ["dt"]).select(
        "dt", "subs_id", *bucket_specs
    )


def approx_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket subscribers by approximate revenue quartiles, reusable as fixed bucket boundaries."""
    mart = open_warehouse(spark, data_dir)["monthly_mart"]
    source_col = ARPU_QUARTILES.source
    subscribers_df = aggregate_subscriber_months(mart, min_finite_aggs([source_col]))
    bucketed_df = with_estimated_buckets(
        subscribers_df, ARPU_QUARTILES, "arpu_bucket", ["dt"]
    )
    return bucketed_df.withColumnRenamed(source_col, "revenue")


def strata_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stratum's control quota at the minimum and maximum allowed holdout sizes."""
    strata_sizes_df = (
        _load_subscriber_strata(spark, data_dir)
        .groupBy("dt", "strata_key")
        .agg(F.count("*").alias("n"))
        .select(
            "dt",
            F.explode(F.lit(list(ALLOWED_CONTROL_PCTS))).alias("control_pct"),
            "strata_key",
            "n",
        )
    )
    return allocate_quotas(
        strata_sizes_df, F.col("control_pct") / 100, ["dt", "control_pct"]
    )


def stratified_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each month's subscribers to groups, stratified by the stored core columns."""
    return assign(_load_subscriber_strata(spark, data_dir), by=["dt"])


def unstratified_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all distinct subscriptions to groups, treating them as a single stratum."""
    snapshots_df = open_warehouse(spark, data_dir)["subscription_snapshots"]
    ids_df = snapshots_df.select(F.col("subscription_id").alias("subs_id")).filter(
        "subs_id IS NOT NULL"
    )
    return assign(with_strata(ids_df.distinct(), strata=()))


def current_assignment_slice(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Return each eligible subscriber's stored group, or the computed one for new subscribers."""
    tables = open_warehouse(spark, data_dir)
    _, current = split_new_subscribers(tables, tables["assignment_ledger"], month)
    strata_key_if_new = F.when(F.col("is_new"), F.col("strata_key")).alias("strata_key")
    return current.table.select(
        "subs_id", *ASSIGNED_COLUMNS, strata_key_if_new, "is_new"
    )


def study_split_job(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Run the design study and return the saved assignments."""
    tables = open_warehouse(spark, data_dir)
    output_dir = make_scratch_path(spark, "study")
    return study.run_study(tables, month, output_dir).table


def study_split_verdict(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Evaluate whether the design study's split is balanced."""
    return study.evaluate_study_split(
        study.build_study_split(open_warehouse(spark, data_dir), month)
    )


def sql_level_split(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Split all rows of a mart month using the standalone SQL statement."""
    return study.split_in_sql(open_warehouse(spark, data_dir), month)


def _load_subscriber_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = open_warehouse(spark, data_dir)["monthly_mart"]
    return aggregate_subscriber_months(
        mart, {"strata_key": F.min(strata_key(STORED_STRATA))}
    )

"""Data quality checks for the ledger, whose storage enforces neither uniqueness nor consistency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import CONTROL, DEFAULT_CONFIG, TEST, HoldoutConfig
from holdfast.functions.labels import group_labels, in_either_group, in_group
from holdfast.functions.values import first_match, total
from holdfast.operators.balance import check_split, group_sizes
from holdfast.operators.history import (
    get_batch_groups,
    min_finite_aggs,
    aggregate_subscriber_months,
)
from holdfast.operators.reshape import (
    collect_distinct_dates,
    position,
    combine_summaries,
    union_by_name,
)
from holdfast.sources.staging import stage

MAX_REPORTED_IDS = 10
SHARE_DECIMALS = 6


def summarize_batches(ledger: DataFrame) -> DataFrame:
    """Return the inserted row count and control share of each batch."""
    return ledger.groupBy("assignment_dt").agg(
        F.count("*").alias("inserted_rows"),
        _control_share_agg().alias("control_share_inserted"),
    )


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Return one row with the ledger's row count, control count and share, and duplicate count."""
    return ledger.agg(
        F.count("*").alias("total_assigned"),
        total("is_control").alias("control_cnt"),
        _control_share_agg().alias("control_share_global"),
        (F.count("*") - F.count_distinct("subs_id")).alias("duplicate_rows_cnt"),
    )


def summarize_groups(ledger: DataFrame) -> DataFrame:
    """Count ledger rows by group label, largest first, to expose unexpected labels."""
    return group_sizes(ledger).select(
        "experiment_group",
        group_labels()["group_short_name"].alias("group_short_name"),
        "subs_cnt",
        F.bround("subs_share", SHARE_DECIMALS).alias("subs_share"),
        "sort_no",
    )


def find_duplicate_ids(ledger: DataFrame) -> DataFrame:
    """Count the duplicate ids in each batch and list the smallest ``MAX_REPORTED_IDS`` of them."""
    id_counts = ledger.groupBy("assignment_dt", "subs_id").count()
    is_duplicate = F.col("count") > 1
    duplicate_counts = id_counts.groupBy("assignment_dt").agg(
        F.count_if(is_duplicate).alias("duplicate_ids"),
        F.sum(F.col("count") - 1).alias("surplus_rows"),
    )
    id_list = F.array_join(
        F.sort_array(F.collect_list("subs_id")).cast("array<string>"), ","
    )
    sample_ids = (
        id_counts.filter(is_duplicate)
        .withColumn("place", position("subs_id", by=["assignment_dt"]))
        .filter(F.col("place") <= MAX_REPORTED_IDS)
        .groupBy("assignment_dt")
        .agg(id_list.alias("first_ids"))
    )
    report = combine_summaries(
        duplicate_counts, sample_ids, by=["assignment_dt"]
    ).fillna({"first_ids": ""})
    return report.withColumn("ok", F.col("duplicate_ids") == 0)


def find_integrity_violations(ledger: DataFrame) -> DataFrame:
    """Return ids with duplicate or inconsistent assignments, with flags for each violation type."""
    group = F.col("experiment_group")
    control_flag = F.col("is_control")
    flag_mismatch = (in_group(CONTROL) & (control_flag != 1)) | (
        in_group(TEST) & (control_flag != 0)
    )
    id_checks = ledger.groupBy("subs_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("assignment_dt").alias("month_count"),
        (F.min(group) != F.max(group)).alias("group_changed"),
        F.bool_or(~in_either_group()).alias("unknown_group"),
        F.bool_or(flag_mismatch).alias("flag_mismatch"),
    )
    hash_conflicts = (
        ledger.groupBy("subs_id", "salt")
        .agg((F.min("split_hash") != F.max("split_hash")).alias("hash_conflict"))
        .filter("hash_conflict")
        .drop("salt")
        .distinct()
    )
    violations = id_checks.filter("row_count > 1 OR unknown_group OR flag_mismatch")
    return violations.join(hash_conflicts, "subs_id", "left").fillna(
        {"hash_conflict": False}
    )


def revalidate_batches(
    ledger: DataFrame, mart: DataFrame, config: HoldoutConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rerun the size and balance tests on each stored batch, using that month's metrics."""
    monthly_metrics = aggregate_subscriber_months(mart, min_finite_aggs(config.metrics))
    members = get_batch_groups(ledger).join(
        monthly_metrics.withColumnRenamed("dt", "assignment_dt"),
        ["assignment_dt", "subs_id"],
        "left",
    )
    return check_split(stage(members), config, ["assignment_dt"])


def find_assignment_gaps(
    eligible: DataFrame, mart: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find subscribers who were eligible and in the mart in a month but not yet assigned.

    If they were assigned later, a rerun of that month is rejected, as it would assign them twice.
    """
    first_assignments = ledger.groupBy("subs_id").agg(
        F.min("assignment_dt").alias("later_assignment_dt")
    )
    first_assignment_dt = F.col("later_assignment_dt")
    return (
        eligible.join(aggregate_subscriber_months(mart, {}), ["dt", "subs_id"])
        .join(first_assignments, "subs_id", "left")
        .filter(first_assignment_dt.isNull() | (first_assignment_dt > F.col("dt")))
        .select(
            "dt",
            "subs_id",
            first_assignment_dt,
            first_assignment_dt.isNotNull().alias("blocks_rerun"),
            F.col("dt")
            .isin(collect_distinct_dates(ledger, "assignment_dt"))
            .alias("month_has_batch"),
        )
    )


def diff_batches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two versions of a batch and classify each id as added, removed, kept or moved."""
    combined = _union_versions(old, new, "subs_id", "experiment_group")
    is_new = F.col("is_new")
    group = F.col("experiment_group")
    comparison = combined.groupBy("subs_id").agg(
        F.count_if(~is_new).alias("old_rows"),
        F.count_if(is_new).alias("new_rows"),
        F.min(F.when(~is_new, group)).alias("old_group"),
        F.min(F.when(is_new, group)).alias("new_group"),
    )
    outcome_cases = [
        (F.col("old_rows") == 0, "added"),
        (F.col("new_rows") == 0, "removed"),
        (F.col("old_group") == F.col("new_group"), "kept"),
    ]
    return comparison.withColumn("outcome", first_match(outcome_cases, "moved"))


def compute_withdrawal_impact(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each old batch's deleted rows and its ids that are missing from the new ledger."""
    by_batch = _union_versions(old, new, "assignment_dt").groupBy("assignment_dt")
    row_counts = by_batch.agg(
        F.count_if(~F.col("is_new")).alias("rows_before"),
        F.count_if("is_new").alias("rows_after"),
    )
    unassigned_counts = (
        old.select("assignment_dt", "subs_id")
        .distinct()
        .join(new.select("subs_id").distinct(), "subs_id", "left_anti")
        .groupBy("assignment_dt")
        .count()
    )
    return combine_summaries(
        row_counts, unassigned_counts, by=["assignment_dt"]
    ).select(
        "assignment_dt",
        "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("deleted_rows"),
        "rows_after",
        F.coalesce("count", F.lit(0)).alias("ids_left_unassigned"),
    )


def _union_versions(old: DataFrame, new: DataFrame, *columns: str) -> DataFrame:
    versions = {False: old, True: new}
    return union_by_name(
        df.select(*columns, F.lit(is_new).alias("is_new"))
        for is_new, df in versions.items()
    )


def _control_share_agg() -> Column:
    return F.bround(F.avg("is_control"), SHARE_DECIMALS)

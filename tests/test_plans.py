"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from holdfast.config import HoldoutConfig
from holdfast.functions.hashing import split_hash_key
from holdfast.operators.assignment import assign
from holdfast.operators.measures import count_values_near_ranks
from holdfast.queries import (
    balance,
    campaigns,
    design,
    ledger,
    population,
    profiling,
    runs,
    splits,
)
from holdfast.sources.warehouse import SQL_FOLDER
from tests.builders import FEBRUARY, MemoryWarehouse


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, data_root, plan_of):
    return lambda query: plan_of(query(spark, str(data_root / "sf0.001")))


def get_mart_scan_columns(plan):
    """Return the columns read by each scan of ``monthly_mart``."""
    schemas = re.findall(
        r"monthly_mart\.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.*)>", plan
    )
    return [re.findall(r"(\w+):", schema) for schema in schemas]


def test_report_slice_pushes_down_month_filter_and_prunes_columns(query_plan):
    plan = query_plan(population.report_slice)
    assert [len(columns) for columns in get_mart_scan_columns(plan)] == [22]
    assert "EqualTo(dt,2026-02-01)" in plan
    assert "EqualTo(eff_dt,2026-02-28)" in plan
    assert "LessThanOrEqual(assignment_dt,2026-02-01)" in plan
    assert "Window" not in plan


def test_design_sweep_scans_mart_once(query_plan):
    assert len(get_mart_scan_columns(query_plan(design.candidate_design_sweep))) == 1


def test_missing_report_scans_each_column_once(query_plan):
    scanned_columns = sum(
        get_mart_scan_columns(query_plan(profiling.missing_report)), []
    )
    assert len(scanned_columns) == len(set(scanned_columns)) == 97


def test_bucketing_does_not_shuffle(query_plan):
    assert "Exchange" not in query_plan(splits.behavior_buckets)


@pytest.mark.parametrize(
    "query", [balance.top_strata, profiling.top_categories, ledger.duplicate_id_guard]
)
def test_top_k_applies_partial_limit_before_shuffle(query_plan, query):
    assert re.search(r"row_number\(\), \d+, Partial", query_plan(query))


def test_md5_hash_key_does_not_use_python_udf(spark, plan_of):
    assert "Python" not in plan_of(
        spark.range(1).select(split_hash_key("id", "salt", "md5"))
    )


def test_large_split_shuffles_only_rows_near_cutoff(spark, plan_of):
    units_df = spark.range(150_000).selectExpr("id AS subs_id", "'ALL' AS strata_key")
    plan = plan_of(assign(units_df, HoldoutConfig(hash_algorithm="md5")))
    unranked_plan, _, ranked_plan = plan.split("\n\n")[0].partition("Window")
    assert not re.search(r"\bExchange", unranked_plan)
    assert len(re.findall(r"\bExchange", ranked_plan)) == 1


def test_date_profile_does_not_shuffle_values(query_plan):
    plan = query_plan(profiling.date_sentinel_profile)
    assert "hashpartitioning" not in plan and len(get_mart_scan_columns(plan)) == 1


def test_only_values_near_target_rank_are_counted_individually(spark):
    values_df = spark.range(200_000).selectExpr("id * 1.5D AS x")
    buckets = count_values_near_ranks(values_df, ["x"], [], {"median": 0.5}).collect()
    assert sum(bucket.rows for bucket in buckets) == 200_000
    assert len({bucket.block for bucket in buckets if bucket.detail}) == 1
    assert len(buckets) < 2_500


def test_all_month_eligibility_pushes_down_month_end_filter(query_plan):
    assert "In(eff_dt, [2025-10-31," in query_plan(population.eligible_ids)


@pytest.mark.parametrize(
    "query", [campaigns.campaign_control_slice, campaigns.adjusted_campaign_effect]
)
def test_campaign_members_are_never_shuffled(large_spark, data_root, plan_of, query):
    plan = plan_of(query(large_spark, str(data_root / "sf0.001")))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    campaign_inputs = [
        columns for columns in shuffle_inputs if "campaign_id" in columns
    ]
    assert campaign_inputs and not re.search(
        "subs_id|experiment_group|outcome", "".join(campaign_inputs)
    )


def test_stability_shuffles_subscribers_once_and_preaggregates_hot_key(
    query_plan, small_tables
):
    plan = query_plan(design.strata_column_stability)
    assert "Join" not in plan
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["subs_id", "dt"]
    [hot_key] = small_tables.sql("SELECT mode(subs_id) AS id FROM monthly_mart")
    assert re.search(rf"NOT subs_id#\w+ IN.*\b{hot_key['id']}\b", plan)


def test_sql_split_spreads_equal_sized_strata_across_window_partitions(spark):
    constant_columns = [
        "active_ind",
        "flag_4g",
        "flag_abonka",
        "lifetime_total",
        "days_without_payment",
    ]
    mart_df = spark.range(110_000).selectExpr(
        "id AS subs_id",
        "DATE '2026-02-01' AS dt",
        "format_string('%06d', id) AS region",
        *[f"'' AS {name}" for name in ("status", "cust_level", "periodicity")],
        *[f"1 AS {name}" for name in constant_columns],
    )
    warehouse = MemoryWarehouse(spark, monthly_mart=mart_df)
    statement = (SQL_FOLDER / "level_split.sql").read_text()
    params = {"month": FEBRUARY, "share": 0.1, "salt": "s"}
    control_df = warehouse.sql(statement, **params).filter(
        "experiment_group = 'control'"
    )
    assert control_df.selectExpr("count(*)", "max(subs_id)").first() == (11_000, 10_999)

    ctes = statement.rpartition("\nSELECT\n")[0]
    partitions = warehouse.sql(
        f"{ctes} SELECT members FROM size_classes", **params
    ).collect()
    assert len(partitions) == 256 and max(partitions).members < 5_000


def test_monthly_job_triggers_bounded_number_of_spark_jobs(spark, data_root):
    spark.sparkContext.setJobGroup("monthly", "counted")
    try:
        runs.monthly_holdout_job(spark, str(data_root / "sf0.001"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("monthly")) <= 40

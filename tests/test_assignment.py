"""Tests for quota allocation, stratified assignment, quantile buckets and balance checks."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.config import HoldoutConfig
from holdfast.operators import balance
from holdfast.operators.assignment import allocate_quotas, assign
from holdfast.operators.quantile_buckets import (
    QuantileBands,
    get_behavior_quartiles,
    with_quantile_buckets,
)
from tests import brute_force
from tests.support import assert_same_rows, make_df, group_rows, collect_records

STRATUM_SIZES_SCHEMA = "example int, strata_key string, n bigint"
UNITS_SCHEMA = "subs_id bigint, strata_key string"
SINGLE_METRIC_CONFIG = HoldoutConfig(metrics=("x",))


def collect_quotas(spark, populations, share):
    rows = [
        (k, f"s{i:02}", n)
        for k, sizes in enumerate(populations)
        for i, n in enumerate(sizes)
    ]
    quotas = allocate_quotas(
        make_df(spark, STRATUM_SIZES_SCHEMA, rows),
        share,
        ["example"],
        at_most=len(rows),
    )
    strata_by_example = group_rows(
        collect_records(quotas.orderBy("example", "strata_key")), "example"
    )
    return [
        tuple(row["quota"] for row in strata) for strata in strata_by_example.values()
    ]


def test_remaining_quota_is_allocated_by_remainder_then_size_then_key(any_spark):
    examples = {(6, 4): (1, 0), (5, 5): (1, 0), (5, 15): (0, 2), (3, 43): (1, 4)}
    examples |= {(4,): (0,), (5,): (0,), (15,): (2,), (25,): (2,), (35,): (4,)}
    examples[(1,) * 16] = (1, 1) + (0,) * 14
    assert collect_quotas(any_spark, examples, 0.1) == [*examples.values()]


@settings(deadline=None, max_examples=8, database=None)
@given(
    populations=st.lists(
        st.lists(st.integers(1, 10**12), min_size=1), min_size=20, max_size=40
    ),
    share=st.sampled_from([0.05, 0.1, 1 / 3]),
)
def test_quotas_sum_to_target_and_stay_within_one_of_proportional_share(
    spark, populations, share
):
    for sizes, quotas in zip(
        populations, collect_quotas(spark, populations, share), strict=True
    ):
        assert sum(quotas) == round(sum(sizes) * share)
        assert all(
            quota - math.floor(n * share) in (0, 1) for n, quota in zip(sizes, quotas)
        )


def test_single_control_subscriber_comes_from_larger_stratum(spark):
    units = make_df(
        spark, UNITS_SCHEMA, [(i, "A" if i <= 6 else "B") for i in range(1, 11)]
    )
    assert [
        row.subs_id for row in assign(units).filter("is_control = 1").collect()
    ] == [5]


def test_assignment_ignores_row_order_and_handles_skewed_strata(any_spark):
    rng = random.Random(4)
    rows = [
        (2**40 + i, "dormant" if i % 2 else f"s{rng.randrange(300)}")
        for i in range(8000)
    ]
    rng.shuffle(rows)
    config = HoldoutConfig(control_share=0.05, salt="spring")
    assignments_df = assign(
        make_df(any_spark, UNITS_SCHEMA, rows).repartition(7), config
    )
    units = [{"subs_id": subs_id, "strata_key": key} for subs_id, key in sorted(rows)]
    assert_same_rows(
        collect_records(assignments_df), brute_force.split(units, "spring", 0.05)
    )


def test_assignment_reports_missing_column(spark):
    with pytest.raises(ValueError, match="strata_key"):
        assign(spark.range(3).toDF("subs_id"))


def test_quantile_buckets_are_rank_based_and_capped_at_distinct_value_count(any_spark):
    examples = {
        (1, 2, 3, 4, 5, 6): "aabcdd",
        (7, 7, 7, 7, 9): "aaabb",
        (3, 3, 3): "aaa",
        (0, 8): "0a",
    }
    rows = [
        (k, i, float(x))
        for k, values in enumerate(examples)
        for i, x in enumerate(values)
    ]
    units = make_df(any_spark, "example int, subs_id bigint, x double", rows)
    bands = {"bucket": QuantileBands("x", tuple("abcd"), "0")}

    def collect_labels(bucketed_df):
        return "".join(
            row.bucket for row in bucketed_df.orderBy("example", "subs_id").collect()
        )

    assert collect_labels(with_quantile_buckets(units, bands, ["example"])) == "".join(
        examples.values()
    )
    assert (
        collect_labels(with_quantile_buckets(units.filter("example = 0"), bands))
        == "aabcdd"
    )


def test_quartiles_fall_back_to_revenue_total(spark):
    df = spark.range(1).selectExpr("id AS revenue_total")
    assert get_behavior_quartiles(df)["arpu_bucket"].source == "revenue_total"


def test_sample_ratio_mismatch_on_known_counts(spark):
    counts = [(100, 900), (120, 880), (5000, 5000), (0, 0)]
    counts_df = make_df(spark, "control_count bigint, test_count bigint", counts)
    result = (
        balance.with_ratio_test(counts_df)
        .select("chi2", "p_value", "srm_failed")
        .collect()
    )
    assert [tuple(row) for row in result] == [
        (0, 1, False),
        (pytest.approx(4.444444), pytest.approx(0.035015, abs=1e-6), True),
        (pytest.approx(17777.777778), 0, True),
        (None, None, False),
    ]


def test_ks_report_on_known_samples(any_spark):
    examples = [
        ([1, 2, 3], [4, 5, 6], 1.0, 1 / 10),
        ([1, 3, 5], [2, 4, 6], 1 / 3, 1.0),
        ([1, 2, 4, None], [3, 5, 6, 7, 8, math.inf], 4 / 5, 1 / 7),
        ([3, 5, 6, 7, 8], [1, 2, 4], 4 / 5, 1 / 7),
        ([0, -0.0, 0, 1], [0, 1, 1, 1], 1 / 2, 27 / 35),
    ]
    rows = [(-1, "control", 1.0), (-1, "test", math.nan), (0, "pending", 0.0)]
    for k, (control, test, *_) in enumerate(examples):
        rows += [(k, "control", x) for x in control] + [(k, "test", x) for x in test]
    subjects = make_df(any_spark, "k int, experiment_group string, x double", rows)
    report = balance.ks_report(subjects, SINGLE_METRIC_CONFIG, ["k"]).select(
        "k", "ks_stat", "p_value"
    )
    expected = [
        {"k": k, "ks_stat": d, "p_value": p} for k, (*_, d, p) in enumerate(examples)
    ]
    assert_same_rows(collect_records(report), expected)


def test_sampled_ks_caps_group_size_and_full_report_uses_all_rows(spark):
    subjects = spark.range(60_000).selectExpr(
        "id AS subs_id",
        "IF(id % 10 = 0, 'control', 'test') AS experiment_group",
        "IF(id % 10 = 0, id + 6000, id) AS x",
    )
    sampled_stats = balance.compute_sampled_ks_statistics(
        subjects, ["x"], cap=20_000
    ).first()
    assert sampled_stats[1:5] == (6000, 54_000, 6000, 20_000)
    full_stats = balance.ks_report(subjects, SINGLE_METRIC_CONFIG).first()
    assert (full_stats.control_n, full_stats.test_n) == (6000, 54_000)
    assert 0 < abs(sampled_stats.ks_stat - full_stats.ks_stat) < 0.015

"""Tests that ranks, quantiles, samples and joins are exact regardless of partitioning."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.functions.values import magnitude_block
from holdfast.operators.lookup import LookupTable
from holdfast.operators.quantiles import compute_exact_quantiles
from holdfast.operators.ranking import flag_lowest_ranked, with_running_totals
from holdfast.operators.reshape import MAX_COLUMN_GROUPS, split_column_groups
from holdfast.operators.sampling import draw_sample
from tests import brute_force
from tests.support import assert_same_rows, make_df, group_rows, collect_records


@pytest.mark.parametrize(
    "blocks", [None, magnitude_block, F.floor], ids=["no", "crowded", "fine"]
)
def test_running_totals(any_spark, blocks):
    rng = random.Random(1)
    values_by_key = {
        "spread": [rng.uniform(-1e4, 1e4) for _ in range(200)],
        "crowded": [4e9 + offset for offset in range(300)],
        None: [0.0, 1.0],
    }
    expected = []
    for key, values in values_by_key.items():
        weights = [rng.randrange(5) for _ in values]
        for x, w, running_total in zip(sorted(values), weights, accumulate(weights)):
            expected.append(
                {
                    "k": key,
                    "x": x,
                    "w": w,
                    "w_upto": running_total,
                    "w_total": sum(weights),
                }
            )
    rows = [
        (row["k"], row["x"], row["w"]) for row in rng.sample(expected, len(expected))
    ]
    df = make_df(any_spark, "k string, x double, w bigint", rows)
    block = blocks("x") if blocks else None
    assert_same_rows(
        collect_records(with_running_totals(df, ["k"], ["x"], ["w"], block=block)),
        expected,
    )


def test_exact_quantiles_match_numpy(any_spark):
    rng = random.Random(2)
    samples = {
        "mostly zero": [0.0] * 700 + [rng.lognormvariate(0, 3) for _ in range(300)],
        "ids": [4e9 + rng.randrange(10**6) for _ in range(500)],
        "single": [-2.5],
    }
    rows = [
        (key, *count)
        for key, values in samples.items()
        for count in Counter(values).items()
    ]
    counts_df = make_df(any_spark, "key string, value double, rows bigint", rows)
    probabilities = {
        "lowest": 0.0,
        "p01": 0.01,
        "p50": 0.5,
        "p99": 0.99,
        "highest": 1.0,
    }
    expected = [
        {
            "key": key,
            **{
                name: float(np.quantile(values, p)) for name, p in probabilities.items()
            },
        }
        for key, values in samples.items()
    ]
    assert_same_rows(
        collect_records(compute_exact_quantiles(counts_df, ["key"], probabilities)),
        expected,
        1e-13,
    )


def test_flag_lowest_ranked_is_exact_with_skewed_hashes(any_spark):
    rng = random.Random(3)
    hashes = {
        "even": [rng.randrange(-(2**63), 2**63) for _ in range(3000)],
        "all low": [-(2**63) + offset // 2 for offset in range(3000)],
        "all high": [2**63 - 1 - offset for offset in range(3000)],
        "none wanted": [1, 2],
        "all wanted": [2**63 - 1, 0],
    }
    quotas = {
        "even": 900,
        "all low": 901,
        "all high": 900,
        "none wanted": 0,
        "all wanted": 2,
    }
    rows = [(key, h, i) for key, values in hashes.items() for i, h in enumerate(values)]
    units_df = make_df(any_spark, "key string, ticket bigint, id int", rows)
    quota_rows = [(key, len(hashes[key]), quota) for key, quota in quotas.items()]
    quotas_df = make_df(any_spark, "key string, n bigint, quota bigint", quota_rows)
    flagged_df = flag_lowest_ranked(
        units_df, quotas_df, ["key"], "ticket", "id", at_most=3000
    )
    result = group_rows(collect_records(flagged_df), "key")
    for key, n, quota in quota_rows:
        sorted_rows = sorted(result[key], key=lambda row: (row["ticket"], row["id"]))
        assert [row["picked"] for row in sorted_rows] == [True] * quota + [False] * (
            n - quota
        )


def test_sample_has_exact_size_is_uniform_and_ignores_row_order(spark):
    units_df = spark.range(150_050).selectExpr("id AS subs_id", "id < 50 AS small")

    def collect_sample(df, seed=42):
        return (
            draw_sample(df, ["small"], seed=seed)
            .orderBy("subs_id")
            .toArrow()
            .to_pydict()
        )

    sample = collect_sample(units_df)
    assert Counter(sample["group_size"]) == {50: 50, 150_000: 100_000}
    assert len(set(sample["subs_id"])) == 100_050
    scaled_ks_stat = brute_force.compute_scaled_ks_statistic(
        sample["subs_id"][50:], range(50, 150_050)
    )
    assert scaled_ks_stat / (100_000 * 150_000) < 0.005
    assert collect_sample(units_df.orderBy(F.desc("subs_id")).repartition(5)) == sample
    assert collect_sample(units_df, seed=43) != sample


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(any_spark, how):
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    df = any_spark.range(6000).selectExpr("id", skewed_key_expr)
    lookup_df = any_spark.range(1, 6000, 2).selectExpr("int(id) AS key", "-id AS found")
    joined_df = LookupTable(lookup_df, ["key"]).attach(df, how)
    assert_same_rows(
        collect_records(joined_df), collect_records(df.join(lookup_df, "key", how))
    )


def test_lookup_too_large_to_broadcast_keeps_hot_key_spread_across_partitions(
    large_spark,
):
    df = large_spark.range(0, 30_000, 1, 10).selectExpr("IF(id % 3 = 0, 7, id) AS key")
    lookup = LookupTable(large_spark.range(30_000).toDF("key"), ["key"])
    assert not lookup.is_small
    joined_rows = collect_records(
        lookup.attach(df, "inner").withColumn("task", F.spark_partition_id())
    )
    assert len(group_rows(group_rows(joined_rows, "key")[7], "task")) == 10


@pytest.mark.parametrize("width", [1, 14, 15, 97, 1000])
def test_column_groups_cover_each_column_once(width):
    groups = split_column_groups(list(range(width)))
    assert sum(groups, []) == list(range(width))
    assert all(groups) and len(groups) <= MAX_COLUMN_GROUPS

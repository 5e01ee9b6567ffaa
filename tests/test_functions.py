"""Tests for bucketing, key, hashing, date and statistical functions against known values."""

import itertools
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.config import HoldoutConfig
from holdfast.functions import buckets, kernels
from holdfast.functions.dates import (
    decode_epoch_dates,
    month_end,
    parse_month,
    utc_date,
)
from holdfast.functions.hashing import split_hash_key, hash_key_to_unsigned
from holdfast.functions.statistics import erfc, fdr_q_value
from holdfast.functions.values import finite_or_null, magnitude_block, strata_key
from tests import brute_force
from tests.support import evaluate, make_df, collect_records

BAND_EXAMPLES = {
    "tenure_bucket": {
        "UNKNOWN": ["-2", "10001", None],
        "0-30d": ["-1", "0", "30"],
        "31-90d": ["31"],
        "1-2y": ["730"],
        "2y+": ["10000"],
    },
    "arpu_bucket": {
        "UNKNOWN": ["NaN", "-5", "-Infinity", "ten", None],
        "ARPU_ZERO": ["0", "-0.0"],
        "ARPU_0_10": ["1e-300", "10"],
        "ARPU_10_300": ["10.01"],
        "ARPU_2000_PLUS": ["2000.01", "Infinity"],
    },
    "payment_gap_bucket": {
        "0d": ["0"],
        "1-3d": ["-4", "3"],
        "4-7d": ["4"],
        "30d+": ["31"],
    },
}


@pytest.mark.parametrize("name", BAND_EXAMPLES)
def test_bands_include_upper_edge(spark, name):
    band = buckets.ALL_BANDS[name]
    expected = {
        value: label
        for label, values in BAND_EXAMPLES[name].items()
        for value in values
    }
    assert evaluate(spark, f"{band.source} string", expected, band.label()) == [
        *expected.values()
    ]


@pytest.mark.parametrize("edges", [(0, 1), (0, 1, 2, 3), (0, 2, 1)])
def test_bands_reject_invalid_edges(edges):
    with pytest.raises(ValueError, match="edge"):
        buckets.Bands("x", edges, ("low", "high"))


def test_strata_key_fills_nulls_and_preserves_strings(spark):
    rows = [(1, None), (None, " a|B")]
    schema = "flag smallint, name string"
    keys = evaluate(spark, schema, rows, strata_key(["flag", "name"]))
    assert keys == ["1|MISSING", "MISSING| a|B"]
    assert evaluate(spark, schema, rows, strata_key([])) == ["ALL", "ALL"]


def test_finite_or_null_returns_null_for_non_finite_and_non_numeric_values(spark):
    values = ["1.5", "NaN", "Infinity", "-Infinity", "n/a", None]
    assert (
        evaluate(spark, "x string", values, finite_or_null("x")) == [1.5] + [None] * 5
    )


def test_magnitude_block_is_monotonic(spark):
    positive_values = [5e-324, 1e-9, 0.5, 1.0, 1.0000001, 3e9, 1.7e308]
    values = sorted([0.0, *positive_values, *(-value for value in positive_values)])
    blocks = evaluate(spark, "x double", values, magnitude_block("x"))
    assert blocks == sorted(blocks)
    assert blocks[-1] - blocks[0] < 100_000


@pytest.mark.parametrize(
    ("algorithm", "hashes"),
    [
        (
            "blake2b",
            {
                1: 4056201025018230142,
                2: 14247471933250941538,
                None: 5773119806645066629,
            },
        ),
        ("md5", {1001: 14219805393143546608}),
    ],
)
def test_salted_hashes_keep_full_precision(spark, algorithm, hashes):
    split_hash = hash_key_to_unsigned(split_hash_key("id", "holdout_v1", algorithm))
    for id_type in ("bigint", "decimal(20,0)"):
        assert evaluate(spark, f"id {id_type}", hashes, split_hash) == [
            *hashes.values()
        ]


def test_erfc_has_double_precision(spark):
    points = [0.0, 1e-12, *(step / 20 for step in range(1, 500))]
    expected = pytest.approx([math.erfc(x) for x in points], rel=1e-12, abs=0)
    assert evaluate(spark, "x double", points, erfc(F.col("x"))) == expected


def test_q_values_handle_ties_and_nulls(spark):
    p_values_df = make_df(spark, "p double", [0.01, 0.04, 0.03, None, 0.2, 0.2])
    q_values = dict(p_values_df.select("p", fdr_q_value("p")).distinct().collect())
    expected = {0.01: 0.05, 0.03: 0.2 / 3, 0.04: 0.2 / 3, 0.2: 0.2, None: None}
    assert q_values == pytest.approx(expected)


@pytest.mark.parametrize(("m", "n"), [(1, 1), (1, 6), (3, 3), (3, 5), (4, 4), (7, 6)])
def test_exact_ks_p_value_matches_full_enumeration(m, n):
    ranks = set(range(m + n))
    scaled_stats = [
        brute_force.compute_scaled_ks_statistic(c, ranks - set(c))
        for c in itertools.combinations(ranks, m)
    ]
    for scaled_stat in range(m * n + 1):
        expected = sum(stat >= scaled_stat for stat in scaled_stats) / len(scaled_stats)
        assert kernels.ks_p_value(scaled_stat / (m * n), m, n) == pytest.approx(
            expected, rel=1e-12
        )


@settings(deadline=None, max_examples=60, database=None)
@given(st.integers(1, 150), st.integers(1, 400), st.floats(0, 1))
def test_exact_ks_p_value_matches_integer_arithmetic(m, n, statistic):
    scaled_stat = round(statistic * m * n)
    expected = brute_force.compute_ks_p_value(scaled_stat, m, n)
    assert kernels.ks_p_value(scaled_stat / (m * n), n, m) == pytest.approx(
        expected, rel=1e-10, abs=1e-16
    )


def test_exact_ks_p_value_is_accurate_in_far_tail_at_sample_size_limit():
    n = kernels.EXACT_KS_LIMIT
    for steps in (100, 400, 620):
        reflections = range(1, n // steps + 1)
        path_count = 2 * sum(
            (-1) ** (k - 1) * math.comb(2 * n, n - k * steps) for k in reflections
        )
        expected = path_count / math.comb(2 * n, n)
        assert kernels.ks_p_value(steps / n, n, n) == pytest.approx(
            expected, rel=1e-9, abs=0
        )


def test_ks_p_value_uses_asymptotic_distribution_for_large_samples():
    assert kernels.ks_p_value(0.0, 20_000, 20_000) == 1
    critical_value = 1.3580986393 / (100 + 0.12 + 0.11 / 100)
    assert kernels.ks_p_value(critical_value, 20_000, 20_000) == pytest.approx(0.05)


def test_parse_month_accepts_year_month_or_first_of_month():
    month = date(2028, 2, 1)
    assert (
        parse_month("2028-02")
        == parse_month("2028-02-01")
        == parse_month(month)
        == month
    )
    assert month_end(month) == date(2028, 2, 29)


@pytest.mark.parametrize(
    "text", ["2026-02-15", "2026-13", "2026", "02.2026", "", date(2026, 2, 2)]
)
def test_parse_month_rejects_invalid_input(text):
    with pytest.raises(ValueError, match="month"):
        parse_month(text)


def test_epoch_decoding_skips_missing_and_already_decoded_columns(any_spark):
    schema = "dt date, date_lad double, act_date bigint, other int"
    rows = [(date(2026, 1, 1), 1.0, -1, 5), (None, math.nan, 10**13, 6)]
    assert decode_epoch_dates(make_df(any_spark, schema, rows)).collect() == [
        (date(2026, 1, 1), date(1970, 1, 2), datetime(1969, 12, 31, 23, 59, 59), 5),
        (None, None, None, 6),
    ]


def test_utc_date_ignores_session_time_zone(large_spark):
    timestamps_df = large_spark.range(-1, 1).select(
        F.timestamp_seconds("id").alias("at")
    )
    days = collect_records(
        timestamps_df.select(utc_date(F.col("at"), "timestamp").alias("day"))
    )
    assert days == [{"day": date(1969, 12, 31)}, {"day": date(1970, 1, 1)}]


@pytest.mark.parametrize(
    "setting",
    [{"control_share": 0}, {"ks_alpha": 5}, {"hash_algorithm": "crc"}, {"metrics": ()}],
)
def test_config_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        HoldoutConfig(**setting)

"""Tests for URL parsing, rule precedence and the fallback classifier for unmatched URLs."""

import random

import pytest
from pyspark.sql import functions as F

from holdfast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from tests.llm.samples import generate_text
from tests.support import make_df

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "example.org", "/es/ok"),
]
BLOCK_ALL_MODEL = UrlModel(5.0, (0.0,))


def pages(spark, urls):
    df = make_df(spark, "page_id bigint, url string", [(None, url) for url in urls])
    return df.withColumns(
        {name: F.lit(0) for name in ("host", "rule", "ruling", "verdict")}
    )


def generate_labelled_urls(seed, count):
    """Yield synthetic (url, blocked) pairs; a gambling keyword in the host or path means blocked."""
    rng = random.Random(seed)
    for n in range(count):
        site, topic, page = generate_text(f"{seed} {n}", 3).split()
        keyword = rng.choice(["casino", "jackpot", "roulette"])
        site, topic = [
            (site + keyword, topic),
            (site, f"{keyword}-{topic}"),
            *[(site, topic)] * 6,
        ][n % 8]
        yield f"https://www.{site}.example/{topic}/{page}{n}.html", n % 8 < 2


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.ORG/es/X?q=/#f",
            "a.example.org",
            "/es/X",
            "example.org/es/",
            BLOCK,
        ),
        (
            "x://example.org/es/okay",
            "example.org",
            "/es/okay",
            "example.org/es/ok",
            ALLOW,
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", ALLOW),
        ("http://org/ES/#://b", "org", "/ES/", "org/", ALLOW),
        ("http://example.org?to=/es/", "example.org", "", None, BLOCK),
        ("http://u@ÉX.org:80/a\nb://c", "u@Éx.org:80", "/a\nb://c", None, BLOCK),
        ("http://borg/" + "é" * 50_000, "borg", "/" + "é" * 50_000, None, BLOCK),
        *[
            (url, "", "", None, BLOCK)
            for url in (None, None, "", "example.org/es/", "://")
        ],
    ]
    results = classify_urls(
        pages(spark, [case[0] for case in cases]), BLOCK_ALL_MODEL, RULES
    ).collect()
    assert [row[1:5] for row in results] == [case[1:] for case in cases]


def test_classifies_unseen_urls(spark):
    labelled = [
        *generate_labelled_urls("train", 400),
        (None, True),
        ("http://a.example/", None),
    ]
    model = fit_url_model(
        make_df(spark, LABELLED_URLS_SCHEMA, labelled), max_examples=200
    )
    urls, labels = zip(*generate_labelled_urls("held out", 400))
    results = classify_urls(pages(spark, urls), model).collect()
    assert (
        sum(
            (row.verdict == BLOCK) != is_blocked
            for row, is_blocked in zip(results, labels)
        )
        <= 8
    )


@pytest.mark.parametrize("labelled", [[], [("http://a.example/", True)]])
def test_allows_all_urls_when_training_data_lacks_a_class(spark, labelled):
    model = fit_url_model(make_df(spark, LABELLED_URLS_SCHEMA, labelled))
    assert (
        classify_urls(pages(spark, ["http://a.example/"]), model).first().verdict
        == ALLOW
    )
    assert classify_urls(pages(spark, []), model, RULES).collect() == []


def test_plan_has_no_shuffle_or_python_udf_and_prunes_html_column(
    spark, corpus_dir, capsys
):
    classify_urls(
        spark.read.parquet(f"{corpus_dir}/pages.parquet"), BLOCK_ALL_MODEL, RULES
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan and "html" not in plan

"""Allow or block URLs using explicit rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path.
Classification is a single Spark SQL projection, so it needs no shuffle and is unaffected by
host skew.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import (
    one_based_indexes,
    let,
    materialize,
    double_array_literal,
)

ALLOW, BLOCK = "allow", "block"
NUM_BUCKETS = 2**16
NGRAM_LENGTHS = (3, 4, 5)
MAX_EXAMPLES_PER_CLASS = 2_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression coefficients: an intercept and one weight per hash bucket."""

    intercept: float
    weights: tuple[float, ...]

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked, assuming balanced classes."""
        weights = double_array_literal(self.weights)

        def add_weight(logit: Column, ngram: Column) -> Column:
            # Must match the bucket that HashingTF assigned to the n-gram during training.
            return logit + weights[F.pmod(F.hash(ngram), F.lit(len(self.weights)))]

        return 1 / (
            1
            + F.exp(
                -F.aggregate(url_ngrams(host, path), F.lit(self.intercept), add_weight)
            )
        )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path that follow the first ``://``.

    Both are empty for a null URL or one without ``://``.
    """
    url = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def url_ngrams(host: Column, path: Column) -> Column:
    """Hash the character n-grams of the host and path, using a separate namespace for each."""

    def hash_ngrams(namespace: str, chars: Column, n: int) -> Column:
        starts = one_based_indexes(F.size(chars) - n + 1)
        return F.transform(
            starts, lambda start: F.xxhash64(F.lit(namespace), F.slice(chars, start, n))
        )

    def featurize(namespace: str, component: Column) -> Column:
        chars = F.split(F.concat(F.lit("^"), component, F.lit("$")), "")
        return let(
            chars,
            lambda c: F.concat(*[hash_ngrams(namespace, c, n) for n in NGRAM_LENGTHS]),
        )

    return F.concat(featurize("host", host), featurize("path", path))


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES_PER_CLASS,
    num_buckets: int = NUM_BUCKETS,
    penalty: float = 0.01,
) -> UrlModel:
    """Fit the URL classifier on a DataFrame with ``url`` and ``blocked`` (boolean) columns.

    Up to ``max_examples`` distinct URLs per class are sampled by hash, and the classes are weighted
    equally. Rows with a null are skipped. If either class is missing, the model allows every URL.
    """
    examples = labelled.select(
        "url", F.col("blocked").cast("int").alias("label")
    ).dropna()
    ordered = examples.distinct().orderBy(F.xxhash64("url"), "url")
    allowed, blocked = (
        ordered.filter(F.col("label") == c).limit(max_examples) for c in (0, 1)
    )
    sample = materialize(allowed.union(blocked))
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return UrlModel(float("-inf"), (0.0,))

    train_df = sample.coalesce(1).select(
        "label",
        F.when(F.col("label") == 1, class_counts[0] / class_counts[1])
        .otherwise(1.0)
        .alias("weight"),
        url_ngrams(*parse_host_and_path(F.col("url"))).alias("ngrams"),
    )
    hashing_tf = HashingTF(
        numFeatures=num_buckets, inputCol="ngrams", outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = regression.fit(hashing_tf.transform(train_df))
    return UrlModel(
        model.intercept, tuple(model.coefficients.toArray().round(5).tolist())
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify the ``url`` of every row, including duplicate rows and rows with null ids.

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches,
    the URL is blocked when the model's probability is at least ``threshold``. A null or malformed
    URL is treated as having an empty host and path. Other columns are ignored.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (or null), ``verdict`` and
    ``block_probability``.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path = parse_host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = parsed.withColumns(
        {
            "ruling": _match_rule(F.col("host"), F.col("path"), rules),
            "block_probability": model.block_probability(F.col("host"), F.col("path")),
        }
    )
    prediction = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("ruling.verdict", prediction).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "ruling.rule", verdict, "block_probability"
    )


def _match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    match_exprs = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        match_exprs.append(
            F.when(is_match, F.struct(name.alias("rule"), verdict.alias("verdict")))
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )

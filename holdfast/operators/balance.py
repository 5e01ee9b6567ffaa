"""Sample ratio mismatch (SRM) and covariate balance tests for the control and test groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import CONTROL, DEFAULT_CONFIG, GROUPS, HoldoutConfig
from holdfast.functions.labels import in_either_group, in_group
from holdfast.functions.statistics import chi2_p_value, fdr_q_value, ks_p_value
from holdfast.functions.values import finite_or_null, magnitude_block, safe_divide
from holdfast.operators.lookup import LookupTable
from holdfast.operators.quantiles import interpolated_quantile
from holdfast.operators.ranking import with_running_totals
from holdfast.operators.reshape import (
    aggregate_by_value,
    melt,
    position,
    combine_summaries,
    within,
)
from holdfast.operators.sampling import SAMPLE_CAP, draw_sample
from holdfast.sources.staging import stage

TOP_ROWS = 15
MIN_Q_VALUE = 1e-12
KS_REPORT_COLUMNS = (
    "feature",
    "ks_stat",
    "p_value",
    "control_mean",
    "test_mean",
    "control_median",
    "test_median",
    "control_n",
    "test_n",
    "fdr_q_value",
    "ks_significant_0_05",
)


def group_counts() -> list[Column]:
    """Return the ``control_count`` and ``test_count`` aggregates; other labels are ignored."""
    return [F.count_if(in_group(group)).alias(f"{group}_count") for group in GROUPS]


def with_ratio_test(
    counts: DataFrame, config: HoldoutConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add group shares and Pearson's chi-squared SRM test to the output of :func:`group_counts`.

    A p-value that underflows to zero fails the test. If both groups are empty, the statistic is
    null and the test passes.
    """
    n = F.col("control_count") + F.col("test_count")
    share = config.control_share
    residual = F.col("control_count") - n * share
    shares = {
        f"{g}_share": F.coalesce(safe_divide(f"{g}_count", n), F.lit(0.0))
        for g in GROUPS
    }
    return (
        counts.withColumns(
            {
                **shares,
                "chi2": safe_divide(residual * residual, n * share * (1 - share)),
            }
        )
        .withColumn("p_value", chi2_p_value("chi2"))
        .withColumn(
            "srm_failed", F.coalesce(F.col("p_value") < config.srm_alpha, F.lit(False))
        )
    )


def run_ratio_test(
    subjects: DataFrame, config: HoldoutConfig = DEFAULT_CONFIG, by: Sequence[str] = ()
) -> DataFrame:
    """Test the group sizes of each ``by`` population against the planned share."""
    return with_ratio_test(subjects.groupBy(*by).agg(*group_counts()), config)


def compute_ks_statistics(
    subjects: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    at_most: int | None = None,
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov (KS) statistic per population and metric.

    The result also has each group's n, mean and median. ``subjects`` has one row per ``by`` and
    subscriber; ``at_most`` is an upper bound on their number, if known. A metric is omitted
    unless both groups have finite values.
    """
    values = {name: finite_or_null(name) for name in metrics}
    counts = aggregate_by_value(
        subjects.filter(in_either_group()), by, values, *group_counts()
    )
    aggs = []
    for group in GROUPS:
        count_col = f"{group}_count"
        aggs += [
            F.sum(count_col).alias(f"{group}_n"),
            F.expr(f"sum(value * {count_col}) / sum({count_col}) AS {group}_mean"),
            interpolated_quantile("value", count_col, 0.5).alias(f"{group}_median"),
        ]
    return _compute_ks_distances(counts.dropna(subset="value"), by, aggs, at_most)


def compute_sampled_ks_statistics(
    subjects: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    cap: int = SAMPLE_CAP,
) -> DataFrame:
    """Compute the KS statistic on at most ``cap`` values per group, with full and sample sizes."""
    id_columns = [*by, "subs_id", "experiment_group"]
    members = stage(subjects.filter(in_either_group()).select(*id_columns, *metrics))
    long_df = melt(
        members, id_columns, {name: finite_or_null(name) for name in metrics}
    ).dropna(subset="value")
    sample = draw_sample(long_df, [*by, "feature", "experiment_group"], cap)
    size_aggs = [
        F.max(F.when(in_group(g), F.col("group_size"))).alias(f"{g}_n") for g in GROUPS
    ]
    counts = sample.groupBy(*by, "feature", "value").agg(*group_counts(), *size_aggs)
    aggs = [F.max(f"{group}_n").alias(f"{group}_n") for group in GROUPS]
    aggs += [F.sum(f"{group}_count").alias(f"{group}_sample_n") for group in GROUPS]
    return _compute_ks_distances(counts, by, aggs, len(GROUPS) * cap)


def _compute_ks_distances(
    counts: DataFrame, by: Sequence[str], aggs: Sequence[Column], at_most: int | None
) -> DataFrame:
    """Build each group's empirical CDF from its value counts and return the maximum distance."""
    keys = [*by, "feature"]
    count_cols = [f"{group}_count" for group in GROUPS]
    cumulative = with_running_totals(
        counts,
        keys,
        ["value"],
        count_cols,
        at_most=at_most,
        block=magnitude_block("value"),
    )
    control_cdf, test_cdf = (
        safe_divide(f"{name}_upto", f"{name}_total") for name in count_cols
    )
    distance = F.abs(control_cdf - test_cdf)
    return (
        cumulative.filter(distance.isNotNull())
        .groupBy(*keys)
        .agg(*aggs, F.max(distance).alias("ks_stat"))
    )


def ks_report(
    subjects: DataFrame,
    config: HoldoutConfig = DEFAULT_CONFIG,
    by: Sequence[str] = (),
    *,
    segments: Sequence[str] = (),
    at_most: int | None = None,
) -> DataFrame:
    """Run :func:`compute_ks_statistics` and add p-values and false discovery rate (FDR) q-values.

    Each level of ``segments`` is tested separately. The FDR correction is applied across all
    tests of one ``by`` population.
    """
    ks_stats = compute_ks_statistics(
        subjects, config.metrics, [*by, *segments], at_most
    )
    return (
        ks_stats.withColumn("p_value", ks_p_value("ks_stat", "control_n", "test_n"))
        .withColumn("fdr_q_value", fdr_q_value("p_value", by))
        .withColumn("ks_significant_0_05", F.col("fdr_q_value") < config.ks_alpha)
        .select(*by, *segments, *KS_REPORT_COLUMNS)
    )


def combine_test_results(
    ratio_tests: DataFrame, report: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Combine SRM and KS results into one row per population, with ``ok`` and readable ``errors``."""
    is_significant = F.col("ks_significant_0_05")
    failed_features = F.sort_array(
        F.collect_list(F.when(is_significant, F.col("feature")))
    )
    ks_summary = report.groupBy(*by).agg(
        F.count("*").cast("int").alias("ks_features_checked"),
        F.count_if(is_significant).cast("int").alias("ks_significant"),
        F.array_join(failed_features, ",").alias("ks_failed_features"),
        F.max("ks_stat").alias("max_ks_stat"),
    )
    combined = combine_summaries(
        ratio_tests.withColumnRenamed("p_value", "srm_p_value"), ks_summary, by=by
    )
    combined = combined.fillna(
        {"ks_features_checked": 0, "ks_significant": 0, "ks_failed_features": ""}
    )
    srm_error = F.format_string(
        "Group sizes are off the planned ratio: %d control, %d test (p = %.3e)",
        "control_count",
        "test_count",
        "srm_p_value",
    )
    balance_error = F.concat(F.lit("The groups differ in: "), "ks_failed_features")
    errors = F.array(
        F.when(F.col("srm_failed"), srm_error),
        F.when(F.col("ks_significant") > 0, balance_error),
    )
    ok = ~F.col("srm_failed") & (F.col("ks_significant") == 0)
    return combined.withColumns({"ok": ok, "errors": F.array_compact(errors)})


def check_split(
    subjects: DataFrame,
    config: HoldoutConfig = DEFAULT_CONFIG,
    by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Run the SRM and KS tests on a stored split; see :func:`combine_test_results` for the output.

    Pass the row count as ``rows``, if known, to avoid counting ``subjects``.
    """
    report = ks_report(
        subjects, config, by, at_most=subjects.count() if rows is None else rows
    )
    return combine_test_results(run_ratio_test(subjects, config, by), report, by)


def strongest_signals(
    report: DataFrame, by: Sequence[str] = (), top_n: int = TOP_ROWS
) -> DataFrame:
    """Return the ``top_n`` tests with the smallest q-values across all populations.

    ``score`` is -log10(q), which ranges from 0 to a cap of 12.
    """
    sort_keys = [F.round("fdr_q_value", 9), *by, "feature"]
    score = F.abs(F.log10(F.greatest("fdr_q_value", F.lit(MIN_Q_VALUE))))
    top_tests = (
        report.orderBy(*sort_keys)
        .limit(top_n)
        .select(*by, "feature", "ks_stat", "fdr_q_value")
    )
    return top_tests.withColumns({"score": score, "sort_no": position(*sort_keys)})


def group_sizes(subjects: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the size and share of each group label, including null; ``sort_no`` 1 is the largest."""
    sizes = subjects.groupBy(*by, "experiment_group").agg(
        F.count("*").alias("subs_cnt")
    )
    largest_first = [F.desc("subs_cnt"), F.asc_nulls_last("experiment_group")]
    return sizes.withColumns(
        {
            "subs_share": safe_divide("subs_cnt", within(by, F.sum("subs_cnt"))),
            "sort_no": position(*largest_first, by=by),
        }
    )


def compute_strata_shares(
    subjects: DataFrame, config: HoldoutConfig = DEFAULT_CONFIG, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each stratum's control share and its absolute deviation from the target.

    Only control and test members are counted.
    """
    members = subjects.filter(in_either_group())
    return (
        members.groupBy(*by, "strata_key")
        .agg(*group_counts(), F.count("*").alias("total_count"))
        .withColumn("control_share", safe_divide("control_count", "total_count"))
        .withColumn(
            "abs_deviation", F.abs(F.col("control_share") - config.control_share)
        )
    )


def compute_max_deviation(shares: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the maximum absolute deviation in :func:`compute_strata_shares` per population."""
    return shares.groupBy(*by).agg(F.max("abs_deviation").alias("max_abs_deviation"))


def compute_strata_balance(
    subjects: DataFrame, config: HoldoutConfig, by: Sequence[str]
) -> DataFrame:
    """Run :func:`compute_strata_shares` and add the population's maximum deviation to each row."""
    shares = stage(compute_strata_shares(subjects, config, by))
    return LookupTable(compute_max_deviation(shares, by), by).attach(shares)


def largest_strata(
    subjects: DataFrame, by: Sequence[str] = (), top_n: int = TOP_ROWS
) -> DataFrame:
    """Return the ``top_n`` strata by size, each with its control share over all its subscribers."""
    strata = subjects.groupBy(*by, "strata_key").agg(
        F.count("*").alias("total_rows"),
        safe_divide(F.count_if(in_group(CONTROL)), F.count("*")).alias("control_share"),
    )
    return (
        strata.withColumn(
            "size_no", position(F.desc("total_rows"), "strata_key", by=by)
        )
        .filter(F.col("size_no") <= top_n)
        .withColumn("share_no", position("control_share", "strata_key", by=by))
    )

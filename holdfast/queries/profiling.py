"""Column profiling and data quality queries for the monthly mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import BALANCE_METRICS, CANDIDATE_STRATA, STORED_STRATA
from holdfast.operators import measures, passport, profile, risks, sketches, tails
from holdfast.operators.profile import Profile, get_columns_of_kind
from holdfast.plans import analysis
from holdfast.queries.months import REPORT_MONTH
from holdfast.sources.files import write_csv, write_parquet
from holdfast.sources.staging import make_scratch_path, stage
from holdfast.sources.warehouse import open_warehouse

TOP_LEVELS = 10


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of descriptive statistics per mart column and write the result to CSV."""
    summary_df = stage(Profile(_load_mart(spark, data_dir)).describe())
    write_csv(summary_df, make_scratch_path(spark, "reports"), "mart_summary")
    return summary_df


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, duplicate ID count and column counts by type for each mart month."""
    return profile.overview(_load_mart(spark, data_dir), ["dt"])


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing value rate and exact cardinality of each column."""
    return profile.build_missing_report(_load_mart(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, percentiles, skewness and kurtosis for each numeric column."""
    mart = _load_mart(spark, data_dir)
    quantiles = {name: measures.QUANTILES[name] for name in ("p01", "p50", "p99")}
    stats_df = measures.profile_numeric_columns(
        mart, _get_numeric_columns(mart), quantiles
    )
    return stats_df.select(
        "feature", "n", *passport.DISTRIBUTION_STATS, "skew", "kurtosis"
    )


def outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR and z-score outlier rates of each numeric column."""
    mart = _load_mart(spark, data_dir)
    return measures.compute_outlier_rates(mart, _get_numeric_columns(mart))


def date_sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date column's range and its rate of 1970-01-01 sentinels (missing dates)."""
    return profile.profile_date_columns(_load_mart(spark, data_dir))


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance metrics of every mart row, winsorized within each month."""
    metrics_df = _load_mart(spark, data_dir).select(
        "dt", "subs_id", "ctn", *BALANCE_METRICS
    )
    return tails.winsorize(metrics_df, BALANCE_METRICS, ["dt"])


def clipped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of each balance metric, clipped so outliers don't distort the bins."""
    return tails.compute_clipped_histogram(_load_mart(spark, data_dir), BALANCE_METRICS)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values of each text column and strata flag."""
    mart = _load_mart(spark, data_dir)
    columns = [
        *get_columns_of_kind(mart, profile.TEXT),
        *STORED_STRATA,
        *CANDIDATE_STRATA,
    ]
    return profile.top_levels(mart, columns, TOP_LEVELS)


def quality_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that reach a data quality risk threshold."""
    return risks.features_at_risk(_compute_risk_metrics(spark, data_dir))


def top_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-risk columns for each data quality risk."""
    return risks.worst_features(_compute_risk_metrics(spark, data_dir))


def feature_passport_job(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Save a month's analysis dataset and return its feature passport (per-column profile)."""
    output_dir = make_scratch_path(spark, "passport")
    eligible_df = analysis.get_eligible_dataset(open_warehouse(spark, data_dir), month)
    dataset = analysis.load_dataset(
        spark, write_parquet(eligible_df, output_dir, f"dataset_{month}")
    )
    return analysis.save_passport(dataset, output_dir).table.drop(
        *passport.METADATA_COLUMNS
    )


def modeling_recommendations_job(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Recommend which columns of a month's analysis dataset to use, transform or exclude."""
    dataset = analysis.get_eligible_dataset(open_warehouse(spark, data_dir), month)
    report = analysis.save_modeling_advice(dataset, make_scratch_path(spark, "advice"))
    return report.table.select(
        *passport.LEADING_COLUMNS, "action", "shortlist", "shortlist_no"
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each numeric column per month."""
    mart = _load_mart(spark, data_dir)
    return sketches.estimate_quantiles(mart, _get_numeric_columns(mart), ["dt"])


def approx_cardinality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each column per month."""
    return sketches.estimate_cardinalities(_load_mart(spark, data_dir), ["dt"])


def _load_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_warehouse(spark, data_dir)["monthly_mart"]


def _get_numeric_columns(mart: DataFrame) -> list[str]:
    return get_columns_of_kind(mart, profile.NUMERIC, without=["subs_id"])


def _compute_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return risks.compute_risk_metrics(
        Profile(_load_mart(spark, data_dir)).everything(), ["subs_id"]
    )

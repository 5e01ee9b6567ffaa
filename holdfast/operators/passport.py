"""The feature passport (a data dictionary with statistics) and per-column modeling advice."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast import glossary
from holdfast.functions.values import first_match, level
from holdfast.operators.profile import (
    MAX_LEVELS,
    NUMERIC,
    TEMPORAL,
    Profile,
    get_most_frequent_levels,
    combine_feature_stats,
    summarize_columns,
    quality_sort_order,
)
from holdfast.operators.reshape import typed_literal, position

IDENTIFIER = "identifier_or_device"
DATE = "date_or_datetime"
BINARY = "binary_numeric"
MEASURE = "numeric"
CATEGORICAL = "categorical"

PASSPORT_TOP_LEVELS = 5
HIGH_MISSING_PCT = 40
SHORTLIST_LENGTH = 20

LEADING_COLUMNS = ("feature", "family", "missing_pct", "unique_values")
DISTRIBUTION_STATS = (
    "zero_pct",
    "mean",
    "std",
    "min_value",
    "p01",
    "p50",
    "p99",
    "max_value",
)
SHAPE_STATS = ("skew", "kurtosis", "iqr_outlier_pct", "z_outlier_pct")
DATE_STATS = ("sentinel_pct", "min_date", "max_date")
METADATA_COLUMNS = ("data_type", "description", "domain")


def classify_features(
    summary_df: DataFrame, descriptions: Mapping[str, str] = glossary.DESCRIPTIONS
) -> DataFrame:
    """Add each feature's ``family``, business ``domain`` and ``description`` to a summary."""
    is_numeric = F.col("kind") == NUMERIC
    family_rules = [
        (F.col("feature").isin(*glossary.IDENTIFIER_COLUMNS), IDENTIFIER),
        (F.col("kind") == TEMPORAL, DATE),
        (is_numeric & (F.col("unique_values") <= 2), BINARY),
        (is_numeric, MEASURE),
    ]
    description = typed_literal(dict(descriptions), "map<string,string>")[
        F.col("feature")
    ]
    return summary_df.withColumns(
        {
            "family": first_match(family_rules, CATEGORICAL),
            "domain": _match_feature_name(glossary.DOMAINS, "other"),
            "description": F.coalesce(
                description,
                _match_feature_name(glossary.FAMILY_DESCRIPTIONS, "Not described yet"),
            ),
        }
    )


def feature_passport(
    profile: Profile, descriptions: Mapping[str, str] = glossary.DESCRIPTIONS
) -> DataFrame:
    """Return one row per column, with nulls for statistics that do not apply to its family."""
    stats_df = combine_feature_stats(
        profile.everything(), _format_top_levels(profile)
    ).fillna({"top_levels": ""})
    is_numeric = _in_family(BINARY, MEASURE)
    return classify_features(stats_df, descriptions).select(
        *LEADING_COLUMNS,
        *[
            F.when(is_numeric, F.col(name)).alias(name)
            for name in DISTRIBUTION_STATS + SHAPE_STATS
        ],
        *DATE_STATS,
        F.when(_in_family(IDENTIFIER, CATEGORICAL), F.col("top_levels")).alias(
            "top_levels"
        ),
        position("family", *quality_sort_order()).alias("sort_no"),
        *METADATA_COLUMNS,
    )


def build_modeling_advice(
    df: DataFrame, descriptions: Mapping[str, str] = glossary.DESCRIPTIONS
) -> DataFrame:
    """Return each column's action, usage advice, feature engineering hint and shortlist rank."""
    feature = F.col("feature")
    missing_pct = F.col("missing_pct")
    is_high_cardinality = _in_family(CATEGORICAL) & (
        F.col("unique_values") > MAX_LEVELS
    )
    action_rules = [
        (feature.isin(*glossary.SENSITIVE_COLUMNS), "exclude_sensitive"),
        (_in_family(IDENTIFIER), "exclude_identifier"),
        (_in_family(DATE), "transform_to_recency"),
        (F.col("unique_values") <= 1, "exclude_constant"),
        (is_high_cardinality, "transform_high_cardinality"),
        (missing_pct >= HIGH_MISSING_PCT, "use_with_missing_flag"),
    ]
    usage_rules = [
        (_in_family(IDENTIFIER), "joins_and_audits_only"),
        (_in_family(DATE), "convert_to_elapsed_days"),
        (_in_family(BINARY), "use_as_flag"),
        (is_high_cardinality, "merge_rare_levels_or_encode_by_frequency"),
        (_in_family(CATEGORICAL), "one_hot_with_missing_level"),
        (missing_pct > HIGH_MISSING_PCT, "impute_and_add_missing_flag"),
        (feature.isin(*glossary.HEAVY_TAILED_COLUMNS), "take_log_and_clip_tails"),
    ]
    fallback_hint_rules = [
        (_in_family(MEASURE), "logs_ratios_and_interactions"),
        (_in_family(CATEGORICAL), "rare_levels_and_crosses"),
    ]
    shortlist_rules = [
        (F.col("action") == "use_in_model", "raw"),
        (F.col("action").startswith("exclude"), "exclude"),
    ]
    rank = position("family", *quality_sort_order(), by=["shortlist"])
    hint = _match_feature_name(
        glossary.ENGINEERING_HINTS, first_match(fallback_hint_rules, "none")
    )
    return (
        classify_features(summarize_columns(df), descriptions)
        .withColumn("action", first_match(action_rules, "use_in_model"))
        .withColumn("shortlist", first_match(shortlist_rules, "transform"))
        .select(
            *LEADING_COLUMNS,
            "action",
            "shortlist",
            F.when(rank <= SHORTLIST_LENGTH, rank).alias("shortlist_no"),
            *METADATA_COLUMNS,
            first_match(usage_rules, "scale_and_check_stability").alias("usage_advice"),
            hint.alias("engineering_hint"),
        )
    )


def _format_top_levels(profile: Profile) -> DataFrame:
    """Format each feature's most frequent levels as a string, e.g. ``B2C: 84.10%; B2B: 9.95%``."""
    level_counts_df = profile.counts.filter(
        F.col("text").isNotNull() | F.col("is_missing")
    )
    top_df = get_most_frequent_levels(
        level_counts_df.withColumn("value", level("text")), PASSPORT_TOP_LEVELS
    )
    entry = F.format_string("%s: %.2f%%", "level_name", "share_pct").alias("entry")
    entries = F.sort_array(F.collect_list(F.struct("sort_no", entry)))["entry"]
    return top_df.groupBy("feature").agg(
        F.array_join(entries, "; ").alias("top_levels")
    )


def _in_family(*families: str) -> Column:
    return F.col("family").isin(*families)


def _match_feature_name(
    names_by_key: Mapping[str, Sequence[str]], default: str | Column
) -> Column:
    """Return the first key with a name that matches the feature; ``*`` is a wildcard."""
    patterns = {
        key: "|".join(names).replace("*", ".*") for key, names in names_by_key.items()
    }
    rules = [
        (F.col("feature").rlike(f"^({pattern})$"), key)
        for key, pattern in patterns.items()
    ]
    return first_match(rules, default)

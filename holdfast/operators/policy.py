"""Validate the manually maintained field policy and marketing requests against the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import CORE_STRATA
from holdfast.functions.values import column, first_match
from holdfast.operators.profile import NUMERIC, summarize_columns
from holdfast.operators.reshape import position

STRATIFY = "stratify"
CANDIDATE = "candidate_stratify"
KS_CHECK = "ks_check"
EXCLUDE = "exclude"

MAX_STRATA_MISSING_PCT = 35
MAX_STRATA_LEVELS = 100

# Maps each role to a (suggested decision, review question) pair for business users.
SUGGESTIONS = {
    STRATIFY: ("mandatory_for_holdout", "Should this field stay in the core design?"),
    CANDIDATE: (
        "optional_candidate_or_campaign_specific",
        "Do all campaigns need this field, or only some?",
    ),
    KS_CHECK: ("monitor_after_split", "Is a balance test after the split enough?"),
    EXCLUDE: (
        "do_not_use_in_split",
        "Is there any reason to use this field after all?",
    ),
}
DEFAULT_SUGGESTION = ("discuss", "Which role should this field have?")
ANSWER_COLUMNS = (
    "business_priority",
    "business_decision",
    "campaign_examples",
    "business_comment",
)


def select_split_columns(policy_df: DataFrame, df: DataFrame) -> DataFrame:
    """Check whether each policy field qualifies as a stratification column or a metric."""
    role = F.col("split_role")
    is_valid_stratum = (F.col("missing_pct") <= MAX_STRATA_MISSING_PCT) & (
        F.col("unique_values") <= MAX_STRATA_LEVELS
    )
    is_valid_for_role = first_match(
        [
            (role == STRATIFY, is_valid_stratum),
            (role == KS_CHECK, F.col("kind") == NUMERIC),
        ]
    )
    return _with_profile_stats(policy_df, df).select(
        "field_name",
        "field_exists",
        "missing_pct",
        "unique_values",
        F.when(F.col("field_exists"), role)
        .otherwise("not_available")
        .alias("decision"),
        F.coalesce(is_valid_for_role, F.lit(False)).alias("accepted"),
    )


def build_policy_report(
    policy_df: DataFrame,
    requests_df: DataFrame,
    df: DataFrame,
    core_strata: Sequence[str] = CORE_STRATA,
) -> DataFrame:
    """Return data quality metrics and a suggested decision for each policy or requested field."""
    request_counts_df = (
        requests_df.dropna(subset="field_name").groupBy("field_name").count()
    )
    return _with_profile_stats(
        policy_df.join(request_counts_df, "field_name", "full"), df
    ).select(
        "field_name",
        "field_type",
        "split_role",
        "note",
        F.coalesce("count", F.lit(0)).alias("request_count"),
        "field_exists",
        field_name_in(core_strata).alias("is_core"),
        "missing_pct",
        "unique_values",
        _suggestion_expr()[0].alias("suggested_decision"),
    )


def build_selection_template(report_df: DataFrame) -> DataFrame:
    """Add a review question and empty answer columns to :func:`build_policy_report` output."""
    empty_answers = dict.fromkeys(ANSWER_COLUMNS, F.lit(None).cast("string"))
    form_df = report_df.withColumns(
        {"question": _suggestion_expr()[1], **empty_answers}
    )
    return form_df.orderBy(*_form_sort_order())


def selection_form(policy_df: DataFrame, df: DataFrame) -> DataFrame:
    """Build the form business users fill in to assign field roles, with data quality metrics."""
    return _with_profile_stats(policy_df, df).select(
        "field_name",
        "field_type",
        F.col("note").alias("short_description"),
        F.col("split_role").alias("current_recommended_role"),
        _suggestion_expr()[0].alias("suggested_business_decision"),
        _suggestion_expr()[1].alias("selection_instruction"),
        *[F.lit("").alias(name) for name in ANSWER_COLUMNS],
        F.col("field_exists").alias("exists_in_slice"),
        "missing_pct",
        "unique_values",
        position(*_form_sort_order()).alias("sort_no"),
    )


def resolve_requests(
    requests_df: DataFrame, df: DataFrame, core_strata: Sequence[str] = CORE_STRATA
) -> DataFrame:
    """Flag whether each requested field exists in ``df`` and whether it is a core stratum."""
    flags = {
        "field_exists": field_name_in(df.columns),
        "is_core": field_name_in(core_strata),
    }
    return requests_df.withColumns(flags)


def field_name_in(names: Sequence[str]) -> Column:
    """Return a null-safe check that ``field_name`` exactly matches one of ``names``."""
    return F.col("field_name").isNotNull() & F.col("field_name").isin(list(names))


def get_present_fields(fields_df: DataFrame, df: DataFrame) -> list[str]:
    """Collect the columns of ``df`` listed in ``fields_df``; bounded by the column count."""
    present_df = (
        fields_df.filter(field_name_in(df.columns)).select("field_name").distinct()
    )
    return sorted(row.field_name for row in present_df.collect())


def _with_profile_stats(fields_df: DataFrame, df: DataFrame) -> DataFrame:
    """Profile only the columns listed in ``fields_df`` and left join their statistics."""
    profile_cols = get_present_fields(fields_df, df) or df.columns[:1]
    stats_df = summarize_columns(df.select(*map(column, profile_cols))).select(
        F.col("feature").alias("field_name"), "kind", "missing_pct", "unique_values"
    )
    flagged_df = fields_df.withColumn("field_exists", field_name_in(df.columns))
    return flagged_df.join(stats_df, "field_name", "left")


def _form_sort_order() -> list[Column]:
    return [
        F.asc_nulls_last(name) for name in ("split_role", "field_type", "field_name")
    ]


def _suggestion_expr() -> Column:
    rules = [
        (F.col("split_role") == role, F.lit(list(s))) for role, s in SUGGESTIONS.items()
    ]
    return first_match(rules, F.lit(list(DEFAULT_SUGGESTION)))

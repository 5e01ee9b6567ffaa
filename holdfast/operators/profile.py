"""Exact statistics for every column of a wide table.

The table is scanned once and aggregated to per-column value counts. All statistics are then
computed from these counts, which are usually far smaller than the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from holdfast.functions.dates import DATE_TYPES, utc_date
from holdfast.functions.values import (
    column,
    finite_or_null,
    level,
    percent,
    quoted,
    total,
)
from holdfast.operators.measures import (
    MOMENT_ORDERS,
    QUANTILES,
    center_and_scale_exprs,
    outlier_share_aggs,
    spread_and_shape_exprs,
)
from holdfast.operators.quantiles import compute_exact_quantiles
from holdfast.operators.reshape import (
    aggregate_by_value,
    create_literal_df,
    position,
    combine_summaries,
    union_by_name,
)
from holdfast.sources.schemas import find_first_column
from holdfast.sources.staging import stage

NUMERIC = "numeric"
TEMPORAL = "temporal"
TEXT = "text"

ID_COLUMNS = ("subs_id", "subscriber_id", "ctn")
SENTINEL_DATE = date(1970, 1, 1)
MAX_LEVELS = 200


def get_column_kind(field: StructField) -> str:
    """Classify a column as numeric, temporal or text. Numeric strings are treated as text."""
    if isinstance(field.dataType, NumericType):
        return NUMERIC
    return TEMPORAL if field.dataType.simpleString() in DATE_TYPES else TEXT


def get_columns_of_kind(
    df: DataFrame, kind: str, without: Sequence[str] = ()
) -> list[str]:
    """Return the names of the columns of the given kind, excluding those in ``without``."""
    return [
        f.name
        for f in df.schema
        if get_column_kind(f) == kind and f.name not in without
    ]


def value_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``rows`` per group, non-grouping column (``feature``) and distinct value.

    The value is returned in whichever of ``number``, ``day`` and ``text`` apply. Null, NaN and
    infinite values have ``is_missing`` set. Columns are counted in their native type, so that
    64-bit IDs and high-precision decimals stay distinct.
    """
    fields_by_type: dict[str, list[StructField]] = defaultdict(list)
    for field in df.schema:
        if field.name not in group_cols:
            fields_by_type[_get_counting_type(field)].append(field)
    return union_by_name(
        _count_values_for_type(df, group_cols, fields, name)
        for name, fields in fields_by_type.items()
    )


def _get_counting_type(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return "bigint"
    if get_column_kind(field) == TEXT:
        return "string"
    native_type = field.dataType.simpleString()
    return "double" if native_type == "float" else native_type


def _count_values_for_type(
    df: DataFrame,
    group_cols: Sequence[str],
    fields: Sequence[StructField],
    data_type: str,
) -> DataFrame:
    value_exprs = {
        f.name: F.expr(f"CAST({quoted(f.name)} AS {data_type})") for f in fields
    }
    counts = _count_by_value(df, group_cols, value_exprs)
    kind = get_column_kind(fields[0])
    value = F.col("value")
    null_lit = F.lit(None)
    valid_value = finite_or_null("value") if kind == NUMERIC else value
    is_label = kind != TEMPORAL and data_type != "double"
    return counts.select(
        *group_cols,
        "feature",
        valid_value.isNull().alias("is_missing"),
        (valid_value if kind == NUMERIC else null_lit).cast("double").alias("number"),
        (utc_date(value, data_type) if kind == TEMPORAL else null_lit)
        .cast("date")
        .alias("day"),
        (value if is_label else null_lit).cast("string").alias("text"),
        "rows",
    )


def _count_by_value(
    df: DataFrame, group_cols: Sequence[str], value_exprs: Mapping[str, Column]
) -> DataFrame:
    return aggregate_by_value(
        df, group_cols, value_exprs, F.count("*").alias("rows"), in_column_groups=True
    )


def summarize_columns(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return each column's type, cardinality, range, and missing, zero and sentinel date rates."""
    counts = value_counts(df) if counts is None else counts
    is_present = ~F.col("is_missing")
    total_rows = F.sum("rows")
    sentinel_pct = percent(total("rows", F.col("day") == SENTINEL_DATE), total_rows)
    stats_df = counts.groupBy("feature").agg(
        total("rows", is_present).alias("value_count"),
        percent(total("rows", ~is_present), total_rows).alias("missing_pct"),
        F.count_if(is_present).alias("unique_values"),
        percent(total("rows", F.col("number") == 0), total_rows).alias("zero_pct"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.when(F.count("day") > 0, sentinel_pct).alias("sentinel_pct"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
    )
    schema_df = create_literal_df(
        df.sparkSession,
        [
            {
                "feature": f.name,
                "data_type": f.dataType.simpleString(),
                "kind": get_column_kind(f),
            }
            for f in df.schema
        ],
        "feature string, data_type string, kind string",
    )
    return combine_feature_stats(schema_df, stats_df).fillna(
        {"value_count": 0, "unique_values": 0}
    )


def profile_date_columns(df: DataFrame) -> DataFrame:
    """Compute each date column's range and sentinel date percentage in a single aggregation."""
    dtypes, stat_structs = dict(df.dtypes), []
    for name in get_columns_of_kind(df, TEMPORAL):
        day = utc_date(column(name), dtypes[name])
        sentinel_pct = percent(F.count_if(day == SENTINEL_DATE), F.count("*"))
        stat_structs.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.when(F.count(day) > 0, sentinel_pct).alias("sentinel_pct"),
                F.min(day).alias("min_date"),
                F.max(day).alias("max_date"),
            )
        )
    return df.agg(F.array(*stat_structs).alias("figures")).select(F.inline("figures"))


def combine_feature_stats(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames on ``feature``. Each must have at most one row per feature."""
    return combine_summaries(*dfs, by=["feature"])


class Profile:
    """A table's materialized value counts and the per-feature statistics derived from them.

    The DataFrames joined back to the counts have one row per column, so they are broadcast.
    """

    def __init__(self, df: DataFrame) -> None:
        self.counts = stage(value_counts(df))
        self.basics = summarize_columns(df, self.counts)
        self._numbers = self.counts.filter("number IS NOT NULL").select(
            "feature", "number", "rows"
        )

    @cached_property
    def distribution(self) -> DataFrame:
        """Mean, standard deviation, bias-corrected skewness and excess kurtosis, exact quantiles."""
        quantiles_df = compute_exact_quantiles(
            self._numbers, ["feature"], QUANTILES, value="number"
        )
        return stage(combine_feature_stats(self._moments(), quantiles_df))

    @cached_property
    def outliers(self) -> DataFrame:
        """IQR and z-score outlier percentages for each numeric feature."""
        outlier_aggs = outlier_share_aggs(F.col("number"), F.col("rows"))
        distribution_df = F.broadcast(self.distribution)
        return (
            self._numbers.join(distribution_df, "feature")
            .groupBy("feature")
            .agg(*outlier_aggs)
        )

    def everything(self) -> DataFrame:
        """Return the basic, distribution and outlier statistics in one row per feature."""
        return combine_feature_stats(self.basics, self.distribution, self.outliers)

    def describe(self) -> DataFrame:
        """Return counts for all columns, the mode for text and summary statistics for numbers."""
        most_frequent = F.min(F.struct((-F.col("rows")).alias("rarity"), "text"))
        modes_df = (
            self.counts.filter(F.col("text").isNotNull() & F.col("number").isNull())
            .groupBy("feature")
            .agg(
                most_frequent["text"].alias("top_value"),
                F.max("rows").alias("top_freq"),
            )
        )
        return combine_feature_stats(self.basics, modes_df, self.distribution).select(
            "feature",
            "value_count",
            F.when(F.col("top_freq") > 0, F.col("unique_values")).alias(
                "unique_values"
            ),
            "top_value",
            "top_freq",
            "mean",
            "std",
            "min_value",
            "p25",
            "p50",
            "p75",
            "max_value",
        )

    def _moments(self) -> DataFrame:
        value = F.col("number")
        weight = F.col("rows")
        n = F.col("n")
        scaling_df = self._numbers.groupBy("feature").agg(
            F.sum(weight).alias("n"),
            *center_and_scale_exprs(
                F.min(value), F.max(value), F.sum(value * weight) / F.sum(weight)
            ),
        )
        deviation = (value - F.col("mean")) / F.col("unit")
        moments_df = (
            self._numbers.join(F.broadcast(scaling_df), "feature")
            .groupBy(*scaling_df.columns)
            .agg(
                *[
                    (F.sum(weight * deviation**k) / F.sum(weight)).alias(f"m{k}")
                    for k in MOMENT_ORDERS
                ]
            )
        )
        moments = [F.col(f"m{k}") for k in MOMENT_ORDERS]
        return moments_df.select(
            "feature", "mean", *spread_and_shape_exprs(n, F.col("unit"), *moments)
        )


def quality_sort_order() -> list[Column]:
    """Return the report sort order: missing rate and cardinality descending, then name."""
    return [F.desc("missing_pct"), F.desc("unique_values"), F.asc("feature")]


def build_missing_report(df: DataFrame, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Report missing rates and cardinality, flagging constant and high-cardinality text columns."""
    is_text = F.col("kind") == TEXT
    cardinality = F.col("unique_values")
    return summarize_columns(df).select(
        "feature",
        "data_type",
        "missing_pct",
        "unique_values",
        (cardinality <= 1).alias("is_constant"),
        (is_text & (cardinality > max_levels)).alias("is_high_cardinality"),
        (is_text & (cardinality <= max_levels)).alias("selected_for_profile"),
        position(*quality_sort_order()).alias("sort_no"),
    )


def top_levels(df: DataFrame, columns: Sequence[str], top_n: int) -> DataFrame:
    """Return each column's ``top_n`` most frequent levels and their percentage of all rows."""
    return get_most_frequent_levels(
        _count_by_value(df, [], {name: level(name) for name in columns}), top_n
    )


def get_most_frequent_levels(counts: DataFrame, top_n: int) -> DataFrame:
    """Compute :func:`top_levels` from counts with ``feature``, ``value`` and ``rows`` columns."""
    feature_totals_df = counts.groupBy("feature").agg(F.sum("rows").alias("all_rows"))
    return (
        counts.withColumn("sort_no", position(F.desc("rows"), "value", by=["feature"]))
        .filter(F.col("sort_no") <= top_n)
        .join(F.broadcast(feature_totals_df), "feature")
        .select(
            "feature",
            F.col("value").alias("level_name"),
            F.col("rows").alias("row_count"),
            percent("rows", "all_rows").alias("share_pct"),
            "sort_no",
        )
    )


def overview(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    counts: DataFrame | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Return the row count, duplicate ID count and number of columns of each kind per group.

    Pass precomputed :func:`value_counts` as ``counts`` to avoid rescanning the table.
    """
    id_column = find_first_column(df, ID_COLUMNS, "subscriber id")
    cols_by_kind = {
        kind: get_columns_of_kind(df, kind, [id_column])
        for kind in (NUMERIC, TEMPORAL, TEXT)
    }
    required_cols = list(dict.fromkeys([*group_cols, id_column, *cols_by_kind[TEXT]]))
    if counts is None:
        counts = value_counts(df.select(*map(column, required_cols)), group_cols)
    feature_stats_df = (
        counts.filter(F.col("feature").isin(required_cols))
        .groupBy(*group_cols, "feature")
        .agg(
            F.sum("rows").alias("rows"),
            F.count_if(~F.col("is_missing")).alias("levels"),
        )
    )
    is_id = F.col("feature") == id_column
    is_low_cardinality = F.col("levels") <= max_levels
    return feature_stats_df.groupBy(*group_cols).agg(
        total("rows", is_id).alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(id_column).alias("id_column"),
        total(F.col("rows") - F.col("levels"), is_id).alias("duplicate_ids"),
        F.lit(len(cols_by_kind[NUMERIC])).alias("numeric_features"),
        F.lit(len(cols_by_kind[TEXT])).alias("categorical_features"),
        F.count_if(~is_id & is_low_cardinality)
        .cast("int")
        .alias("low_cardinality_features"),
        F.lit(len(cols_by_kind[TEMPORAL])).alias("date_features"),
    )

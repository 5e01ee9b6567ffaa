"""Equal-frequency bucketing of positive values, with a separate bucket for zeros."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.buckets import TRAFFIC, UNKNOWN
from holdfast.functions.values import finite_or_null, magnitude_block
from holdfast.operators.lookup import LookupTable
from holdfast.operators.quantiles import covers_rank
from holdfast.operators.ranking import with_running_totals
from holdfast.operators.reshape import typed_literal, melt
from holdfast.sources.schemas import find_first_column
from holdfast.sources.staging import stage, stage_with_count

# Revenue columns in order of preference; the first includes interconnect revenue.
REVENUE_SOURCES = ("revenue_total_interconnect", "revenue_total")
EDGE_ACCURACY = 2000


@dataclass(frozen=True)
class QuantileBands:
    """Bucket labels for one column: ascending labels for positive values, and one for zero."""

    source: str
    labels: tuple[str, ...]
    zero_label: str

    def cuts_below(self, sort_key: Column, boundaries_col: str) -> Column:
        """Count the elements of the array column ``boundaries_col`` less than ``sort_key``."""
        comparisons = [
            (sort_key > F.get(boundaries_col, k)).eqNullSafe(True)
            for k in range(len(self.labels) - 1)
        ]
        return sum((is_below.cast("int") for is_below in comparisons), F.lit(0))

    def label(self, bucket_index: Column) -> Column:
        """Return the label at ``bucket_index`` for positive values, else the zero or unknown label."""
        value = finite_or_null(self.source)
        positive_label = F.lit(list(self.labels))[bucket_index]
        return (
            F.when(value > 0, positive_label)
            .when(value == 0, self.zero_label)
            .otherwise(UNKNOWN)
        )


ARPU_QUARTILES = QuantileBands(
    REVENUE_SOURCES[0], ("ARPU_LOW", "ARPU_MID", "ARPU_HIGH", "ARPU_TOP"), "ARPU_ZERO"
)
TRAFFIC_QUARTILES = QuantileBands(TRAFFIC.source, TRAFFIC.labels, TRAFFIC.zero_label)


def get_behavior_quartiles(df: DataFrame) -> dict[str, QuantileBands]:
    """Return the revenue and traffic quartile bands, using the first available revenue column."""
    revenue_col = find_first_column(df, REVENUE_SOURCES, "revenue")
    return {
        "arpu_bucket": replace(ARPU_QUARTILES, source=revenue_col),
        "traffic_bucket": TRAFFIC_QUARTILES,
    }


def with_quantile_buckets(
    df: DataFrame,
    bands: Mapping[str, QuantileBands],
    group_cols: Sequence[str] = (),
    id_column: str = "subs_id",
) -> DataFrame:
    """Add exact equal-frequency buckets to a DataFrame with one row per group and ID.

    Positive values are ordered by value, then ID, so ties may fall into different buckets.
    There are never more buckets than distinct values. Only the last row of each bucket is
    looked up by rank; all rows are then labeled by comparing them with these few boundaries.
    """
    if not group_cols:
        single_group_df = df.withColumn("_population", F.lit(0))
        return with_quantile_buckets(
            single_group_df, bands, ["_population"], id_column
        ).drop("_population")
    df = stage(df)
    joined_df = LookupTable(
        _compute_bucket_boundaries(df, bands, group_cols, id_column), group_cols
    ).attach(df)
    label_exprs = {}
    for name, band in bands.items():
        sort_key = F.struct(finite_or_null(band.source).alias("value"), id_column)
        label_exprs[name] = band.label(band.cuts_below(sort_key, f"_{name}_cuts"))
    return joined_df.withColumns(label_exprs).drop(*[f"_{name}_cuts" for name in bands])


def with_estimated_buckets(
    df: DataFrame, band: QuantileBands, output_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add buckets based on approximate quantiles, along with each bucket's ``upper_edge``.

    Equal values share a bucket, so the edges can be reused as fixed bands. Each edge has a
    relative rank error of at most ``1 / EDGE_ACCURACY`` among the positive values.
    """
    df, value = stage(df), finite_or_null(band.source)
    probabilities = [k / len(band.labels) for k in range(1, len(band.labels))]
    approx_edges = F.percentile_approx(value, probabilities, EDGE_ACCURACY).alias(
        "_edges"
    )
    edges_lookup = LookupTable(
        df.filter(value > 0).groupBy(*group_cols).agg(approx_edges), group_cols
    )
    bucket_index = band.cuts_below(value, "_edges")
    new_cols = {
        output_col: band.label(bucket_index),
        "upper_edge": F.when(value > 0, F.get("_edges", bucket_index)),
    }
    return edges_lookup.attach(df).withColumns(new_cols).drop("_edges")


def _compute_bucket_boundaries(
    df: DataFrame,
    bands: Mapping[str, QuantileBands],
    group_cols: Sequence[str],
    id_column: str,
) -> DataFrame:
    """Return the last (value, ID) of every bucket except the highest, per group and band."""
    value_exprs = {name: finite_or_null(band.source) for name, band in bands.items()}
    positive_df = melt(df, [*group_cols, id_column], value_exprs).filter(
        F.col("value") > 0
    )
    keys = [*group_cols, "feature"]
    label_counts = typed_literal(
        {name: len(b.labels) for name, b in bands.items()}, "map<string,int>"
    )
    bins_lookup, max_group_size = _compute_bucket_counts(
        positive_df, keys, label_counts[F.col("feature")]
    )
    boundary_ranks = [
        f"IF({k} < bins, {k} * (rows_total - 1) div bins, NULL)"
        for k in range(1, max(len(band.labels) for band in bands.values()))
    ]
    boundary_rows_df = with_running_totals(
        bins_lookup.attach(positive_df, "inner").withColumn("rows", F.lit(1)),
        [*keys, "bins"],
        ["value", id_column],
        ["rows"],
        at_most=max_group_size,
        staged=True,
        block=magnitude_block("value"),
        keep=covers_rank(boundary_ranks, "rows"),
    )
    boundary = F.struct("value", id_column)
    return boundary_rows_df.groupBy(*group_cols).agg(
        *[
            F.collect_list(F.when(F.col("feature") == n, boundary)).alias(f"_{n}_cuts")
            for n in bands
        ]
    )


def _compute_bucket_counts(
    positive_df: DataFrame, keys: Sequence[str], num_labels: Column
) -> tuple[LookupTable, int]:
    """Return a lookup of each group's bucket count (``bins``) and the largest group's size.

    ``bins`` is the smaller of the label count and the distinct value count. The min and max of each
    magnitude block are nearly always enough to determine it. An exact distinct count runs only if
    some group's values vary but fall into very few blocks.
    """
    blocks_df = positive_df.groupBy(*keys, magnitude_block("value")).agg(
        F.count("*").alias("n"), (F.min("value") < F.max("value")).alias("varies")
    )
    distinct_lower_bound = F.count("*") + F.count_if("varies")
    groups_df, _ = stage_with_count(
        blocks_df.groupBy(*keys).agg(
            F.least(distinct_lower_bound, num_labels).alias("bins"),
            F.sum("n").alias("n"),
            ((distinct_lower_bound < num_labels) & F.max("varies")).alias("is_unsure"),
        )
    )
    max_group_size, needs_exact_count = groups_df.agg(
        F.max("n"), F.max("is_unsure")
    ).first()
    if needs_exact_count:
        bins = F.least(F.count_distinct("value"), num_labels).alias("bins")
        groups_df = stage(positive_df.groupBy(*keys).agg(bins))
    return (
        LookupTable(groups_df.select(*keys, "bins"), keys, staged=True),
        max_group_size or 0,
    )

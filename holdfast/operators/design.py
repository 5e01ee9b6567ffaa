"""Fragmentation and capacity checks for stratification designs.

The table is scanned once and pre-aggregated into *cells*: row counts grouped by every column that
any design uses. Each design's strata are rolled up from the cells, so comparing more designs
needs no extra scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.config import CANDIDATE_STRATA, CORE_STRATA
from holdfast.functions.values import first_match, level, strata_key
from holdfast.operators.policy import (
    EXCLUDE,
    KS_CHECK,
    field_name_in,
    get_present_fields,
)
from holdfast.operators.quantiles import interpolated_quantile
from holdfast.operators.reshape import (
    aggregate_by_value,
    typed_literal,
    melt,
    position,
    within,
)
from holdfast.sources.staging import stage

SMALL_STRATUM_THRESHOLDS = (5, 10, 20, 50)
SIZE_PERCENTILES = {
    "median_strata_size": 0.5,
    "p10_strata_size": 0.1,
    "p90_strata_size": 0.9,
}
FRAGMENTATION_METRICS = (
    "median_strata_size",
    "rows_share_lt_10_pct",
    "rows_share_lt_20_pct",
)


@dataclass(frozen=True)
class Design:
    """A stratification design: ``key`` columns concatenated into a string, plus ``extra`` columns."""

    name: str
    key: tuple[str, ...] = ()
    extra: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns that the design uses."""
        return self.key + self.extra

    def plus(self, name: str, *columns: str) -> Design:
        """Return a finer design that also groups by ``columns``."""
        return Design(name, self.key, self.extra + columns)


@dataclass(frozen=True)
class FragmentationLimits:
    """Absolute thresholds for an over-fragmented design. Shares are percentages of all rows."""

    min_median_size: float = 10
    max_share_under_10: float = 10
    max_share_under_20: float = 15

    def exceeded(self) -> Column:
        """Return a condition that is true when the design is too fragmented to use."""
        return (F.col("rows_share_lt_10_pct") > self.max_share_under_10) | (
            F.col("median_strata_size") < self.min_median_size
        )

    def verdict(self) -> Column:
        """Classify the design as ``no``, ``borderline`` or ``yes``."""
        is_borderline = F.col("rows_share_lt_20_pct") > self.max_share_under_20
        return first_match(
            [(self.exceeded(), "no"), (is_borderline, "borderline")], "yes"
        )


@dataclass(frozen=True)
class CapacityLimits:
    """Stricter thresholds for replacing a baseline design with a finer one."""

    min_median_size: float = 5
    share_under_10_limit: float = 0.5
    max_strata_growth: float = 1.15
    max_share_rise: float = 0.03

    def verdict(self, baseline_name: str, by: Sequence[str]) -> Column:
        """Label the named design ``baseline`` and the rest ``no``, ``borderline`` or ``acceptable``."""
        is_baseline = F.col("design") == baseline_name
        n_strata = F.col("n_strata")
        share = F.col("rows_share_lt_10_pct")
        baseline_strata = within(by, F.max(F.when(is_baseline, n_strata)))
        baseline_share = within(by, F.max(F.when(is_baseline, share)))
        is_too_fragmented = (F.col("median_strata_size") < self.min_median_size) | (
            share >= self.share_under_10_limit
        )
        exceeds_growth = (n_strata > baseline_strata * self.max_strata_growth) | (
            share - baseline_share > self.max_share_rise
        )
        rules = [
            (is_baseline, "baseline"),
            (is_too_fragmented, "no"),
            (exceeds_growth, "borderline"),
        ]
        return first_match(rules, "acceptable")


FRAGMENTATION_LIMITS = FragmentationLimits()
CAPACITY_LIMITS = CapacityLimits()


def build_candidate_designs(
    core: Design, candidates: Sequence[str] = CANDIDATE_STRATA
) -> list[Design]:
    """Return the core design, the core plus each candidate, and the core plus all candidates."""
    single_candidate_designs = [
        core.plus(f"core_plus_{name}", name) for name in candidates
    ]
    return [
        core,
        *single_candidate_designs,
        core.plus("core_plus_all_candidates", *candidates),
    ]


def build_capacity_designs(
    core: Sequence[str] = CORE_STRATA, candidates: Sequence[str] = CANDIDATE_STRATA
) -> list[Design]:
    """Return the designs for business review: core alone, with the first candidate, and with all."""
    baseline, with_first, *_, with_all = build_candidate_designs(
        Design("core_mandatory", tuple(core)), candidates
    )
    return [baseline, with_first, with_all]


def count_cells(
    df: DataFrame, designs: Sequence[Design], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``rows`` for each combination of levels of the designs' columns."""
    levels = [level(name).alias(name) for name in _get_design_columns(designs)]
    return df.groupBy(*by, *levels).agg(F.count("*").alias("rows"))


def compute_size_statistics(
    strata: DataFrame, by: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Compute stratum ``size`` statistics per ``by`` group, and sum the ``summed`` columns.

    Strata are first aggregated into a size histogram. N rows allow at most sqrt(2N) distinct
    sizes, so the window partitions stay small even if nearly every row is its own stratum.
    """
    histogram = strata.groupBy(*by, "size").agg(
        F.count("*").alias("strata"), *[F.sum(name).alias(name) for name in summed]
    )
    running_window = Window.partitionBy(*by).orderBy("size")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "strata_upto": F.sum("strata").over(running_window),
            "strata_total": F.sum("strata").over(full_window),
        }
    )
    agg_exprs = [
        "sum(strata) AS n_strata",
        "sum(size * strata) / sum(strata) AS mean_strata_size",
        "max(size) AS largest_stratum",
        *[f"sum({name}) AS {name}" for name in summed],
    ]
    for threshold in SMALL_STRATUM_THRESHOLDS:
        small_strata = f"IF(size < {threshold}, strata, 0)"
        agg_exprs += [
            f"sum({small_strata}) AS strata_lt_{threshold}",
            f"100 * sum(size * {small_strata}) / sum(size * strata) AS rows_share_lt_{threshold}_pct",
        ]
    percentiles = [
        interpolated_quantile("size", "strata", p).alias(n)
        for n, p in SIZE_PERCENTILES.items()
    ]
    return cumulative.groupBy(*by).agg(*map(F.expr, agg_exprs), *percentiles)


def compare_designs(
    df: DataFrame,
    designs: Sequence[Design],
    by: Sequence[str] = (),
    limits: FragmentationLimits = FRAGMENTATION_LIMITS,
) -> DataFrame:
    """Run :func:`compute_size_statistics` per ``by`` and design, adding column count and verdict."""
    column_counts = typed_literal(
        {design.name: len(design.columns) for design in designs}, "map<string,int>"
    )
    stats = _compute_design_statistics(count_cells(df, designs, by), designs, by)
    return stats.withColumns(
        {"n_features": column_counts[F.col("design")], "verdict": limits.verdict()}
    )


def unpivot_key_metrics(comparison: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the key metrics of :func:`compare_designs` into long format for charting."""
    metrics = {
        name: F.col(name).cast("double")
        for name in ("n_strata", *FRAGMENTATION_METRICS)
    }
    long_df = melt(comparison, [*by, "design"], metrics, name="metric")
    return long_df.withColumnRenamed("value", "metric_value")


def evaluate_capacity(
    df: DataFrame,
    designs: Sequence[Design],
    by: Sequence[str] = (),
    limits: CapacityLimits = CAPACITY_LIMITS,
) -> DataFrame:
    """Compare each design's possible and observed strata, and rate it against the first design."""
    cells = stage(count_cells(df, designs, by))
    return (
        _compute_design_statistics(cells, designs, by)
        .withColumn("verdict", limits.verdict(designs[0].name, by))
        .withColumnRenamed("n_strata", "observed_strata")
        .join(_count_possible_strata(cells, designs, by), [*by, "design"])
        .select(
            *by,
            "design",
            "theoretical_max_groups",
            "observed_strata",
            *FRAGMENTATION_METRICS,
            "verdict",
        )
    )


def addition_impact(
    df: DataFrame,
    policy: DataFrame,
    core: Sequence[str] = CORE_STRATA,
    limits: CapacityLimits = CAPACITY_LIMITS,
) -> DataFrame:
    """Report whether each non-core policy field can be added to the core, and the impact on strata."""
    role = F.col("split_role")
    eligibility = F.col("add_to_core_possible")
    eligibility_rules = [
        (~field_name_in(df.columns), "no"),
        (role == KS_CHECK, "only_after_bucketing"),
    ]
    fields = policy.filter(~field_name_in(core) & ~role.eqNullSafe(EXCLUDE)).select(
        "field_name",
        first_match(eligibility_rules, "yes").alias("add_to_core_possible"),
    )
    baseline = Design("core", tuple(core))
    eligible_fields = get_present_fields(fields.filter(eligibility == "yes"), df)
    designs = [
        baseline,
        *[baseline.plus(f"core_plus_{name}", name) for name in eligible_fields],
    ]
    return (
        fields.withColumn("design", F.concat(F.lit("core_plus_"), "field_name"))
        .join(evaluate_capacity(df, designs, limits=limits), "design", "left")
        .select(
            *fields.columns,
            "observed_strata",
            "theoretical_max_groups",
            *FRAGMENTATION_METRICS,
            "verdict",
            position(
                eligibility, F.asc_nulls_last("observed_strata"), "field_name"
            ).alias("sort_no"),
        )
    )


def _compute_design_statistics(
    cells: DataFrame, designs: Sequence[Design], by: Sequence[str]
) -> DataFrame:
    keys = {
        design.name: F.array(strata_key(design.key), *design.extra)
        for design in designs
    }
    strata = aggregate_by_value(
        cells, by, keys, F.sum("rows").alias("size"), name="design"
    )
    return compute_size_statistics(strata, [*by, "design"])


def _count_possible_strata(
    cells: DataFrame, designs: Sequence[Design], by: Sequence[str]
) -> DataFrame:
    """Return the product of each design's column cardinalities, or null if it exceeds 38 digits."""
    levels = melt(
        cells, by, {name: F.col(name) for name in _get_design_columns(designs)}
    ).distinct()
    cardinalities = levels.groupBy(*by, "feature").count()
    level_counts = F.map_from_entries(F.collect_list(F.struct("feature", "count")))
    columns_by_design = typed_literal(
        {d.name: d.columns for d in designs}, "map<string,array<string>>"
    )
    product = F.aggregate(
        "columns",
        F.lit(1).cast("decimal(38,0)"),
        lambda acc, name: F.try_multiply(acc, F.col("level_counts")[name]),
    )
    return (
        cardinalities.groupBy(*by)
        .agg(level_counts.alias("level_counts"))
        .select("*", F.explode(columns_by_design).alias("design", "columns"))
        .select(*by, "design", product.alias("theoretical_max_groups"))
    )


def _get_design_columns(designs: Sequence[Design]) -> list[str]:
    return list(dict.fromkeys(name for design in designs for name in design.columns))

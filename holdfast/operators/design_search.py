"""Stratification design search: forward selection, small-strata collapsing and column stability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from holdfast.functions.values import (
    KEY_SEPARATOR,
    WHOLE_BASE,
    finite_or_null,
    level,
    safe_divide,
)
from holdfast.operators.design import (
    FRAGMENTATION_LIMITS,
    FragmentationLimits,
    compute_size_statistics,
)
from holdfast.operators.history import aggregate_subscriber_months
from holdfast.operators.lookup import HOT_KEY_SHARE, LookupTable
from holdfast.operators.reshape import (
    typed_literal,
    create_literal_df,
    melt,
    union_by_name,
)
from holdfast.session import get_shuffle_partitions
from holdfast.sources.staging import stage

# At a 10% control share, a smaller stratum has a control quota of less than one subscriber.
MIN_STRATUM_SIZE = 10
COMPARISON_DECIMALS = 9


def run_forward_selection(
    df: DataFrame,
    candidates: Sequence[str],
    target: str,
    limits: FragmentationLimits = FRAGMENTATION_LIMITS,
) -> DataFrame:
    """Greedily add the column that explains the most variance of ``target`` within ``limits``.

    The input is aggregated once to summary statistics per combination of all candidates. Each
    step then evaluates all remaining columns on these cells in one Spark job.
    """
    cell_stats = stage(
        df.select(*candidates, finite_or_null(target).alias("_y"))
        .dropna(subset="_y")
        .groupBy(*candidates)
        .agg(
            F.count("*").alias("rows"),
            F.avg("_y").alias("mean"),
            F.var_pop("_y").alias("variance"),
            F.min("_y").alias("lowest"),
            F.max("_y").alias("highest"),
        )
        .withColumn(
            "levels", F.array(*[F.col(name).cast("string") for name in candidates])
        )
        .drop(*candidates)
    )
    overall_stats = cell_stats.selectExpr(
        "max(highest) > min(lowest) AS varies", "sum(rows * mean) / sum(rows) AS mean"
    ).first()

    steps: list[dict] = []
    selected: list[int] = []
    while overall_stats.varies and len(selected) < len(candidates):
        remaining = [index for index in range(len(candidates)) if index not in selected]
        best = _find_best_candidate(
            cell_stats, overall_stats.mean, selected, remaining, limits
        )
        if best is None:
            break
        selected.append(best.candidate)
        feature = candidates[best.candidate]
        steps.append({"step_no": len(selected), "feature": feature, **best.asDict()})
    schema = "step_no int, feature string, n_strata bigint, explained_share double"
    return create_literal_df(df.sparkSession, steps, schema)


def _find_best_candidate(
    cell_stats: DataFrame,
    grand_mean: float,
    selected: Sequence[int],
    remaining: Sequence[int],
    limits: FragmentationLimits,
) -> Row | None:
    candidate_sets = typed_literal(
        [[index, *selected] for index in remaining], "array<array<int>>"
    )
    strata = (
        cell_stats.withColumns(
            {"shift": F.col("mean") - grand_mean, "trial": F.explode(candidate_sets)}
        )
        .groupBy(
            F.expr("trial[0] AS candidate"), F.expr("transform(trial, i -> levels[i])")
        )
        .agg(
            F.expr("sum(rows) AS size"),
            F.expr("pow(sum(rows * shift), 2) / sum(rows) AS explained"),
            F.expr("sum(rows * (variance + shift * shift)) AS squares"),
        )
    )
    return (
        compute_size_statistics(strata, ["candidate"], summed=["explained", "squares"])
        .filter(~limits.exceeded())
        .select(
            "candidate",
            "n_strata",
            safe_divide("explained", "squares").alias("explained_share"),
        )
        .orderBy(F.desc(F.round("explained_share", COMPARISON_DECIMALS)), "candidate")
        .first()
    )


def collapse_small_strata(
    mart: DataFrame, columns: Sequence[str], min_size: int = MIN_STRATUM_SIZE
) -> DataFrame:
    """Assign each month's subscribers to the finest stratum with at least ``min_size`` members.

    Undersized strata drop their last column and merge with other undersized strata that share the
    remaining prefix, down to a single stratum ``ALL``. Merging runs on counts per combination of
    levels; subscriber rows are only read again to be labelled.
    """
    level_aggs = {"levels": F.min(F.array(*map(level, columns)))}
    subscribers = stage(aggregate_subscriber_months(mart, level_aggs))
    cell_counts = stage(
        subscribers.groupBy("dt", "levels").agg(F.count("*").alias("stratum_size"))
    )

    meets_min_size = F.col("stratum_size") >= min_size
    pending = cell_counts.withColumnRenamed("levels", "prefix")
    finalized = []
    for depth in reversed(range(len(columns))):
        finalized.append(pending.filter(meets_min_size))
        pending = (
            pending.filter(~meets_min_size)
            .groupBy("dt", F.slice("prefix", 1, depth).alias("prefix"))
            .agg(F.sum("stratum_size").alias("stratum_size"))
        )
    strata_lookup = LookupTable(union_by_name([*finalized, pending]), ["dt", "prefix"])

    # Map each cell to the finalized stratum with the longest matching prefix.
    prefixes = cell_counts.select(
        "dt", "levels", F.explode(F.sequence(F.lit(0), F.size("levels"))).alias("depth")
    ).withColumn("prefix", F.slice("levels", 1, F.col("depth")))
    cell_strata = (
        strata_lookup.attach(prefixes, "inner")
        .groupBy("dt", "levels")
        .agg(
            F.max("depth").alias("depth"),
            F.max_by("stratum_size", "depth").alias("stratum_size"),
        )
    )
    strata_key = F.array_join(F.slice("levels", 1, F.col("depth")), KEY_SEPARATOR)
    strata_key = (
        F.when(F.col("depth") > 0, strata_key).otherwise(WHOLE_BASE).alias("strata_key")
    )
    stratified = LookupTable(cell_strata, ["dt", "levels"]).attach(subscribers, "inner")
    return stratified.select("dt", "subs_id", "depth", strata_key, "stratum_size")


def compute_column_stability(mart: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the subscribers whose level changed since the previous month, per month and column."""
    change_aggs = [
        F.count_if(level(name) != level(f"earlier_{name}")).alias(name)
        for name in columns
    ]
    change_counts = (
        _with_previous_month(_deduplicate_monthly_levels(mart, columns), columns)
        .groupBy("dt")
        .agg(F.count("*").alias("compared"), *change_aggs)
    )
    return melt(
        change_counts, ["dt", "compared"], {name: F.col(name) for name in columns}
    ).select(
        "dt",
        "feature",
        "compared",
        F.col("value").alias("changed"),
        safe_divide("value", "compared").alias("changed_share"),
    )


def _deduplicate_monthly_levels(mart: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per month and id, keeping each column's value with the smallest level.

    The result is partitioned by id. Hot ids are pre-aggregated by month to avoid partition skew.
    """
    df = mart.select("dt", "subs_id", *columns).filter(
        "dt IS NOT NULL AND subs_id IS NOT NULL"
    )
    level_aggs = {name: F.min_by(name, level(name)) for name in columns}
    is_hot = F.col("subs_id").isin(df.freqItems(["subs_id"], HOT_KEY_SHARE).first()[0])
    deskewed = df.filter(~is_hot).unionByName(
        stage(aggregate_subscriber_months(df.filter(is_hot), level_aggs))
    )
    partitioned = deskewed.repartition(
        get_shuffle_partitions(mart.sparkSession), "subs_id"
    )
    return aggregate_subscriber_months(partitioned, level_aggs)


def _with_previous_month(
    subscriber_months: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``dt`` and ``columns`` with the id's previous-month values, prefixed ``earlier_``.

    Rows with no match in the previous month are dropped.
    """
    fields = ["dt", *columns]
    # A month is 28 to 31 days; the final filter excludes other dates that fall in this range.
    lookback_window = (
        Window.partitionBy("subs_id").orderBy("day").rangeBetween(-31, -28)
    )
    return (
        subscriber_months.select(
            "subs_id", F.unix_date("dt").alias("day"), F.struct(*fields).alias("now")
        )
        .withColumn("nearby", F.collect_list("now").over(lookback_window))
        .select(
            "now.*", F.inline("nearby").alias(*[f"earlier_{name}" for name in fields])
        )
        .filter(F.col("earlier_dt") == F.add_months("dt", -1))
    )

"""Single-pass approximate column statistics for tables too large to profile exactly.

Each task builds one fixed-size sketch per column, so no input rows are shuffled. Sketches are
merged in two stages so that no single task has to merge a whole month.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import finite_or_null_sql, quoted, safe_divide
from holdfast.operators.measures import QUANTILES
from holdfast.operators.profile import MAX_LEVELS
from holdfast.operators.reshape import (
    split_column_groups,
    typed_literal,
    union_by_name,
    within,
)

# HyperLogLog with 2**14 registers has a relative standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a standard error of about 0.00015 in normalized rank.
KLL_SIZE = 8192
MERGE_SHARDS = 1024


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return approximate quantiles and the exact finite-value count ``n`` per ``by`` and column."""
    sketches = _sketch_columns(
        df,
        by,
        {name: finite_or_null_sql(name) for name in columns},
        lambda expr: f"kll_sketch_agg_double({expr}, {KLL_SIZE})",
        lambda sketch: F.kll_merge_agg_double(sketch, KLL_SIZE),
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(QUANTILES.values()))
    )
    return sketches.withColumn("estimates", F.when(F.col("n") > 0, estimates)).select(
        *by,
        "feature",
        "n",
        *[F.col("estimates")[i].alias(p) for i, p in enumerate(QUANTILES)],
    )


def estimate_cardinalities(
    df: DataFrame, by: Sequence[str], max_levels: int = MAX_LEVELS
) -> DataFrame:
    """Return exact value counts and approximate distinct counts per ``by`` and non-key column."""
    hash_exprs = {}
    for name, data_type in df.dtypes:
        if name not in by:
            value_expr = (
                finite_or_null_sql(name)
                if data_type in ("float", "double")
                else quoted(name)
            )
            hash_exprs[name] = (
                f"IF({value_expr} IS NULL, NULL, xxhash64({quoted(name)}))"
            )
    return _approx_count_distinct(df, by, hash_exprs).select(
        *by,
        "feature",
        F.col("n").alias("value_count"),
        F.col("distinct").alias("approx_unique"),
        (F.col("distinct") <= max_levels).alias("low_cardinality"),
    )


def estimate_strata_growth(
    df: DataFrame,
    base_cols: Sequence[str],
    candidate_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Estimate the number of strata for ``base_cols``, alone and with each candidate added."""
    hashed = df.withColumn("_base", F.expr(_hash_expr(base_cols)))
    hash_exprs = {
        "_base": "_base",
        **{name: _hash_expr(["_base", name]) for name in candidate_cols},
    }
    is_base = F.col("feature") == "_base"
    return (
        _approx_count_distinct(hashed, by, hash_exprs)
        .withColumn("base", within(by, F.max(F.when(is_base, F.col("distinct")))))
        .filter(~is_base)
        .select(
            *by,
            "feature",
            F.col("n").alias("row_count"),
            F.col("base").alias("approx_base_strata"),
            F.col("distinct").alias("approx_strata"),
            safe_divide("distinct", "base").alias("growth"),
        )
    )


def _approx_count_distinct(
    df: DataFrame, by: Sequence[str], hash_exprs: Mapping[str, str]
) -> DataFrame:
    sketches = _sketch_columns(
        df,
        by,
        hash_exprs,
        lambda expr: f"hll_sketch_agg({expr}, {HLL_LOG_REGISTERS})",
        F.hll_union_agg,
    )
    return sketches.withColumn("distinct", F.hll_sketch_estimate("sketch"))


def _sketch_columns(
    df: DataFrame,
    by: Sequence[str],
    exprs: Mapping[str, str],
    build_sketch: Callable[[str], str],
    merge_sketches: Callable[[Column], Column],
) -> DataFrame:
    """Return the merged ``sketch`` and non-null count ``n`` per ``by`` and named SQL expression."""
    shards = df.groupBy(*by, (F.spark_partition_id() % MERGE_SHARDS).alias("_shard"))
    group_dfs = []
    for group in split_column_groups(list(exprs)):
        states_sql = ", ".join(
            f"struct({build_sketch(exprs[name])} AS sketch, count({exprs[name]}) AS n)"
            for name in group
        )
        state_map = F.map_from_arrays(
            typed_literal(group, "array<string>"), F.expr(f"array({states_sql})")
        )
        shard_sketches = shards.agg(state_map.alias("states"))
        group_dfs.append(
            shard_sketches.select(*by, F.explode("states").alias("feature", "state"))
        )
    return (
        union_by_name(group_dfs)
        .groupBy(*by, "feature")
        .agg(
            merge_sketches(F.col("state.sketch")).alias("sketch"),
            F.sum("state.n").alias("n"),
        )
    )


def _hash_expr(columns: Sequence[str]) -> str:
    """Build a SQL hash of the columns. ``xxhash64`` skips nulls, so null flags are hashed too."""
    hash_args = [f"{name}, {name} IS NULL" for name in map(quoted, columns)]
    return f"xxhash64({', '.join(['0', *hash_args])})"

"""Exact ranks and running totals within groups of any size.

A window function processes each group in a single task, which fails when the data is skewed
toward one stratum or column. These functions use a plain window only for groups known to be
small, and otherwise split each group into ordered blocks that are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.hashing import hash_key_to_fraction
from holdfast.operators.lookup import LookupTable, null_safe_join
from holdfast.session import fits_one_task
from holdfast.sources.staging import stage

# Half-width of the band around the expected cutoff hash, in standard deviations.
_BAND_DEVIATIONS = 8


def get_first_row_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, sorted by ``order`` with ties broken by the other columns.

    Uses an aggregate, so even a heavily skewed key shuffles only one row per task.
    """
    value_cols = [name for name in frame.columns if name not in keys]
    order_cols = [item for item in order if isinstance(item, str)]
    sort_struct = F.struct(
        *order, *[name for name in value_cols if name not in order_cols]
    )
    first_rows = frame.groupBy(*keys).agg(F.min(sort_struct).alias("_first"))
    return first_rows.select(*keys, *[f"_first.{name}" for name in value_cols])


def get_max_group_size(frame: DataFrame, by: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return frame.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def with_running_totals(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    weights: Sequence[str],
    *,
    at_most: int | None = None,
    staged: bool = False,
    block: Column | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """For each weight ``w``, add its running total ``w_upto`` and its group total ``w_total``.

    Large groups are split into blocks along ``order``. A prefix sum of the block totals gives
    each block its offset, so the blocks can then be processed independently.

    Args:
        frame: Input DataFrame.
        by: Grouping columns.
        order: Sort order within a group.
        weights: Columns to accumulate.
        at_most: Known upper bound on group size, which can avoid a counting pass.
        staged: Whether ``frame`` is a scan of materialized data, and so cheap to read again.
        block: A coarse key that is non-decreasing along ``order``. Oversized blocks, or whole
            groups if no key is given, are range partitioned.
        keep: Row filter on the weight columns. It must also hold for the sums of any block that
            contains a matching row; other blocks are pruned before sorting.
    """
    spark = frame.sparkSession
    keep = F.lit(True) if keep is None else keep
    if not staged and not fits_one_task(spark, at_most):
        frame, at_most = stage(frame), None
    if at_most is None:
        at_most = get_max_group_size(frame, by)
    if fits_one_task(spark, at_most):
        return _with_window_sums(frame, by, order, weights).filter(keep)
    if block is None:
        return _with_range_partitioned_sums(frame, by, order, weights).filter(keep)

    frame = frame.withColumn("_block", block)
    offsets = _compute_block_offsets(frame, by, "_block", weights, keep)
    max_block_size = offsets.largest("_block_size")
    accumulate = (
        _with_window_sums
        if fits_one_task(spark, max_block_size)
        else _with_range_partitioned_sums
    )
    local_sums = accumulate(
        offsets.attach(frame, "inner"), [*by, "_block"], order, weights
    )
    return _add_block_offsets(local_sums, "_block", weights).filter(keep)


def _with_window_sums(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    weights: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return frame.select(
        "*",
        *[F.sum(name).over(running_window).alias(f"{name}_upto") for name in weights],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in weights],
    )


def _with_range_partitioned_sums(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    weights: Sequence[str],
) -> DataFrame:
    # Range bounds are randomly sampled, so stage the result to give both reads the same partitions.
    partitioned = frame.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = stage(partitioned)
    joined = _compute_block_offsets(
        partitioned, by, "_range", weights, F.lit(True)
    ).attach(partitioned, "inner")
    return _add_block_offsets(
        _with_window_sums(joined, [*by, "_range"], order, weights), "_range", weights
    )


def _compute_block_offsets(
    frame: DataFrame,
    by: Sequence[str],
    block: str,
    weights: Sequence[str],
    keep: Column,
) -> LookupTable:
    block_sums = frame.groupBy(*by, block).agg(
        F.count("*").alias(f"{block}_size"),
        *[F.sum(name).alias(name) for name in weights],
    )
    prefix_sums = _with_window_sums(block_sums, by, [block], weights).filter(keep)
    offsets = prefix_sums.select(
        *by,
        block,
        f"{block}_size",
        *[(F.col(f"{n}_upto") - F.col(n)).alias(f"{block}_{n}_start") for n in weights],
        *[F.col(f"{n}_total").alias(f"{block}_{n}_total") for n in weights],
    )
    return LookupTable(offsets, [*by, block])


def _add_block_offsets(
    local_sums: DataFrame, block: str, weights: Sequence[str]
) -> DataFrame:
    totals = {}
    for name in weights:
        totals[f"{name}_upto"] = F.col(f"{name}_upto") + F.col(f"{block}_{name}_start")
        totals[f"{name}_total"] = F.col(f"{block}_{name}_total")
    temp_cols = [name for name in local_sums.columns if name.startswith(block)]
    return local_sums.withColumns(totals).drop(*temp_cols)


def flag_lowest_ranked(
    units: DataFrame,
    quotas: DataFrame,
    keys: Sequence[str],
    hash_col: str,
    tiebreak_col: str,
    *,
    at_most: int | None = None,
) -> DataFrame:
    """Add ``picked``, true for exactly the ``quota`` rows with the lowest hashes in each group.

    Hashes are uniformly distributed, so the cutoff almost certainly lies in a narrow band around
    the fraction ``quota / n``. Rows below the band are selected and rows above it are rejected
    without a shuffle. Only the band is ranked, and it grows with the square root of the quota.
    All three zones are counted first, so the result is exact even if the cutoff is outside the band.

    Args:
        units: Input rows. Should be materialized, as they are read more than once.
        quotas: One row per group with ``keys``, the group size ``n`` and its ``quota``.
        keys: Grouping columns.
        hash_col: Column of hashes distributed uniformly over the range of longs.
        tiebreak_col: Column that breaks ties between equal hashes.
        at_most: Known upper bound on group size. Small groups are ranked with a plain window.
    """
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(hash_col, tiebreak_col)
    )
    quota = F.col("_quota")
    quotas = quotas.select(
        *keys, F.col("n").alias("_n"), F.col("quota").alias("_quota")
    )
    if fits_one_task(units.sparkSession, at_most):
        ranked = null_safe_join(units.withColumn("_rank", rank), quotas, keys)
        return ranked.select(*units.columns, (F.col("_rank") <= quota).alias("picked"))

    expected_rank = hash_key_to_fraction(hash_col) * F.col("_n")
    margin = _BAND_DEVIATIONS * (F.sqrt(quota) + 1)
    zone = F.when(expected_rank < quota - margin, 0).when(
        expected_rank <= quota + margin, 1
    )
    zone = zone.otherwise(2)
    zone_counts = (
        LookupTable(quotas, keys)
        .attach(units, "inner")
        .groupBy(*keys, "_n", "_quota")
        .agg(F.count_if(zone < 1).alias("below"), F.count_if(zone < 2).alias("through"))
    )
    band_start = F.col("below")
    band_end = F.col("through")
    cutoff_zone = F.when(quota < band_start, 0).when(quota <= band_end, 1).otherwise(2)
    cutoffs = zone_counts.withColumns(
        {
            "_cut_zone": cutoff_zone,
            "_places": quota - F.array(F.lit(0), band_start, band_end)[cutoff_zone],
        }
    )
    joined = LookupTable(cutoffs.drop("below", "through"), keys).attach(units, "inner")
    in_cutoff_zone = zone == F.col("_cut_zone")
    unranked = joined.filter(~in_cutoff_zone).withColumn(
        "picked", zone < F.col("_cut_zone")
    )
    ranked = joined.filter(in_cutoff_zone).withColumn(
        "picked", rank <= F.col("_places")
    )
    return unranked.unionByName(ranked).select(*units.columns, "picked")

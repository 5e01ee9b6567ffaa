"""Distributed percentile bootstrap confidence intervals for campaign effects.

Sampling n of n members with replacement is equivalent to allocating the n draws to blocks of
members with a multinomial weighted by block size, then sampling within each block. Blocks can
therefore be resampled in parallel without collecting a whole group in one task, and every
replicate still has exactly the group's size.
"""

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import CONTROL, TEST
from holdfast.functions.labels import in_group
from holdfast.functions.values import safe_divide, total
from holdfast.operators.lookup import LookupTable
from holdfast.operators.reshape import combine_summaries
from holdfast.session import SHUFFLE_PARTITIONS, register_pickle_by_value
from holdfast.sources.staging import stage

register_pickle_by_value(__name__)

REPLICATES = 1000
MIN_GROUP_SIZE = 30
VALUES_PER_BLOCK = 20_000
# Above this many members per distinct value, sampling multinomial counts is faster than
# sampling individual members.
_MULTINOMIAL_MIN_RATIO = 10
_BLOCKS_PER_TASK = 100
_GROUP_KEYS = ["campaign_id", "is_test"]
_BLOCK_KEYS = [*_GROUP_KEYS, "block"]


def bootstrap_effects(
    members: DataFrame,
    confidence: float = 0.95,
    replicates: int = REPLICATES,
    seed: int = 42,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Compute each measurable campaign's effect and its bootstrap confidence interval.

    The interval is null if either group has fewer than ``MIN_GROUP_SIZE`` members.
    """
    outcome_counts = stage(
        members.where(F.col("outcome").isNotNull())
        .groupBy("campaign_id", in_group(TEST).alias("is_test"), "outcome")
        .agg(F.count("*").alias("members"))
    )
    group_stats = outcome_counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("members").alias("n"),
        F.sum(F.col("outcome") * F.col("members")).alias("outcome_sum"),
        F.ceil(F.count("*") / values_per_block).alias("blocks"),
    )
    group_lookup = LookupTable(group_stats, _GROUP_KEYS)
    block = F.pmod(F.xxhash64("outcome"), F.col("blocks")).alias("block")
    blocks_df = group_lookup.attach(outcome_counts, "inner").select(
        *_GROUP_KEYS, block, "outcome", "members"
    )

    tail = (1 - confidence) / 2
    intervals = (
        _compute_effects(_resample(blocks_df, replicates, seed), "replicate")
        .groupBy("campaign_id")
        .agg(F.percentile("effect", [tail, 1 - tail]).alias("interval"))
    )
    interval = F.when(
        F.least("control_n", "test_n") >= MIN_GROUP_SIZE, F.col("interval")
    )
    return (
        combine_summaries(
            _compute_effects(group_lookup.table), intervals, by=["campaign_id"]
        )
        .where(F.col("effect").isNotNull())
        .withColumns({"ci_low": interval[0], "ci_high": interval[1]})
        .drop("interval")
    )


def _compute_effects(partial_sums: DataFrame, *by: str) -> DataFrame:
    """Compute group sizes and the difference in means from partial ``n`` and ``outcome_sum``."""
    filters = {CONTROL: ~F.col("is_test"), TEST: F.col("is_test")}
    means = {
        group: safe_divide(total("outcome_sum", cond), total("n", cond))
        for group, cond in filters.items()
    }
    return partial_sums.groupBy("campaign_id", *by).agg(
        *[total("n", cond).alias(f"{group}_n") for group, cond in filters.items()],
        (means[TEST] - means[CONTROL]).alias("effect"),
    )


def _resample(blocks_df: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Return the number of draws ``n`` and their ``outcome_sum`` per block and replicate."""

    def allocate_draws(
        key: tuple[Any, ...], batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        # Allocate to one chunk of blocks at a time, pooling all later blocks into one category.
        blocks = pd.concat(batches).sort_values("block")
        rng = _create_rng(seed, key)
        sizes = blocks["members"].to_numpy()
        remaining = np.full(replicates, sizes.sum())
        for start in range(0, len(sizes), _BLOCKS_PER_TASK):
            end = start + _BLOCKS_PER_TASK
            probabilities = (
                np.append(sizes[end:].sum(), sizes[start:end]) / sizes[start:].sum()
            )
            remaining, *draws = rng.multinomial(remaining, probabilities).T
            yield blocks[start:end][_BLOCK_KEYS].assign(draws=draws)

    def resample_block(
        key: tuple, values: pd.DataFrame, allocation: pd.DataFrame
    ) -> pd.DataFrame:
        values = values.sort_values("outcome")
        draws = allocation["draws"].iloc[0]
        sums = _sample_sums(
            _create_rng(seed, key),
            values["outcome"].to_numpy(),
            values["members"].to_numpy(),
            draws,
        )
        columns = {"replicate": np.arange(replicates), "n": draws, "outcome_sum": sums}
        return pd.DataFrame({**dict(zip(_GROUP_KEYS, key)), **columns})

    group_schema = "campaign_id bigint, is_test boolean"
    draws_df = (
        blocks_df.groupBy(*_BLOCK_KEYS)
        .agg(F.sum("members").alias("members"))
        .groupBy(*_GROUP_KEYS)
        .applyInPandas(
            allocate_draws, f"{group_schema}, block bigint, draws array<bigint>"
        )
    )
    # Blocks are small but CPU-heavy, so set the partition count explicitly to stop AQE coalescing.
    n_partitions = int(blocks_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    values, draws = (
        df.repartition(n_partitions, *_BLOCK_KEYS).groupBy(*_BLOCK_KEYS)
        for df in (blocks_df, draws_df)
    )
    return values.cogroup(draws).applyInPandas(
        resample_block,
        f"{group_schema}, replicate bigint, n bigint, outcome_sum double",
    )


def _sample_sums(
    rng: np.random.Generator,
    values: np.ndarray,
    counts: np.ndarray,
    draws: Iterable[int],
) -> list[float]:
    size = counts.sum()
    if size > _MULTINOMIAL_MIN_RATIO * len(values):
        probabilities = counts / size
        return [(rng.multinomial(n, probabilities) * values).sum() for n in draws]
    observations = np.repeat(values, counts)
    return [observations[rng.integers(size, size=n)].sum() for n in draws]


def _create_rng(seed: int, key: tuple) -> np.random.Generator:
    """Create an independent RNG for each group or block, so task retries are deterministic."""
    return np.random.default_rng([seed, len(key), *[int(part) % 2**64 for part in key]])

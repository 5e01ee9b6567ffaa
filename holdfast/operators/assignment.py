"""Stratified assignment of subscribers to the control (holdout) and test groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import CONTROL, DEFAULT_CONFIG, TEST, HoldoutConfig
from holdfast.functions.hashing import split_hash_key, hash_key_to_unsigned
from holdfast.operators.ranking import (
    get_max_group_size,
    flag_lowest_ranked,
    with_running_totals,
)
from holdfast.sources.schemas import require_columns
from holdfast.sources.staging import stage_with_count

ASSIGNED_COLUMNS = ("experiment_group", "is_control", "split_hash")


def allocate_quotas(
    strata_sizes: DataFrame,
    share: float | Column,
    by: Sequence[str] = (),
    at_most: int | None = None,
) -> DataFrame:
    """Allocate each population's control quota to its strata by the largest remainder method.

    ``strata_sizes`` has one row per ``by`` and ``strata_key`` with the stratum size ``n``;
    ``at_most`` is an upper bound on the number of strata, if known. A population of size N has
    N * share control slots, rounded half to even. Each stratum first gets ``base_quota``, the
    floor of n * share. The remaining slots go one each to the strata with the largest remainder,
    breaking ties by largest size, then smallest key; ``quota`` includes these slots.
    """
    exact_quota = F.col("n") * share
    base_quotas = strata_sizes.withColumns(
        {
            "base_quota": F.floor(exact_quota),
            "remainder": exact_quota % 1,
            "strata": F.lit(1),
        }
    )
    ranked = with_running_totals(
        base_quotas,
        by,
        [F.desc("remainder"), F.desc("n"), F.asc("strata_key")],
        ["strata", "n", "base_quota"],
        at_most=at_most,
    )
    remaining_slots = F.rint(F.col("n_total") * share).cast("bigint") - F.col(
        "base_quota_total"
    )
    quota = F.col("base_quota") + (F.col("strata_upto") <= remaining_slots).cast(
        "bigint"
    )
    return ranked.select(*strata_sizes.columns, "base_quota", quota.alias("quota"))


def assign(
    units: DataFrame,
    config: HoldoutConfig = DEFAULT_CONFIG,
    by: Sequence[str] = (),
    id_column: str = "subs_id",
) -> DataFrame:
    """Add ``split_hash``, ``experiment_group`` and ``is_control`` to each unit.

    ``units`` has one row per ``by`` and id, and a ``strata_key``. Each ``by`` population is split
    independently: in every stratum, the ids with the lowest salted hashes fill the control quota.
    The result depends only on the set of units, never on their order or partitioning.
    """
    require_columns(units, [*by, id_column, "strata_key"], "The table to split")
    hash_key = split_hash_key(id_column, config.salt, config.hash_algorithm)
    hashed, row_count = stage_with_count(units.withColumn("_ticket", hash_key))
    max_population = get_max_group_size(hashed, by) if by else row_count

    keys = [*by, "strata_key"]
    strata_sizes = hashed.groupBy(*keys).agg(F.count("*").alias("n"))
    quotas = allocate_quotas(
        strata_sizes, config.control_share, by, at_most=max_population
    )
    flagged = flag_lowest_ranked(
        hashed, quotas, keys, "_ticket", id_column, at_most=max_population
    )
    assignment_columns = {
        "split_hash": hash_key_to_unsigned("_ticket"),
        "experiment_group": F.when(F.col("picked"), CONTROL).otherwise(TEST),
        "is_control": F.col("picked").cast("smallint"),
    }
    return flagged.withColumns(assignment_columns).drop("_ticket", "picked")


def filter_unassigned(month_slice: DataFrame) -> DataFrame:
    """Return the subscribers in the slice who have no assignment yet."""
    return month_slice.filter(F.col("existing_experiment_group").isNull())


def with_stored_groups(month_slice: DataFrame) -> DataFrame:
    """Use each subscriber's stored assignment as the current one, or null if unassigned."""
    stored_columns = {name: F.col(f"existing_{name}") for name in ASSIGNED_COLUMNS}
    return month_slice.withColumns({**stored_columns, "is_new": F.lit(False)})


def merge_assignments(month_slice: DataFrame, new_assignments: DataFrame) -> DataFrame:
    """Combine the slice's stored assignments with ``new_assignments`` for its unassigned rows.

    The two sets are disjoint, so a union is enough and no join is needed.
    """
    assigned = month_slice.filter(F.col("existing_experiment_group").isNotNull())
    return with_stored_groups(assigned).unionByName(
        new_assignments.withColumn("is_new", F.lit(True))
    )

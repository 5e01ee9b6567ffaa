"""Deterministic, exact-size sampling from groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.hashing import sample_hash_key
from holdfast.operators.lookup import LookupTable
from holdfast.operators.ranking import flag_lowest_ranked

SAMPLE_CAP = 100_000
SAMPLE_SEED = 42


def draw_sample(
    units: DataFrame,
    by: Sequence[str],
    max_per_group: int = SAMPLE_CAP,
    seed: int = SAMPLE_SEED,
    id_column: str = "subs_id",
) -> DataFrame:
    """Uniformly sample at most ``max_per_group`` ids per group, adding the original ``group_size``.

    ``units`` is a materialized table with one row per ``by`` and id. The ids with the lowest
    seeded hashes are selected, so the result does not depend on row order.
    """
    group_sizes = LookupTable(
        units.groupBy(*by).agg(F.count("*").alias("group_size")), by
    )
    max_size = group_sizes.largest("group_size")
    if max_size > max_per_group:
        quotas = group_sizes.table.withColumns(
            {
                "n": F.col("group_size"),
                "quota": F.least("group_size", F.lit(max_per_group)),
            }
        )
        hashed = units.withColumn("_ticket", sample_hash_key(id_column, seed))
        flagged = flag_lowest_ranked(
            hashed, quotas, by, "_ticket", id_column, at_most=max_size
        )
        units = flagged.filter("picked").select(*units.columns)
    return group_sizes.attach(units, "inner")

"""Reconcile the monthly run's sources and classify duplicate mart rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.buckets import with_strata
from holdfast.functions.values import first_match, total
from holdfast.operators.eligibility import get_month_end_snapshots
from holdfast.operators.lookup import LookupTable
from holdfast.operators.reshape import union_by_name

_KEYS = ["dt", "subs_id"]


def reconcile_sources(
    mart: DataFrame, snapshots: DataFrame, eligible: DataFrame
) -> DataFrame:
    """Return the most severe ``finding`` per month and id that is missing or duplicated in a source.

    Only rows with duplicate ids are compared across all mart columns.
    """
    mart_counts = mart.groupBy(*_KEYS).agg(F.count("*").alias("mart_rows"))
    duplicates = LookupTable(mart_counts.filter("mart_rows > 1"), _KEYS).attach(
        mart, "left_semi"
    )
    variant_counts = (
        with_strata(duplicates.distinct()).groupBy(*_KEYS, "strata_key").count()
    )
    snapshot_rows = get_month_end_snapshots(snapshots).select(
        *_KEYS, F.lit(1).alias("snapshot_rows")
    )

    min_count = F.count("mart_rows")
    key_stats = (
        union_by_name(
            [
                mart_counts,
                variant_counts,
                snapshot_rows,
                eligible.withColumn("eligible", F.lit(True)),
            ]
        )
        .groupBy(*_KEYS)
        .agg(
            (F.count("eligible") > 0).alias("eligible"),
            total("mart_rows").alias("mart_rows"),
            F.greatest(F.sum("count"), min_count).alias("distinct_rows"),
            F.greatest(F.count("strata_key"), min_count).alias("strata_count"),
            total("snapshot_rows").alias("snapshot_rows"),
        )
    )
    rules = [
        (F.col("mart_rows") == 0, "no_mart_row"),
        (F.col("snapshot_rows") == 0, "no_snapshot"),
        (F.col("strata_count") > 1, "strata_conflict"),
        (F.col("distinct_rows") > 1, "value_conflict"),
        (F.col("mart_rows") > 1, "exact_copies"),
    ]
    classified = key_stats.filter("eligible OR mart_rows > 0").withColumn(
        "finding", first_match(rules)
    )
    return classified.dropna(subset="finding")

"""Raking weights that align a drifted holdout with the test group's marginal segment totals.

Uses iterative proportional fitting. Members with identical segment values share a weight, so the
fit runs on aggregated *cells* (one per month and combination of levels), not on subscribers.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import CONTROL
from holdfast.functions.labels import in_group
from holdfast.functions.values import safe_divide
from holdfast.operators.balance import group_counts
from holdfast.operators.history import get_monthly_members
from holdfast.operators.lookup import LookupTable
from holdfast.operators.ranking import get_max_group_size
from holdfast.session import fits_one_task, register_pickle_by_value
from holdfast.sources.staging import stage

register_pickle_by_value(__name__)

RAKING_SEGMENTS = ("active_ind", "flag_4g", "app_user", "periodicity", "region")
RAKING_ITERATIONS = 20


def compute_raking_weights(
    mart_df: DataFrame,
    ledger_df: DataFrame,
    segments: Sequence[str] = RAKING_SEGMENTS,
    sweeps: int = RAKING_ITERATIONS,
) -> DataFrame:
    """Return each control member's monthly ``weight`` after ``sweeps`` raking iterations.

    If every month's cells fit in a single task, each month is fitted in memory. Otherwise each
    adjustment runs as a distributed aggregation and join.
    """
    members_df = stage(
        get_monthly_members(
            mart_df, ledger_df, {name: F.min(name) for name in segments}
        )
    )
    keys = ["dt", *segments]
    cells = stage(
        members_df.groupBy(*keys).agg(*group_counts(), F.lit(1.0).alias("weight"))
    )
    fits_in_memory = fits_one_task(
        mart_df.sparkSession, get_max_group_size(cells, ["dt"])
    )
    fit_fn = _fit_each_month if fits_in_memory else _fit_by_joins
    weights_lookup = LookupTable(
        fit_fn(cells, segments, sweeps).select(*keys, "weight"), keys
    )
    weighted_df = weights_lookup.attach(members_df.filter(in_group(CONTROL)), "inner")
    return weighted_df.select("dt", "subs_id", "weight")


def _fit_each_month(
    cells: DataFrame, segments: Sequence[str], sweeps: int
) -> DataFrame:
    def fit_month(table: pa.Table) -> pa.Table:
        control_counts = table["control_count"].to_numpy()
        test_counts = table["test_count"].to_numpy()
        segment_codes = [
            table[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            for name in segments
        ]
        weights = np.ones(len(table))
        for codes in segment_codes * sweeps:
            control_totals = np.bincount(codes, weights * control_counts)
            target_totals = np.bincount(codes, test_counts)
            weights *= np.divide(
                target_totals,
                control_totals,
                out=np.ones(len(control_totals)),
                where=control_totals > 0,
            )[codes]
        return table.drop_columns("weight").append_column("weight", pa.array(weights))

    return cells.groupBy("dt").applyInArrow(fit_month, cells.schema)


def _fit_by_joins(cells: DataFrame, segments: Sequence[str], sweeps: int) -> DataFrame:
    control_total = F.sum(F.col("weight") * F.col("control_count"))
    factor = F.coalesce(
        safe_divide(F.sum("test_count"), control_total), F.lit(1.0)
    ).alias("factor")
    for segment in list(segments) * sweeps:
        factors_lookup = LookupTable(
            cells.groupBy("dt", segment).agg(factor), ["dt", segment]
        )
        adjusted_df = factors_lookup.attach(cells).withColumn(
            "weight", F.col("weight") * F.col("factor")
        )
        cells = stage(adjusted_df.drop("factor"))
    return cells

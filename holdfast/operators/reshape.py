"""Reshaping between wide and long formats, and helpers for small report tables."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.session import coalesce_if_small

COLUMNS_PER_GROUP = 14
MAX_COLUMN_GROUPS = 6


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    name: str = "feature",
) -> DataFrame:
    """Unpivot ``values`` to long format, returning ``id_cols``, the entry's name and ``value``."""
    long_df = df.select(
        *id_cols, F.posexplode(F.array(*values.values())).alias("_position", "value")
    )
    return long_df.select(*id_cols, _name_at_position(values).alias(name), "value")


def aggregate_by_value(
    df: DataFrame,
    by: Sequence[str],
    values: Mapping[str, Column],
    *aggregates: Column,
    name: str = "feature",
    in_column_groups: bool = False,
) -> DataFrame:
    """Unpivot ``values`` and compute the aggregates per ``by``, entry name and ``value``.

    Partial aggregation combines equal values before the shuffle, so a heavily skewed value costs
    one row per task. Names are added afterwards to keep the grouping key small. Set
    ``in_column_groups`` when ``values`` covers many columns of a materialized table.
    """
    exploded = explode_with_position(df, values, in_column_groups)
    grouped = exploded.groupBy(*by, "_position", F.col("_value").alias("value"))
    return replace_position_with_name(grouped.agg(*aggregates), values, name)


def explode_with_position(
    df: DataFrame, values: Mapping[str, Column], in_column_groups: bool = False
) -> DataFrame:
    """Explode each row into one row per entry of ``values``, adding ``_position`` and ``_value``."""
    names = list(values)
    group_dfs = []
    for group in split_column_groups(names) if in_column_groups else [names]:
        exploded = F.posexplode(F.array(*[values[n] for n in group])).alias(
            "_index", "_value"
        )
        global_index = F.col("_index") + names.index(group[0])
        group_dfs.append(df.select("*", exploded).withColumn("_position", global_index))
    return union_by_name(group_dfs)


def replace_position_with_name(
    df: DataFrame, names: Iterable[str], name: str = "feature"
) -> DataFrame:
    """Replace the ``_position`` from :func:`explode_with_position` with the entry's name."""
    return df.withColumn(name, _name_at_position(names)).drop("_position")


def split_column_groups(names: Sequence[str]) -> list[Sequence[str]]:
    """Split a wide table's columns into a few groups, to be read by separate tasks.

    A columnar table is still read only once in total. Each task holds less state and runs
    shorter generated code, and a table with few partitions gets more parallelism.
    """
    num_groups = min(MAX_COLUMN_GROUPS, math.ceil(len(names) / COLUMNS_PER_GROUP))
    return [
        names[len(names) * k // num_groups : len(names) * (k + 1) // num_groups]
        for k in range(num_groups)
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge summaries that each have at most one row per ``by``, or exactly one without ``by``."""
    unioned = union_by_name(dfs)
    metric_cols = [name for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(
        *[F.first(n, ignorenulls=True).alias(n) for n in metric_cols]
    )


def position(*order: str | Column, by: Sequence[str] = ()) -> Column:
    """Return the 1-based row number within each ``by`` group of a report.

    Each group is processed by a single task. Use this for tables with one row per column or per
    test, or with a top-k filter, which Spark applies in every task before the shuffle.
    """
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order))


def within(by: Sequence[str], aggregate: Column) -> Column:
    """Evaluate an aggregate over a window partitioned by ``by``. For small reports only."""
    return aggregate.over(Window.partitionBy(*by))


def collect_distinct_dates(df: DataFrame, name: str) -> list[date]:
    """Return a column's distinct dates, ascending. Dates have low cardinality, so this is safe."""
    dates = coalesce_if_small(df.select(name)).dropna().distinct()
    return sorted(row[0] for row in dates.collect())


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a list or dictionary to a literal column of the given SQL type."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )


def materialize_as_literal(report: DataFrame) -> tuple[DataFrame, list[dict]]:
    """Collect a small report once; return a :func:`create_literal_df` copy and the collected rows."""
    rows = [row.asDict() for row in report.collect()]
    schema = ", ".join(f"{name} {data_type}" for name, data_type in report.dtypes)
    return create_literal_df(report.sparkSession, rows, schema), rows


def _name_at_position(names: Iterable[str]) -> Column:
    return typed_literal(list(names), "array<string>")[F.col("_position")]

"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are read more than once are materialized there as Parquet. Unlike a cache, the copy
survives executor loss. It also truncates the lineage, enables column pruning in later steps, and
gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from holdfast.session import fits_one_task, is_local, overridden
from holdfast.sources.files import resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SCOPE = "spark.holdfast.scratchScope"
_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured on a cluster. Local sessions fall back to Spark's warehouse directory.
    """
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/holdfast.scratch"


def get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's subfolder of the shared folder. It is deleted on exit."""
    shared_folder = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        path = f"{shared_folder}/holdfast-{uuid.uuid4().hex}"
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders.setdefault(key, path)
    return _application_folders[key]


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the enclosing :func:`scratch_scope` or application ends."""
    folder = spark.conf.get(_SCOPE, None) or get_application_folder(spark)
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


def stage(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``frame`` to a scratch path and return a DataFrame that reads the result."""
    spark = frame.sparkSession
    path = make_scratch_path(spark, "stage")
    frame.write.partitionBy(*partition_by).parquet(path)
    staged_df = spark.read.schema(frame.schema).parquet(path)
    return staged_df.select(*frame.columns) if partition_by else staged_df


class StagedTable(NamedTuple):
    """A materialized table and its row count."""

    table: DataFrame
    rows: int

    @classmethod
    def of(cls, df: DataFrame, row_count: int) -> StagedTable:
        """Wrap ``df``, coalescing it to one partition to avoid shuffles if it fits in one task."""
        return cls(
            df.coalesce(1) if fits_one_task(df.sparkSession, row_count) else df,
            row_count,
        )


def stage_with_count(frame: DataFrame) -> StagedTable:
    """Materialize ``frame`` like :func:`stage`, counting the rows during the write."""
    observation = Observation()
    staged_df = stage(frame.observe(observation, F.count(F.lit(1)).alias("rows")))
    return StagedTable.of(staged_df, observation.get["rows"])


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write tables staged inside the block to a temporary folder, and delete it on exit.

    DataFrames built inside the block must not be used after it. The scope is session-wide, so
    unrelated concurrent work needs a separate session.
    """
    path = f"{get_shared_folder(spark)}/holdfast-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        with overridden(spark, {_SCOPE: path}):
            yield
    finally:
        fs.delete(hadoop_path, True)

"""SparkSession setup, configurable size limits and concurrent execution of actions."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
TASK_ROWS = "spark.holdfast.taskRows"
BROADCAST_BYTES = "spark.holdfast.broadcastBytes"
DEFAULT_LIMITS = {TASK_ROWS: 50_000, BROADCAST_BYTES: 32 * 1024 * 1024}
# Estimated size of one row of a narrow table in a Parquet file.
_STORED_ROW_BYTES = 20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs run many similar plans; these three settings reduce planning and codegen time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each job runs in its own application, so isolation is unnecessary. With a class loader per
    # session, executors would resolve classes over the network whenever they compile a plan.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the full plan description for its listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Every sort and aggregation in a task allocates a full memory page, by default up to 64 MiB.
    "spark.buffer.pageSize": "4m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The library also works with any session."""
    builder = SparkSession.builder.appName("holdfast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fits_one_task(spark: SparkSession, row_count: int | None) -> bool:
    """Return whether ``row_count`` rows can be sorted in one task, or False if it is unknown."""
    return row_count is not None and row_count <= _get_limit(spark, TASK_ROWS)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small file-backed DataFrame to one partition so aggregations avoid a shuffle."""
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_small = fits_one_task(df.sparkSession, size_in_bytes // _STORED_ROW_BYTES)
    return df.coalesce(1) if is_small else df


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return _get_limit(spark, BROADCAST_BYTES)


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return size_in_bytes <= get_broadcast_threshold(spark)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so small ones don't underutilize the cluster."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = {
            name: pool.submit(make_inheritable(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _get_limit(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(DEFAULT_LIMITS[key])))

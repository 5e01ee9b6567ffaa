"""Parquet, CSV and JSON outputs on any file system that Spark can reach.

Each writer takes a folder and a name, and returns the output path. An output becomes visible only
once it is complete, and a rerun replaces it. Previous outputs are never deleted automatically:
they are archived under ``_replaced``, which Parquet readers ignore, until removed manually.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from holdfast.session import run_concurrently

ARCHIVE_FOLDER = "_replaced"
STAGING_FOLDER = "_incoming"

# RFC 4180 quoting with no trimming, so that notes keep their commas, quotes and line breaks.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class JobOutput(NamedTuple):
    """A job's main table and the paths of all its outputs."""

    table: DataFrame
    paths: dict[str, str]


class OutputFolder:
    """A folder that publishes entries atomically and tracks which ones this instance wrote."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._own: set[str] = set()

    def entries(self, subfolder: str = "") -> list[str]:
        """List the entry names in the folder, or in one of its subfolders."""
        return entries(self.spark, f"{self.path}/{subfolder}")

    def publish(self, writer: DataFrameWriter, entry: str) -> None:
        """Write Parquet files to a staging path, then atomically rename it to a new entry."""
        staging_path = make_staging_path(self.path)
        writer.parquet(staging_path)
        move(self.spark, staging_path, f"{self.path}/{entry}")
        self._own.add(entry)

    def move(self, source: str, target: str, *, keep_own: bool = False) -> None:
        """Rename an entry.

        With ``keep_own``, a path moved out of an entry that this instance wrote is also tracked
        as written by this instance.
        """
        move(self.spark, f"{self.path}/{source}", f"{self.path}/{target}")
        if keep_own and any(source.startswith(f"{entry}/") for entry in self._own):
            self._own.add(target)

    def retire(self, entry: str) -> None:
        """Delete an entry if this instance wrote it; otherwise archive it."""
        if entry in self._own:
            self._own.remove(entry)
            fs, hadoop_path = resolve_hadoop_path(self.spark, f"{self.path}/{entry}")
            fs.delete(hadoop_path, True)
        else:
            archive_entry(self.spark, self.path, entry)


def write_parquet(
    frame: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write a table as Snappy-compressed Parquet."""
    return _write(
        frame,
        folder,
        name,
        "parquet",
        compression="snappy",
        partitionBy=[*partition_by],
    )


def write_csv(frame: DataFrame, folder: str, name: str) -> str:
    """Write a report as CSV with a header."""
    return _write(frame, folder, name, "csv", **CSV_OPTIONS)


def write_json(frame: DataFrame, folder: str, name: str) -> str:
    """Write a report as JSON Lines, including null fields."""
    return _write(frame, folder, name, "json", ignoreNullFields="false")


def write_reports(
    folder: str,
    as_csv: Mapping[str, DataFrame],
    as_json: Mapping[str, DataFrame] | None = None,
) -> dict[str, str]:
    """Write several named reports concurrently and return their paths."""
    as_json = as_json or {}
    tasks = {
        name: partial(write_json, df, folder, name) for name, df in as_json.items()
    }
    tasks |= {name: partial(write_csv, df, folder, name) for name, df in as_csv.items()}
    return run_concurrently(
        [*as_csv.values(), *as_json.values()][0].sparkSession, tasks
    )


def _write(
    frame: DataFrame, folder: str, name: str, file_format: str, **options: object
) -> str:
    spark = frame.sparkSession
    entry = f"{name}.{file_format}"
    staging_path = make_staging_path(folder)
    frame.write.save(staging_path, file_format, **options)
    archive_entry(spark, folder, entry)
    move(spark, staging_path, f"{folder}/{entry}")
    return f"{folder}/{entry}"


def write_text(spark: SparkSession, text: str, folder: str, name: str) -> None:
    """Atomically write a short string to a new file."""
    staging_path = make_staging_path(folder)
    fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, staging_path, f"{folder}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def make_staging_path(folder: str) -> str:
    """Return a unique path in ``folder`` for in-progress writes, which readers ignore."""
    return f"{folder}/{STAGING_FOLDER}/{uuid.uuid4().hex}"


def archive_entry(spark: SparkSession, folder: str, entry: str) -> None:
    """Move an entry of ``folder``, if it exists, to a timestamped archive folder."""
    if exists(spark, f"{folder}/{entry}"):
        timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
        move(
            spark, f"{folder}/{entry}", f"{folder}/{ARCHIVE_FOLDER}/{timestamp}/{entry}"
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that doesn't exist yet."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

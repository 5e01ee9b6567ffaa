"""Test helpers for comparing results and querying the same tables with Spark and DuckDB."""

import csv
import json
import math
from collections import defaultdict
from contextlib import contextmanager
from operator import itemgetter
from pathlib import Path
from unittest.mock import DEFAULT, patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources import files
from holdfast.sources.warehouse import TABLES, FolderWarehouse

# Output schemas that each query's consumers depend on. Every query run is validated against them.
RESULT_SCHEMAS = json.loads(Path(__file__).with_name("result_schemas.json").read_text())


class Tables:
    """A directory of warehouse tables that can be queried with Spark or DuckDB."""

    def __init__(self, spark, directory):
        self.spark = spark
        self.folder = directory
        self.warehouse = FolderWarehouse(spark, str(directory))
        self._started = {}
        self._duck = duckdb.connect()
        for name in TABLES:
            self._duck.sql(
                f"CREATE TABLE {name} AS SELECT * FROM '{directory}/{name}.parquet'"
            )

    def start(self, query, pool):
        """Submit a query before its test runs. On small tables, one query leaves most cores idle."""
        self._started[query] = pool.submit(self._answer, query)

    def run(self, query):
        future = self._started.pop(query, None)
        return future.result() if future else self._answer(query)

    def _answer(self, query):
        result = query(self.spark, str(self.folder))
        assert ", ".join(map(" ".join, result.dtypes)) == RESULT_SCHEMAS[query.__name__]
        return collect_records(result)

    def sql(self, statement):
        result = self._duck.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(df):
    """Collect a DataFrame as a list of dictionaries."""
    return [row.asDict() for row in df.collect()]


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, or from scalars if the schema has one column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [
        dict(zip(arrow_schema.names, row if len(arrow_schema) > 1 else [row]))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema), schema)


def evaluate(spark, schema, rows, expression):
    """Evaluate a column expression on each row and return the values in input order."""
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def read_csv(path):
    """Read the rows of a saved CSV report with the standard library parser."""
    rows = []
    for part_file in sorted(Path(path).glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json(path):
    """Read the rows of a saved JSON report."""
    part_files = sorted(Path(path).glob("part-*.json"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


@contextmanager
def stopping_after(moves):
    """Simulate a crash after ``moves`` directory moves and assert that it interrupts the block."""
    with patch.object(files, "move", wraps=files.move) as mock_move, pytest.raises(
        InterruptedError
    ):
        mock_move.side_effect = [DEFAULT] * moves + [InterruptedError]
        yield


def count_crash_points(action):
    """Run ``action`` and count the points at which :func:`stopping_after` can inject a crash."""
    with patch.object(files, "move", wraps=files.move) as mock_move:
        action()
    return mock_move.call_count


def only(rows, *columns):
    """Project each row onto the given columns."""
    return [{column: row[column] for column in columns} for row in rows]


def group_rows(rows, *columns):
    """Group rows by the given columns into a mapping from key to list of rows."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*columns)(row)].append(row)
    return groups


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, counting duplicates and applying a float tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _values_match(actual_row[c], expected_row[c], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sort_key(row):
    values = [row[column] for column in sorted(row)]
    non_float_key = ["" if isinstance(value, float) else str(value) for value in values]
    return non_float_key, [
        math.inf if math.isnan(v) else v for v in values if isinstance(v, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected

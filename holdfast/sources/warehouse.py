"""Access to warehouse tables stored in files, a catalog or a JDBC database."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.files import is_file, qualify_path, stream_parquet
from holdfast.sources.ledger import Ledger
from holdfast.sources.schemas import ASSIGNMENTS_SCHEMA, STREAM_SCHEMAS

TABLES = (
    "monthly_mart",
    "subscription_snapshots",
    "subscription_packages",
    "carrier_numbers",
    "assignment_ledger",
    "mart_extract",
    "campaigns",
    "campaign_audiences",
    "campaign_contacts",
    "field_policy",
    "field_requests",
)
SQL_FOLDER = Path(__file__).resolve().parent.parent / "sql"
CATALOG_PREFIX = "catalog:"

# Matches one SQL token: filler that may trail a statement (whitespace, a semicolon or a comment),
# quoted text, or any other single character.
_SQL_TOKEN_PATTERN = re.compile(
    r"""(?P<filler>\s|;|--[^\n]*|/\*.*?\*/)|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|.""",
    re.S,
)


class Warehouse(ABC):
    """Input tables by name, e.g. ``warehouse["monthly_mart"]``, with lower-case column names."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Read one table from the underlying store."""

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = lower_case_columns(self._open(name))
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream. Only file-based tables support this."""
        raise ValueError(
            f"{name} can be followed only in a warehouse that is a folder of files"
        )

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run a query over the warehouse tables, binding its ``:name`` parameters as values.

        The tables are exposed as CTEs, so the session's existing views are unaffected.
        """
        tables = {
            name: self[name]
            for name in TABLES
            if re.search(rf"(?i)\b{name}\b", statement)
        }
        if tables:
            ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
            body = (
                _strip_statement_terminator(statement)
                .replace("{", "{{")
                .replace("}", "}}")
            )
            statement = f"WITH {ctes} (\n{body}\n)"
        return self.spark.sql(statement, args=parameters, **tables)

    def sql_file(self, path: str | Path, /, **parameters: object) -> DataFrame:
        """Run the statement stored in a file; see :meth:`sql`."""
        return self.sql(Path(path).read_text(encoding="utf-8"), **parameters)


class FolderWarehouse(Warehouse):
    """Tables kept as ``<folder>/<name>.parquet``, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def _open(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream, using its declared schema."""
        path = f"{self.folder}/{name}.parquet"
        if is_file(self.spark, path):
            # The file source only accepts folders and globs, so use a glob matching just this file.
            path = f"{self.folder}/{{{name}.parquet}}"
        return stream_parquet(self.spark, path, STREAM_SCHEMAS[name], files_per_batch)


class CatalogWarehouse(Warehouse):
    """Tables of one database in the session's catalog."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        super().__init__(spark)
        self.database = database

    def _open(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def register(self, name: str, path: str) -> DataFrame:
        """Create an external Parquet table at ``path``, or update an existing table's location."""
        table = f"{self.database}.{name}"
        location = qualify_path(self.spark, path)
        if self.spark.catalog.tableExists(table):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {{location}}", location=location
            )
            self.spark.catalog.refreshTable(table)
        else:
            self.spark.catalog.createTable(table, location, "parquet")
        self._opened.pop(name, None)
        return self[name]


class JdbcWarehouse(Warehouse):
    """Tables of an external database, read with predicate pushdown and column pruning.

    ``slices`` maps each table to SQL predicates that together cover every row exactly once.
    Each predicate defines one partition. There is no default, so that a large table is never
    read through a single connection by accident; pass ``["1 = 1"]`` for a small table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        slices: Mapping[str, Sequence[str]],
        properties: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark)
        self.url = url
        self.slices = slices
        self.properties = dict(properties or {})

    def _open(self, name: str) -> DataFrame:
        if not self.slices.get(name):
            raise ValueError(f"No slices are configured for table {name}")
        return self.spark.read.jdbc(
            self.url,
            name,
            predicates=list(self.slices[name]),
            properties=self.properties,
        )


class WarehouseWithLedger(Warehouse):
    """A wrapper around another warehouse that reads ``assignment_ledger`` from a stored ledger."""

    def __init__(self, tables: Warehouse, ledger: Ledger) -> None:
        super().__init__(tables.spark)
        self._tables = tables
        self._ledger = ledger
        self._columns = StructType.fromDDL(ASSIGNMENTS_SCHEMA).names

    def _open(self, name: str) -> DataFrame:
        if name == "assignment_ledger":
            return self._ledger.read().select(*self._columns)
        return self._tables[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the stored ledger, or a table from the wrapped warehouse."""
        if name == "assignment_ledger":
            return self._ledger.stream(files_per_batch).select(*self._columns)
        return self._tables.stream(name, files_per_batch)


def open_warehouse(spark: SparkSession, location: str | Warehouse) -> Warehouse:
    """Open a warehouse from a folder or ``catalog:<database>``. Instances are returned as is."""
    if isinstance(location, Warehouse):
        return location
    if str(location).startswith(CATALOG_PREFIX):
        return CatalogWarehouse(spark, location.removeprefix(CATALOG_PREFIX))
    return FolderWarehouse(spark, location)


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename columns to lower case; warehouses often export them in upper case."""
    lower_names = [name.lower() for name in df.columns]
    return df if lower_names == df.columns else df.toDF(*lower_names)


def _strip_statement_terminator(statement: str) -> str:
    """Strip trailing semicolons, comments and whitespace from a statement."""
    ends = [
        token.end()
        for token in _SQL_TOKEN_PATTERN.finditer(statement)
        if not token["filler"]
    ]
    return statement[: max(ends, default=0)]

"""Fixtures that expose the shared test corpus to Spark and DuckDB."""

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    """Return a function that runs DuckDB SQL on the corpus tables and returns rows as dicts."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")

    def run_query(statement):
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    return run_query

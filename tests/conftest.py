"""Shared fixtures for Spark sessions and test warehouses."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from holdfast.queries.catalog import QUERIES
from holdfast.session import BROADCAST_BYTES, TASK_ROWS, build_session
from holdfast.sources.staging import scratch_scope
from tests.messy import write_empty_warehouse, write_messy_warehouse
from tests.support import Tables

DERIVED_TABLES = {"messy": write_messy_warehouse, "empty": write_empty_warehouse}
DEFAULT_TABLES = ("sf0.01", "messy:large")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the queries on this folder of TEST_DATA_DIR, on 'messy' or on 'empty'; add "
        f"':large' to run them as on huge tables (default: {' and '.join(DEFAULT_TABLES)})",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", None) or DEFAULT_TABLES
        metafunc.parametrize("tables", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Skip the slower C2 JIT compiler, which does not benefit thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Yield a session that forces the large-table code paths and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS, "3")
    session.conf.set(BROADCAST_BYTES, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    with scratch_scope(session):
        yield session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request):
    """Run a test against both the small-table and the large-table code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tables(request, data_root, tmp_path_factory):
    name, _, size = request.param.partition(":")
    data_dir = data_root / name
    if name in DERIVED_TABLES:
        data_dir = tmp_path_factory.mktemp(name)
        DERIVED_TABLES[name](data_root / "sf0.001", data_dir)
    dataset = Tables(
        request.getfixturevalue("large_spark" if size else "spark"), data_dir
    )
    test_names = [
        item.name for item in request.session.items if "tables" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    for query_name, query in QUERIES.items():
        if any(query_name in test_name for test_name in test_names):
            dataset.start(query, pool)
    yield dataset
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def small_tables(spark, data_root):
    return Tables(spark, data_root / "sf0.001")

"""Shared fixtures: one Spark session, a fresh warehouse, and three sets of input tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from roomtide.session import build_session
from roomtide.storage.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import QueryResult


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Limit JIT compilation: its overhead outweighs the gain for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def run_ahead(request, spark, data_dir):
    """Yield a function that submits the queries for this module's selected tests to a thread pool.

    Planning dominates query time on tiny tables, so several concurrent queries take as long as one.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [
        item.callspec.params.get("name")
        for item in module_items
        if hasattr(item, "callspec")
    ]

    def run_query(query):
        result_df = query(spark, data_dir)
        return QueryResult(result_df.columns, result_df.collect())

    pool = ThreadPoolExecutor(4)
    yield lambda queries: {
        name: pool.submit(run_query, query)
        for name, query in queries.items()
        if name in query_names
    }
    pool.shutdown(cancel_futures=True)

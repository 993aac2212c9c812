"""Compare each catalog query with its reference SQL, where available."""

import pytest

from roomtide.queries.catalog import QUERIES, get_query_sql
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def running(run_ahead):
    return run_ahead(QUERIES)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_reference_sql(running, data_dir, name):
    assert_matches_sql(running[name].result(), get_query_sql(name), data_dir)

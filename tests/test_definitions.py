"""Every query that can be expressed in SQL must match its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daybook.catalogue import discover_queries
from tests.support import connect_duckdb, collect_sorted

QUERIES = discover_queries()


@pytest.fixture(scope="module", params=["awkward", "small_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def query_runs(request, spark, folder):
    """Run the selected queries concurrently, since no single query saturates the cores."""

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return result_df.columns, collect_sorted(result_df)

    selected_tests = (
        item for item in request.session.items if "query_runs" in item.fixturenames
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())

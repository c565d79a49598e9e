import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from reachpoint.queries.catalog import all_queries
from reachpoint.scale.lineage import materialize
from tests.tables import TableStore


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables", None) or ["made-up", "sf0.01"]
        metafunc.parametrize("tables", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def tables(request) -> TableStore:
    if request.param == "made-up":
        return request.getfixturevalue("made_up_tables")
    return TableStore(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def side_by_side(spark):
    """Return a runner that executes queries concurrently, since each uses only a few cores.

    Each query gets its own Spark session. The runner returns a function that looks up a
    query's result, running the query on demand if it was not submitted up front.
    """

    def run_concurrently(queries, data_dir, settings=()):
        def run_query(query):
            session = spark.newSession()
            for name, value in dict(settings).items():
                session.conf.set(name, value)
            return materialize(query(session, data_dir))

        with ThreadPoolExecutor(max_workers=4) as pool:
            futures = {query: pool.submit(run_query, query) for query in queries}
        return lambda query: (
            futures[query].result() if query in futures else run_query(query)
        )

    return run_concurrently


@pytest.fixture(scope="session")
def result(request, side_by_side, tables):
    """Return a function that maps a query to its result on `tables`.

    All results are precomputed unless only a few tests are selected.
    """
    queries = all_queries().values()
    n_tests = sum("result" in test.fixturenames for test in request.session.items)
    return side_by_side(queries if 2 * n_tests > len(queries) else [], tables.folder)

import pytest

from reachpoint.session import get_session
from tests.odd_tables import write_edge_case_tables
from tests.tables import TableStore


@pytest.fixture(scope="session")
def spark(pytestconfig):
    overrides = dict(
        pair.split("=", 1) for pair in pytestconfig.getoption("conf", None) or []
    )
    session = get_session(
        "reachpoint-tests",
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # With thousands of tiny jobs, plan descriptions and UI history would dominate runtime.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to verify that results do not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            **overrides,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def made_up_tables(tmp_path_factory) -> TableStore:
    folder = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(folder)
    return TableStore(folder)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="run the query tests on this folder under TEST_DATA_DIR; may be repeated",
    )
    parser.addoption("--conf", action="append", help="a Spark setting as key=value")

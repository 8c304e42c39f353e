"""Shared fixtures for the Spark session, test data directories and end-to-end query results."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from indicator_mart.operators import ordering
from tests.support.odd_tables import write_edge_case_tables, write_tables
from tests.support.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session", autouse=True)
def small_blocks():
    """Split even small inputs into several blocks, so that every test exercises block boundaries."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MIN_BLOCK_ROWS", 10)
        patch.setattr(ordering, "MAX_BLOCK_ROWS", 10)
        patch.setattr(ordering, "MAX_BLOCKS", 32)
        yield


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    return {
        "given": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
        "larger": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def data_dir(data_dirs, data):
    return data_dirs[data]


@pytest.fixture(scope="session")
def outcomes(request, spark, data_dirs):
    """Run the queries of all selected tests concurrently, since a single query barely uses one core."""

    def run_query(query, data):
        return query(spark, data_dirs[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    unique_cases = dict.fromkeys((case["query"], case["data"]) for case in cases)
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        return {case: pool.submit(run_query, *case) for case in unique_cases}


@pytest.fixture
def result(outcomes, query, data):
    """Return the result of running the test's ``query`` on its ``data``, as an Arrow table."""
    return outcomes[query, data].result()

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlake.sources.lake import lake_table
from cartlake.sources.warehouse import Warehouse
from tests.exports import write_edge_case_export, write_empty_export
from tests.support import create_local_session

_MAX_CONCURRENT_QUERIES = 5

_query_results = {}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("session"))


class Exports(dict):
    """Map export names to directories. Sample data paths are resolved lazily, only for tests that use them."""

    def __missing__(self, name: str) -> str:
        return os.path.join(
            os.environ["TEST_DATA_DIR"], {"shop": "sf0.01", "large": "sf0.1"}[name]
        )


@pytest.fixture(scope="session")
def exports(tmp_path_factory):
    return Exports(
        awkward=write_edge_case_export(tmp_path_factory.mktemp("awkward")),
        empty=write_empty_export(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(params=["shop", "awkward", "empty"])
def data(request):
    """Return the name of the export to test against. Parametrize `data` to override the defaults."""
    return request.param


@pytest.fixture
def export(exports, data):
    return exports[data]


@pytest.fixture(scope="session")
def answers(request, spark, exports):
    """Run the selected tests' queries once per export, concurrently because small queries leave cores idle."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if "answer" in item.fixturenames
    )
    cases = dict.fromkeys((params["query"], params["data"]) for params in test_params)

    def run_query(query, data):
        return query(spark.newSession(), exports[data]).toArrow()

    with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:
        _query_results.update(
            {
                case: pool.submit(run_query, *case)
                for case in cases
                if case not in _query_results
            }
        )
    return _query_results


@pytest.fixture
def answer(answers, query, data):
    """Return the result of the test's `query` on its export as an Arrow table."""
    return answers[query, data].result()


@pytest.fixture
def lake(spark, tmp_path):
    return lake_table(spark, tmp_path / "lake")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, tmp_path / "warehouse")

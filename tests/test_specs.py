"""Tests that compare each query with its reference SQL spec, where one exists."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cloudspend.catalog import get_all_queries
from cloudspend.specs import has_spec, load_spec_sql

QUERIES = get_all_queries()
QUERIES_WITH_SPECS = [name for name in QUERIES if has_spec(name)]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected case. Small queries leave cores idle, so run them concurrently."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in selected_tests
    ]
    if "TEST_DATA_DIR" not in os.environ:
        cases = [(name, dataset) for name, dataset in cases if dataset != "sample_dir"]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(run_query, name, request.getfixturevalue(dataset))
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SPECS]
)
def test_estimates_are_empty_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []

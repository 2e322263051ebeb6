"""Compare each query with its reference DuckDB SQL statement.

A query on small tables leaves most cores idle, so the checks for a dataset run concurrently,
each in its own Spark session, and every test waits for the result of its own check.
"""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from baudbook.catalog import discover_queries, load_sql_statements
from baudbook.session import temporary_settings
from tests.builders import LARGE_DATA_SETTINGS
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
STATEMENTS = load_sql_statements()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & STATEMENTS.keys())

# These queries publish the same global temp views, so they must not run concurrently.
LOCKS = dict.fromkeys(["analysis_run", "enriched_view_sql"], threading.Lock())


@pytest.fixture(scope="class")
def outcomes(request, spark):
    """Submit the test class's `check` for each selected test and yield futures by query name."""
    data_dir = request.getfixturevalue(request.cls.collection)

    def run_check(name):
        with LOCKS.get(name, nullcontext()):
            request.cls.check(spark.newSession(), data_dir, name)

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_check, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


class TestSampleTables:
    collection = "sample_dir"

    @staticmethod
    def check(spark, data_dir, name):
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


class TestAwkwardTables:
    collection = "awkward_dir"

    @staticmethod
    def check(spark, data_dir, name):
        with temporary_settings(spark, LARGE_DATA_SETTINGS):
            assert_matches_sql(
                QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir
            )

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql_with_large_data_settings(self, outcomes, name):
        outcomes[name].result()


class TestEmptyTables:
    collection = "empty_dir"

    @staticmethod
    def check(spark, data_dir, name):
        assert QUERIES[name](spark, data_dir).collect() == []

    @pytest.mark.parametrize("name", sorted(QUERIES))
    def test_query_returns_no_rows(self, outcomes, name):
        outcomes[name].result()

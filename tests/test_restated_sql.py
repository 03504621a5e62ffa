"""Check each exact query's rows, column names and types against independent reference SQL.

Queries run concurrently because Spark scheduling overhead dominates on small tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from keyloom.plans.registry import all_queries, get_reference_sql
from keyloom.runtime import setting
from tests.support import assert_rows, run_duckdb

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]
ORDERED_QUERIES = {
    "distinct_death_dates",
    "unemployment_high_years",
    "unemployment_rates",
    "unemployment_records",
    "weather_monthly_means",
}


@pytest.fixture(scope="class")
def results(request, spark):
    """Submit the queries selected in the requesting class and yield their futures by name."""
    data_dir = request.getfixturevalue(request.cls.tables)
    tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in tests]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", request.cls.broadcast_limit
    ):
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def assert_matches_sql(actual, name, data_dir):
    expected = run_duckdb(data_dir, get_reference_sql(QUERIES[name]))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected, ordered=name in ORDERED_QUERIES)


class TestSampleTables:
    tables, broadcast_limit = "sample_dir", "10MB"

    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_matches_sql(self, results, sample_dir, name):
        assert_matches_sql(results[name].result(), name, sample_dir)


class TestEdgeCaseTablesWithoutAutoBroadcast:
    tables, broadcast_limit = "awkward_dir", "-1"

    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_matches_sql(self, results, awkward_dir, name):
        assert_matches_sql(results[name].result(), name, awkward_dir)


class TestEmptyTables:
    tables, broadcast_limit = "empty_dir", "10MB"

    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_matches_sql(self, results, empty_dir, name):
        assert_matches_sql(results[name].result(), name, empty_dir)

    @pytest.mark.parametrize(
        "name", sorted(QUERIES.keys() - QUERIES_WITH_REFERENCE_SQL)
    )
    def test_approximate_and_ml_queries_return_no_rows(self, results, name):
        assert_rows(results[name].result(), [])

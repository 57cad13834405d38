"""Check that every query with reference SQL matches DuckDB's result on the sample archive."""

import pytest

from reelspark.plans.index import all_queries
from tests.support import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(spark, data_dir, run_ahead):
    return run_ahead(spark, str(data_dir / "sf0.01"), "test_query_matches_its_sql")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(results, data_dir, name):
    assert_matches_sql(
        results[name].result(),
        get_reference_sql(QUERIES_WITH_SQL[name]),
        data_dir / "sf0.01",
    )

"""Check every query that has a SQL reference against it, including on edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from canvass.queries import sql
from canvass.queries.directory import all_queries
from tests.comparison import assert_same_rows, run_duckdb_query

QUERIES = all_queries()


def check(name, spark, data_dir):
    expected = run_duckdb_query(data_dir, sql.build_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir):
    """Check the selected queries concurrently, since one small query leaves most cores idle."""
    selected_tests = [
        test for test in request.session.items if "outcomes" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, name, spark, awkward_dir) for name in query_names
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql.names()])
def test_query_matches_sql(name, outcomes):
    outcomes[name].result()

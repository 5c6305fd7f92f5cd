"""Compare each query with its reference SQL on realistic, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from vacanta.queries import catalogue
from vacanta.queries.sql import has_statement

QUERIES = catalogue()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


def check_query(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, name, data_dir)


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected checks concurrently, since small queries leave most cores idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            check_query, spark, name, request.getfixturevalue(tables)
        )
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(checks, tables, name):
    checks[name, tables].result()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []

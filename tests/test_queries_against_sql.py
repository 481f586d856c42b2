"""Compare each query that has reference SQL with DuckDB, on stored, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyweave.catalog import all_queries
from tests.comparison import assert_matches_sql, get_reference_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since each one leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        query = QUERIES[name]
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)

    selected = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["stored_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()

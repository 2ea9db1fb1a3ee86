"""Compare each named query with its reference SQL, where available, on the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fareloom.plans.catalog import named_queries
from tests.support import assert_same_rows, run_sql, sql_of


@pytest.fixture(scope="module")
def folders(small, awkward):
    return {"small": small.folder, "awkward": awkward.folder}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since a single query is too small to use all cores."""

    def run_query(query, tables):
        return query(spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize(
    "query",
    list(filter(sql_of, named_queries().values())),
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(results, folders, query, tables):
    expected = run_sql(sql_of(query), folders[tables])
    assert expected.num_rows or tables == "small"
    assert_same_rows(results[query, tables].result(), expected)

"""Run every built-in query and compare it with its reference SQL, if it has any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stepledger.queries.index import all_queries, get_reference_sql
from tests.support import assert_same_rows, sorted_rows, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
# Columns passed through from the input, which may contain nulls.
NULLABLE_INPUTS = ["chart_id", "level", "form_level", "date_added", "points"]


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Queries run concurrently because each mostly waits on Spark."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(folders[tables], get_reference_sql(QUERIES[name]))
    actual = results[name, tables].result()

    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(sorted_rows(actual), sorted_rows(expected))
    assert actual.num_rows or tables == "empty"


@pytest.mark.parametrize("tables", ["tiny", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_handle_sparse_and_edge_case_data(results, name, tables):
    actual = results[name, tables].result()

    assert not actual.num_rows or tables != "empty"
    computed_pdf = actual.to_pandas().drop(columns=NULLABLE_INPUTS, errors="ignore")
    assert not computed_pdf.isna().any(axis=None)

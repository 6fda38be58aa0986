"""Compare every query that has reference SQL against DuckDB on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linepulse.crosscheck import has_sql
from linepulse.queries import QUERIES
from tests.support import assert_same_rows, run_reference_sql

# Queries with implementation-defined column values, mapped to the reference SQL for their remaining columns.
PARTIAL_REFERENCE_QUERIES = {
    "ingest_line_status": "accepted_status_rows",
    "ingest_line_arrivals": "accepted_arrival_rows",
    "ingest_station_disruptions": "accepted_disruption_rows",
    "line_arrivals_run": "staged_arrival_history",
    "bus_arrivals_run": "staged_bus_history",
    "compact_raw_history": "arrivals_per_date",
}
REFERENCE_QUERIES = {
    name: name for name in QUERIES if has_sql(name)
} | PARTIAL_REFERENCE_QUERIES


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""
    selected = {
        item.callspec.params["query"]: None
        for item in request.session.items
        if "results" in item.fixturenames
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_QUERIES)
def test_query_matches_reference_sql(query, data_dir, results):
    expected = run_reference_sql(REFERENCE_QUERIES[query], data_dir)
    actual = results[query].result()
    if query in PARTIAL_REFERENCE_QUERIES:
        if "id" in actual.column_names:
            assert len(actual["id"].drop_null().unique()) == actual.num_rows
        actual = actual.select(expected.column_names)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)

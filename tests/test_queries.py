"""Compare each query with its DuckDB reference SQL on the sample, edge-case and empty datasets."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from martkit import jobs
from tests.compare import assert_matches_sql

# Approximations, models and file size reports are covered by test_estimates and test_storage_reports.
QUERIES_WITHOUT_SQL = {
    "journeys.hop_percentiles_approx",
    "layout.events_sorted_layout",
    "layout.sort_order_advice",
    "layout.sort_order_search",
    "matches.matches_bucketed_load",
    "retention.active_users_approx",
    "retention.return_propensity_model",
    "website.fct_website_events_load",
}
QUERIES = {
    name: query
    for name, query in jobs.discover_queries().items()
    if name not in QUERIES_WITHOUT_SQL
}

# Map each scenario to its Spark session and data directory fixtures.
SCENARIO_FIXTURES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("cramped", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def compare(name: str, session, data_dir: str) -> None:
    query = QUERIES[name]
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    sql = getattr(sql_module, query.__name__.upper())
    assert_matches_sql(query(session, data_dir), sql, data_dir)


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    futures: dict[tuple[str, str], Future] = {}
    pool = ThreadPoolExecutor(6)
    for item in request.session.items:
        if item.function is test_query_matches_its_sql:
            name = item.callspec.params["name"]
            setting = item.callspec.params["setting"]
            fixture_values = map(request.getfixturevalue, SCENARIO_FIXTURES[setting])
            futures[name, setting] = pool.submit(compare, name, *fixture_values)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", SCENARIO_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(comparisons, name, setting):
    comparisons[name, setting].result()

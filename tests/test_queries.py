"""Test the built-in queries against their reference SQL, run by DuckDB on the same files."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.queries import catalogue, quality, reports, stations
from starloom.runtime.scratch import scratch_scope
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {name: query for name, query in catalogue().items() if query.sql}
EDGE_CASE_QUERIES = [
    *(
        name
        for name in QUERIES_WITH_SQL
        if any(
            QUERIES_WITH_SQL[name].run.__module__ == m.__name__
            for m in (quality, stations, reports)
        )
    ),
    "build_valid_warehouse",
    "daily_weather_filled",
    "delete_restrict",
    "incident_counts_as_of",
    "incident_history",
    "incident_load_diff",
    "incremental_fact_refresh",
    "neighbourhood_alias_groups",
    "sorted_incident_table",
]
CASES = [
    *((name, "sample") for name in QUERIES_WITH_SQL),
    *((name, "odd") for name in EDGE_CASE_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, large, data_root, odd_data):
    """Run the selected comparisons concurrently, since each spends most of its time waiting on small Spark jobs."""
    setups = {"sample": (spark, str(data_root / "sf0.001")), "odd": (large, odd_data)}

    def compare(name: str, data: str) -> None:
        session, data_dir = setups[data]
        with scratch_scope(session):
            result = QUERIES_WITH_SQL[name].run(session, data_dir)
            assert_matches_sql(result, data_dir, QUERIES_WITH_SQL[name].sql)
            plan = result._jdf.queryExecution().executedPlan().toString()
            assert not [
                node
                for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
                if node in plan
            ]

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()

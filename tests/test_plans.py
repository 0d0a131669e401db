"""Test physical plan properties that only matter at scale."""

import re

import pytest

from starloom.operators.joins import filter_by_keys
from starloom.plans import model
from starloom.plans.incidents import judged_reports
from starloom.plans.star import build_fact_rows
from starloom.queries.data_folder import DataFolder
from starloom.runtime.scratch import materialize
from starloom.sources.store import TableStore


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def data(spark, data_root) -> DataFolder:
    return DataFolder(spark, str(data_root / "sf0.001"))


def test_export_is_scanned_and_shuffled_once_with_map_side_deduplication(data):
    plan = get_executed_plan(judged_reports(data.reports()))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_daily_weather_scan_prunes_unused_columns(data):
    plan = get_executed_plan(data.weather())
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\].*PushedFilters: \[IsNotNull\(obs_year\)", plan
    )
    assert (
        re.sub(r"#\w+", "", scanned_columns)
        == "reading_no,obs_year,obs_month,obs_day,obs_time,temp_c,weather"
    )


def test_filter_by_keys_pushes_down_key_range(large):
    materialized = materialize(large.range(1000))
    filtered = filter_by_keys(materialized, large.range(990, 995))
    assert len(filtered.collect()) == 5
    assert "GreaterThanOrEqual(id," in get_executed_plan(filtered)


def test_fact_build_with_small_lookups_avoids_shuffle(small_warehouse):
    tables = small_warehouse.snapshot()
    assert " Exchange" not in get_executed_plan(
        build_fact_rows(model.read_staged_incidents(tables), tables, model.WAREHOUSE)
    )


def test_fact_build_with_large_lookups_avoids_window_and_single_partition(
    large, small_warehouse
):
    tables = TableStore(large, small_warehouse.location).snapshot()
    plan = get_executed_plan(
        build_fact_rows(model.read_staged_incidents(tables), tables, model.WAREHOUSE)
    )
    assert "SinglePartition" not in plan and "Window" not in plan
    assert all("_bucket" in join for join in re.findall(r"BroadcastHashJoin.*", plan))

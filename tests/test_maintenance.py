"""Test that revisions, late-arriving weather and deletes update the stored tables correctly and idempotently."""

import random
from functools import partial

import pytest

from starloom.maintenance import history
from starloom.maintenance.reconciliation import reconcile_fact
from starloom.plans import loads, model
from starloom.plans.warehouse import build_warehouse
from starloom.queries.data_folder import DataFolder
from starloom.queries.maintenance import INCIDENT_HISTORY_SQL, UPSERT_INCIDENTS_SQL
from starloom.runtime.concurrency import run_concurrently
from starloom.sources.layouts import DELETE_REQUESTS, INCIDENT_REVISIONS
from tests.samples import (
    add_row_numbers,
    make_dirty_inputs,
    make_raw_df,
    make_delete_request,
)
from tests.support import assert_matches_sql, rows_of, settings


def make_revisions_df(spark, *rows):
    return make_raw_df(
        spark, INCIDENT_REVISIONS, add_row_numbers("revision_no", list(rows))
    )


def make_delete_requests_df(spark, *pairs):
    return make_raw_df(
        spark,
        DELETE_REQUESTS,
        add_row_numbers("request_id", [make_delete_request(*pair) for pair in pairs]),
    )


def collect_table_rows(store, *extra_tables: str) -> dict:
    tables = store.snapshot()
    names = (*model.WAREHOUSE_TABLES, *extra_tables)
    return dict(
        zip(
            names,
            run_concurrently(
                store.spark, [partial(rows_of, tables.read(name)) for name in names]
            ),
        )
    )


def make_shuffled_batches(spark):
    rows = make_dirty_inputs()[INCIDENT_REVISIONS.name]
    random.Random(2).shuffle(rows)
    return [
        make_raw_df(spark, INCIDENT_REVISIONS, batch)
        for batch in (rows[:100], rows[100:], rows[50:150])
    ]


def test_history_is_independent_of_revision_order_and_batching(spark, store, odd_data):
    history.initialize_history(store, DataFolder(spark, odd_data).incidents())
    for batch in make_shuffled_batches(spark):
        history.record_revisions(store, batch)
    assert_matches_sql(store.read(history.HISTORY), odd_data, INCIDENT_HISTORY_SQL)


def test_reconciliation_classifies_missing_unknown_duplicate_and_misplaced_rows(
    spark, small_warehouse
):
    rows = [
        ("go-1", 2017, 1, 1, 7),
        *[("go-2", 2017, 1, 1, 0)] * 2,
        ("go-4", 2017, 1, 2, 9),
        (None, 2018, 1, 1, None),
    ]
    incidents = spark.createDataFrame(
        rows, "event_id string, year int, month int, day int, hood_id int"
    )
    assert rows_of(
        reconcile_fact(small_warehouse, incidents).drop("year", "month", "day")
    ) == [
        (None, None, 0, 1, "missing"),
        ("go-2", 0, 1, 2, "repeated"),
        ("go-4", 3, 1, 0, "misplaced"),
        ("go-4", 9, 0, 1, "misplaced"),
        ("go-5", 12, 1, 0, "unknown"),
    ]

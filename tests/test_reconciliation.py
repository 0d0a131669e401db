"""Reconciliation materializes only mismatches but still classifies each event using all of its rows."""

from starloom.maintenance.reconciliation import reconcile_fact
from starloom.plans import model
from starloom.sources.store import TableStore
from tests.support import rows_of, written_rows


def test_matching_keys_are_not_materialized(small_warehouse):
    incidents = small_warehouse.read(model.INCIDENTS)
    with written_rows() as row_counts:
        findings = reconcile_fact(
            small_warehouse, incidents.filter("event_id != 'go-5'")
        )
    assert rows_of(findings, "event_id", "finding") == [("go-5", "unknown")]
    assert max(row_counts) == 1


def test_event_with_another_matching_row_is_misplaced_not_missing(
    large, small_warehouse
):
    store = TableStore(large, small_warehouse.location)
    incidents = store.read(model.INCIDENTS).select(*model.NATURAL_KEYS)
    extra_incidents = large.createDataFrame(
        [("go-1", 2019, 5, 5, 7), (None, 2019, 5, 5, 7)], incidents.schema
    )
    findings = reconcile_fact(store, incidents.union(extra_incidents))
    assert rows_of(findings, "event_id", "finding") == [
        (None, "missing"),
        ("go-1", "misplaced"),
    ]

"""Tests for TableStore commit visibility, data file writes and cleanup."""

from datetime import timedelta
from pathlib import Path

import pytest

from starloom.errors import ConcurrentWriteError, SchemaError, TableNotFoundError
from starloom.runtime.concurrency import run_concurrently
from starloom.runtime.scratch import materialize, scratch_scope
from starloom.sources.store import SMALL_FOLDER_COUNT, TableStore
from tests.samples import table
from tests.support import rows_of


def list_parquet_files(store: TableStore) -> set[Path]:
    return set(Path(store.location.removeprefix("file:")).rglob("*.parquet"))


def test_commits_are_atomic_and_old_snapshots_stay_readable(spark, store):
    with store.edit() as txn:
        txn.replace("a", spark.range(1))
    old_snapshot = store.snapshot()
    with store.edit() as txn:
        txn.replace("a", txn.read("a").selectExpr("id + 1 AS other"))
        txn.append("b", spark.range(2))
        assert store.snapshot().names() == ["a"]
    reopened_store = TableStore(spark, store.location)
    assert (
        rows_of(reopened_store.read("a"), "other"),
        rows_of(reopened_store.read("b")),
    ) == ([(1,)], [(0,), (1,)])
    assert rows_of(old_snapshot.read("a"), "id") == [(0,)]


def test_rollback_removes_only_uncommitted_files(spark, store):
    with store.edit() as txn:
        txn.replace("a", spark.range(3))
    committed_files = list_parquet_files(store)
    with pytest.raises(SchemaError), store.edit() as txn:
        txn.replace("a", spark.range(9))
        txn.append("a", spark.range(1).toDF("unknown"))
    assert list_parquet_files(store) == committed_files
    assert store.read("a").count() == 3


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentWriteError), store.edit() as slow_txn:
        slow_txn.replace("slow", spark.range(1))
        with TableStore(spark, store.location).edit() as quick_txn:
            quick_txn.declare("quick", "id int")
    assert store.snapshot().names() == ["quick"]


def test_validates_table_existence_and_enforces_schema(spark, store):
    with store.edit() as txn:
        txn.declare("typed", "id int, note string")
        txn.append("typed", spark.range(1))
        with pytest.raises(SchemaError):
            txn.append("typed", spark.range(1).toDF("unknown"))
        with pytest.raises(TableNotFoundError):
            txn.read("absent")
        txn.unpublish("absent")
    assert store.read("typed").dtypes == [("id", "int"), ("note", "string")]
    assert rows_of(store.read("typed")) == [(0, None)]


@pytest.mark.parametrize("session", ["spark", "large"])
def test_merge_rewrites_only_files_containing_deleted_keys(request, session, store):
    spark = request.getfixturevalue(session)
    store = TableStore(spark, store.location)
    with store.edit() as txn:
        txn.replace("numbers", spark.range(0, 40, numPartitions=4))
    original_files = set(store.read("numbers").inputFiles())
    for deleted_key, unchanged_file_count in ((5, 3), (25, 2), (999, 2)):
        with store.edit() as txn:
            txn.merge("numbers", remove=[table(spark, "id bigint", [(deleted_key,)])])
        assert (
            len(original_files & set(store.read("numbers").inputFiles()))
            == unchanged_file_count
        )
    assert rows_of(store.read("numbers")) == [
        (row_id,) for row_id in range(40) if row_id not in (5, 25)
    ]


@pytest.mark.parametrize("objections", [[None, "odd", None], [None], ["odd"], []])
def test_rejected_rows_are_returned_instead_of_stored(spark, store, objections):
    rows = list(enumerate(objections))
    with store.edit() as txn:
        rejected_df = txn.replace_unless(
            "kept", table(spark, "id int, objection string", rows), "objection"
        )
        txn.merge("kept", remove=[table(spark, "id int", [(2,)])])
    assert rows_of(rejected_df) == [row for row in rows if row[1]]
    assert rows_of(store.read("kept")) == [
        (row_id,) for row_id, reject_reason in rows if not reject_reason and row_id != 2
    ]


def test_small_appends_are_compacted(spark, store):
    for row_id in range(SMALL_FOLDER_COUNT + 2):
        with store.edit() as txn:
            txn.append("log", spark.range(row_id, row_id + 1, numPartitions=1))
    snapshot = TableStore(spark, store.location).snapshot()
    assert len(snapshot.paths("log")) == 2
    assert rows_of(snapshot.read("log")) == [
        (row_id,) for row_id in range(SMALL_FOLDER_COUNT + 2)
    ]


def test_store_instance_expires_only_its_own_superseded_directories(spark, store):
    with store.edit() as txn:
        txn.replace("a", spark.range(1, numPartitions=1))
    previous_run_files = list_parquet_files(store)
    zero_retention_store = TableStore(spark, store.location, retention=timedelta(0))
    for row_count in range(2, 6):
        with zero_retention_store.edit() as txn:
            txn.replace("a", spark.range(row_count, numPartitions=1))
    assert (
        previous_run_files < list_parquet_files(store)
        and len(list_parquet_files(store)) == 3
    )
    assert store.read("a").count() == 5


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        files = [Path(path.removeprefix("file://")) for path in df.inputFiles()]
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert all(
            file.exists() and file.is_relative_to(checkpoint_dir.removeprefix("file:"))
            for file in files
        )
    assert not any(file.exists() for file in files)

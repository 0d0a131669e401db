"""Tests for scratch tables in the Spark catalog."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from starloom.errors import SchemaError
from starloom.sources.catalog import ScratchDatabase
from tests.support import rows_of


def test_tables_are_visible_across_sessions_and_names_are_validated(spark):
    db = ScratchDatabase(spark)
    db.create("typed", "note string, id int")
    db.insert("typed", spark.range(1))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        db.create_as("typed", spark.range(1))
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        db.drop("absent")
    with pytest.raises(SchemaError):
        db.drop_columns("typed", ["note", "unknown"])
    result_df = spark.newSession().table(db.qualified("typed"))
    assert (result_df.dtypes, rows_of(result_df)) == (
        [("note", "string"), ("id", "int")],
        [(None, 0)],
    )


def test_dropped_columns_and_tables_leave_no_files(spark):
    db = ScratchDatabase(spark)
    db.create_as(
        "wide", spark.range(3, numPartitions=1).selectExpr("id", "-id AS unused")
    )
    (original_file,) = (
        Path(path.removeprefix("file://")) for path in db.read("wide").inputFiles()
    )
    db.drop_columns("wide", ["unused"])
    assert (db.names(), rows_of(db.read("wide"))) == (["wide"], [(0,), (1,), (2,)])
    assert (
        not original_file.exists()
        and len(list(original_file.parents[1].rglob("*.parquet"))) == 1
    )
    db.drop("wide")
    assert db.names() == list(original_file.parents[1].iterdir()) == []

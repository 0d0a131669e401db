"""Helpers for comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_type


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> list:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        repr(non_floats),
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
    ]


def rows_of(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = (table.select(*columns) if columns else table).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def count_shuffled_rows(table: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_executed_plan_nodes(table, "Exchange")
    )


def get_shuffled_columns(table: DataFrame) -> set[str]:
    """Execute the DataFrame and return the names of all shuffled columns."""
    return {
        name
        for node in get_executed_plan_nodes(table, "Exchange")
        for name in node.schema().fieldNames()
    }


def get_executed_plan_nodes(table: DataFrame, node_name: str) -> list:
    """Execute the DataFrame and return the physical plan nodes named ``node_name``."""
    table.collect()
    stack = [table._jdf.queryExecution().executedPlan()]
    matches = []
    while stack:
        node = stack.pop()
        if node.nodeName() == node_name:
            matches.append(node)
        elif node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return matches


@contextmanager
def written_rows():
    """Yield a list that records the row count of each Parquet table written in the block, including scratch tables."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(path.removeprefix("file:")).rglob("part-*")
            )
        )

    with patch.object(DataFrameWriter, "parquet", write_and_record):
        yield row_counts


@contextmanager
def shuffled_for_writes():
    """Yield a list that records ``count_shuffled_rows`` for each Parquet write in the block, including scratch tables."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        row_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield row_counts


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists have the same rows and duplicate counts, in any order, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def run_sql(data_dir, sql: str):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def arrow_to_rows(table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_matches_sql(result_df: DataFrame, data_dir, sql: str) -> None:
    """Assert that the DataFrame's columns, types and rows match DuckDB's result for the query."""
    expected = run_sql(data_dir, sql)
    types = [
        from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString()
        for field in expected.schema
    ]
    assert result_df.dtypes == list(
        zip(expected.column_names, types)
    ), f"{result_df.dtypes} are not {expected.schema}"
    assert_same_rows(arrow_to_rows(result_df.toArrow()), arrow_to_rows(expected))

"""Compare streaming jobs with batch SQL over the full input, using out-of-order batches and a restart after each."""

import random
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from starloom.plans import loads, model
from starloom.plans.stations import STATION_DAYS
from starloom.queries.data_folder import DataFolder
from starloom.queries.loads import DAILY_WEATHER_SQL
from starloom.queries.maintenance import UPSERT_INCIDENTS_SQL
from starloom.sources.layouts import (
    HOURLY_READINGS,
    INCIDENT_REPORTS,
    INCIDENT_REVISIONS,
    WEATHER_FIELDS,
)
from starloom.sources.parquet import stream_input
from starloom.sources.store import TableStore
from starloom.streaming import reports, revisions, weather
from starloom.streaming.sink import publish_batches
from tests.samples import (
    SMALL_REPORTS,
    make_dirty_inputs,
    make_reading,
    make_weather_csv,
    write_files,
    write_parquet,
)
from tests.support import rows_of


def run_in_batches(
    store: TableStore, input_dir: Path, start_query, layouts, *query_args
) -> None:
    """Write the dirty inputs in two randomly ordered batches, starting the streaming job after each."""
    inputs = make_dirty_inputs()
    for rows in inputs.values():
        random.Random(4).shuffle(rows)
    for batch_index in range(2):
        for layout in layouts:
            write_parquet(
                input_dir / layout.name / f"{batch_index}.parquet",
                layout,
                inputs[layout.name][batch_index::2],
            )
        streams = [
            stream_input(store.spark, str(input_dir / layout.name), layout)
            for layout in layouts
        ]
        start_query(
            TableStore(store.spark, store.location), *streams, *query_args
        ).awaitTermination()


def test_batch_is_written_exactly_once_when_job_fails_before_or_after_commit(
    spark, store, tmp_path
):
    write_parquet(tmp_path / "inbox" / "0.parquet", INCIDENT_REPORTS, SMALL_REPORTS)
    line_numbers_df = (
        stream_input(spark, str(tmp_path / "inbox"), INCIDENT_REPORTS)
        .select("line_no")
        .distinct()
    )
    failure_points = ["before", "after"]

    class FailingStore(TableStore):
        @contextmanager
        def edit(self):
            failure_point = failure_points.pop(0)
            with super().edit() as txn:
                yield txn
                assert failure_point != "before", "made-up failure"
            assert failure_point != "after", "made-up failure"

    def run_stream(target_store: TableStore) -> None:
        publish_batches(
            line_numbers_df,
            target_store,
            "log",
            lambda txn, batch_df: txn.append("log", batch_df),
        ).awaitTermination()

    for expected_tables in ([], ["log"]):
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            run_stream(FailingStore(spark, store.location))
        assert store.snapshot().names() == expected_tables
    write_parquet(
        tmp_path / "inbox" / "again.parquet",
        INCIDENT_REPORTS,
        [*SMALL_REPORTS, {"line_no": 10}],
    )
    run_stream(store)
    assert rows_of(store.read("log")) == [(line_no,) for line_no in range(1, 11)]


def test_first_weather_file_by_name_takes_precedence_regardless_of_arrival_order(
    store, tmp_path
):
    csv_files = {
        "b.csv": make_weather_csv(
            [
                make_reading("2017-01-01 00:00", 9.0, "Snow"),
                make_reading("2017-01-01 01:00", 2.0),
            ]
        ),
        "a.csv": make_weather_csv(
            [make_reading("2017-01-01 00:00", 1.0, "Rain")], WEATHER_FIELDS[::-1]
        ),
    }
    input_row_counts = []
    for filename, content in csv_files.items():
        query = weather.stream_weather_folder(
            store, write_files(tmp_path / "inbox", {filename: content})
        )
        query.awaitTermination()
        input_row_counts.append(query.lastProgress["numInputRows"])
    assert rows_of(store.read(model.WEATHER)) == [(2017, 1, 1, 1.5, 1.0, 2.0, "rain")]
    assert input_row_counts[1] < input_row_counts[0]


def test_streaming_reports_into_batch_loaded_warehouse_fails(
    spark, small_warehouse, odd_data
):
    with pytest.raises(StreamingQueryException, match="batch load"):
        stream_df = DataFolder(spark, odd_data).stream(INCIDENT_REPORTS)
        reports.stream_clean_incidents(small_warehouse, stream_df).awaitTermination()


def collect_without_surrogate_keys(store: TableStore) -> dict[str, list[tuple]]:
    snapshot = store.snapshot()
    tables = {name: snapshot.read(name) for name in model.WAREHOUSE_TABLES}
    tables[model.FACT] = model.read_fact_with_natural_keys(snapshot)
    return {
        name: rows_of(df.drop("index", *model.WAREHOUSE.surrogate_keys))
        for name, df in tables.items()
    }

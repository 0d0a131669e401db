"""End-to-end CLI tests, from input files to query results."""

import json
import uuid

from starloom.cli import main
from starloom.plans import model
from starloom.sources.layouts import DELETE_REQUESTS, INCIDENT_REVISIONS
from starloom.streaming.revisions import MONTHLY_COUNTS
from tests.samples import make_incident, make_delete_request, write_files, write_parquet
from tests.support import rows_of


def test_strict_build_fails_with_error_message_on_dirty_input(store, odd_data, capsys):
    input_args = [
        "--incidents",
        f"{odd_data}/incident_reports.parquet",
        "--weather",
        f"{odd_data}/hourly_readings.parquet",
    ]
    assert (
        main(["build", store.location, *input_args, "--format", "parquet", "--strict"])
        == 1
    )
    assert "rejected_incidents" in capsys.readouterr().err
    assert store.snapshot().names() == []


def test_sql_query_reflects_deletes(spark, small_warehouse, tmp_path):
    rows = [{"request_id": 1, **make_delete_request("event", "GO-1")}]
    requests_path = write_parquet(tmp_path / "requests.parquet", DELETE_REQUESTS, rows)
    output_path = str(tmp_path / "answer")
    query = "SELECT count(*) AS n, max(crime_number) AS most FROM fact_table"
    assert main(["delete", small_warehouse.location, requests_path, "--recount"]) == 0
    assert main(["sql", small_warehouse.location, query, "--save", output_path]) == 0
    assert rows_of(spark.read.parquet(output_path)) == [(3, 1)]


def test_stream_reports_missing_required_option(
    store, small_warehouse, tmp_path, capsys
):
    write_parquet(
        tmp_path / "inbox" / "0.parquet",
        INCIDENT_REVISIONS,
        [{"revision_no": 1, **make_incident("GO-5")}],
    )
    command = [
        "stream",
        store.location,
        "monthly-counts",
        "--revisions",
        str(tmp_path / "inbox"),
    ]
    assert main(command) == 1
    assert "--warehouse" in capsys.readouterr().err
    assert main([*command, "--warehouse", small_warehouse.location]) == 0
    assert rows_of(store.read(MONTHLY_COUNTS), "hood_id", "incidents") == [
        (0, 1),
        (3, 1),
        (7, 2),
    ]


def test_creates_and_bulk_loads_table(store, tmp_path):
    input_dir = write_files(tmp_path / "in", {"towns.csv": "name,size\nKensal,..\n"})
    assert (
        main(["create-table", store.location, "towns", "town string, stations int"])
        == 0
    )
    assert (
        main(
            ["bulk-load", store.location, "towns", f"{input_dir}/towns.csv", "--strict"]
        )
        == 0
    )
    assert rows_of(store.read("towns")) == [("Kensal", None)]


def test_runs_query_by_name(spark, odd_data, capsys):
    assert main(["query", "input_shapes", odd_data]) == 0
    assert "|incident_reports|600" in capsys.readouterr().out

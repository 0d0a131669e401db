"""Test batch loads on a small export with hand-calculated expected results."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from starloom.errors import DataQualityError, SchemaError, StarloomError
from starloom.plans import loads, model, warehouse
from starloom.plans.inputs import CsvInputs, LoadOptions, TableInputs
from starloom.plans.star import CONSTRAINT_REPORT
from starloom.plans.typed_load import (
    TYPED_RECORDS,
    UNCONVERTIBLE_FILES,
    load_typed_records,
)
from starloom.queries import steps
from starloom.sources.layouts import WEATHER_FIELDS
from starloom.sources.store import TableStore
from tests.samples import (
    SMALL_EXPORT,
    SMALL_READINGS,
    make_incident,
    add_row_numbers,
    make_small_inputs,
    make_weather_csv,
    write_data_folder,
    write_files,
)
from tests.support import rows_of

SMALL_FACT = [
    (1, 1, 1, 1, 2, 2.5, -1.5, 6.5),
    (1, 2, 1, 2, 2, 2.5, -1.5, 6.5),
    (2, 3, 2, 3, 1, -3.5, -6.75, -0.25),
    (3, 4, 3, 4, 1, 0.5, 0.5, 0.5),
]


def test_incidents_are_deduplicated_before_the_year_filter(small_warehouse):
    assert rows_of(small_warehouse.read(model.INCIDENTS)) == [
        ("go-1", "street", 2017, 1, 1, 1, "sunday", "assault", 7, "northside", 1),
        ("go-2", "house", 2017, 1, 1, 1, "sunday", "auto theft", 0, "random", 3),
        (
            "go-4",
            "bar, restaurant",
            2017,
            1,
            2,
            2,
            "monday",
            "robbery",
            3,
            "harbour",
            6,
        ),
        ("go-5", "street", 2020, 2, 29, 60, "saturday", "assault", 12, "kensal", 7),
    ]


def test_daily_weather_uses_first_reading_per_hour_and_normal_overrides_fog(
    small_warehouse,
):
    assert rows_of(small_warehouse.read(model.WEATHER)) == [
        (2017, 1, 1, 2.5, -1.5, 6.5, "normal"),
        (2017, 1, 2, -3.5, -6.75, -0.25, "snow"),
        (2017, 1, 3, None, None, None, "normal"),
        (2020, 2, 29, 0.5, 0.5, 0.5, "rain"),
    ]


def test_climate_dimension_uses_whole_degrees_and_fact_keeps_precision(small_warehouse):
    assert rows_of(small_warehouse.read(model.CLIMATE.dimension_table)) == [
        (0, 1, 1, 2017, 2, -1, 6, "normal"),
        (1, 2, 1, 2017, -4, -6, 0, "snow"),
        (2, 29, 2, 2020, 0, 0, 0, "rain"),
    ]
    assert rows_of(small_warehouse.read(model.FACT)) == SMALL_FACT


def test_publishes_warehouse_tables_and_constraint_report_without_staging(
    small_warehouse,
):
    auxiliary_tables = {
        CONSTRAINT_REPORT,
        model.REJECTED_INCIDENTS,
        model.WEATHER_HOURS,
    }
    assert len(model.WAREHOUSE_TABLES) == 13
    assert set(small_warehouse.snapshot().names()) == {
        *model.WAREHOUSE_TABLES,
        *auxiliary_tables,
    }
    report = warehouse.validate_warehouse(small_warehouse, strict=True)
    assert (
        rows_of(report, "kind", "violations")
        == [("foreign", 0)] * 8 + [("primary", 0)] * 9
    )


def test_validation_detects_foreign_key_violations_introduced_after_load(
    spark, small_warehouse
):
    with small_warehouse.edit() as draft:
        draft.merge(
            model.DATE.lookup_table,
            remove=[spark.range(1, 2).toDF(model.DATE.surrogate_key)],
        )
    with pytest.raises(
        DataQualityError, match="2 rows break a foreign key of fact_table"
    ):
        warehouse.validate_warehouse(small_warehouse, strict=True)
    assert small_warehouse.read(CONSTRAINT_REPORT).filter("violations > 0").count() == 1


def test_reload_overwrites_sources_and_applies_options(spark, small_warehouse):
    loads.load_staging(
        small_warehouse,
        make_small_inputs(spark),
        LoadOptions(years=range(2016, 2018), fill_labels=True),
    )
    assert [row[-1] for row in rows_of(small_warehouse.read(model.WEATHER))] == [
        "fog",
        "snow",
        "snow",
        "rain",
    ]
    assert rows_of(small_warehouse.read(model.STAGING), "event_id", "weather") == [
        ("go-1", "fog"),
        ("go-2", "fog"),
        ("go-3", None),
        ("go-4", "snow"),
    ]


def test_rejected_reports_are_quarantined_as_full_records(spark, store):
    bad_reports = [
        make_incident("NA", "2010-01-01"),
        make_incident("NA"),
        make_incident("month", occurrence_month="Jan", hood_id="x"),
        make_incident("month"),
        make_incident("hood", hood_id="nsa"),
        make_incident("GO-1", hood_id="never looked at"),
    ]
    loads.load_sources(
        store, TableInputs(make_small_inputs(spark, bad_reports).reports)
    )
    assert rows_of(
        store.read(model.REJECTED_INCIDENTS),
        "line_no",
        "crime_type",
        "bad_column",
        "bad_value",
    ) == [
        (10, "Assault", "event_id", "NA"),
        (11, "Assault", "event_id", "NA"),
        (12, "Assault", "occurrence_month", "Jan"),
        (14, "Assault", "hood_id", "nsa"),
    ]
    assert store.read(model.INCIDENTS).count() == 4


@pytest.mark.parametrize(
    ("extra", "complaint"),
    [
        (make_incident("new", occurrence_day="3rd"), "rejected_incidents"),
        (
            make_incident("go-1", "2017-01-03"),
            "primary key of fact_table.*primary key of crime_event_dimension_table",
        ),
    ],
)
def test_strict_load_of_invalid_input_preserves_existing_warehouse(
    spark, small_warehouse, extra, complaint
):
    with pytest.raises(DataQualityError, match=complaint):
        warehouse.build_warehouse(
            small_warehouse, make_small_inputs(spark, [extra]), LoadOptions(strict=True)
        )
    assert rows_of(small_warehouse.read(model.FACT)) == SMALL_FACT
    assert small_warehouse.read(model.INCIDENTS).count() == 4


def test_input_columns_are_required_and_case_insensitive(spark, store):
    inputs = make_small_inputs(spark)
    for incomplete in (
        TableInputs(inputs.reports.drop("hood_id")),
        TableInputs(readings=inputs.readings.drop("hmdx")),
    ):
        with pytest.raises(SchemaError, match="hood_id|hmdx"):
            loads.load_sources(store, incomplete)
    assert store.snapshot().names() == []
    loads.load_sources(
        store, TableInputs(inputs.reports.toDF(*map(str.upper, inputs.reports.columns)))
    )
    assert store.read(model.INCIDENTS).count() == 4


def test_failed_load_resumes_after_last_completed_stage(spark, store, monkeypatch):
    def fail_midway(draft, *_):
        draft.replace(model.CLIMATE.lookup_table, spark.range(99))
        raise OSError("made-up failure")

    inputs = make_small_inputs(spark)
    stage = "climate_and_neighbourhood"
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(
            warehouse.STAGES, stage, replace(warehouse.STAGES[stage], write=fail_midway)
        )
        warehouse.build_resumably(store, inputs, "monday")
    assert store.snapshot().names() == []

    reopened_store = TableStore(spark, store.location)
    with pytest.raises(StarloomError, match="other options"):
        warehouse.build_resumably(
            reopened_store, inputs, "monday", LoadOptions(fill_labels=True)
        )
    assert warehouse.build_resumably(reopened_store, inputs, "monday") == list(
        model.WAREHOUSE_TABLES[:8]
    )
    assert rows_of(store.read(model.FACT)) == SMALL_FACT

    fact_paths = store.snapshot().paths(model.FACT)
    assert warehouse.build_resumably(reopened_store, inputs, "monday") == list(
        model.WAREHOUSE_TABLES
    )
    assert store.snapshot().paths(model.FACT) == fact_paths


def test_csv_inputs_build_same_warehouse_regardless_of_column_order(store, tmp_path):
    write_files(tmp_path, {"export.csv": SMALL_EXPORT + "too,many" + ",fields" * 9})
    files = {
        "a.csv": make_weather_csv(SMALL_READINGS[:1]),
        "b.csv": make_weather_csv(SMALL_READINGS[1:], WEATHER_FIELDS[::-1]),
    }
    warehouse.build_warehouse(
        store,
        CsvInputs(
            str(tmp_path / "export.csv"), write_files(tmp_path / "weather", files)
        ),
    )
    assert rows_of(store.read(model.FACT)) == SMALL_FACT
    assert rows_of(store.read(model.MALFORMED_RECORDS), "file_name", "record_no") == [
        ("export.csv", 10)
    ]


def test_load_fails_when_column_is_missing_from_all_csv_files(store, tmp_path):
    incidents_dir = write_files(tmp_path / "incidents", {"export.csv": SMALL_EXPORT})
    weather_dir = write_files(
        tmp_path / "weather",
        {"a.csv": make_weather_csv(SMALL_READINGS, WEATHER_FIELDS[:-1])},
    )
    with pytest.raises(SchemaError, match="Weather"):
        loads.load_sources(store, CsvInputs(incidents_dir, weather_dir))


@pytest.mark.parametrize(
    ("load", "remaining"),
    [
        (loads.load_keyed_staging, model.DATE.tables + model.EVENT.tables),
        (
            lambda store, inputs: loads.load_dimensions(store, inputs, [model.EVENT]),
            model.EVENT.tables,
        ),
        (
            lambda store, inputs: loads.load_sources(
                store, replace(inputs, reports=None)
            ),
            model.DATE.tables + model.EVENT.tables + model.NEIGHBOURHOOD.tables,
        ),
    ],
    ids=["keyed staging", "one dimension", "weather only"],
)
def test_partial_load_unpublishes_stale_tables(spark, small_warehouse, load, remaining):
    load(small_warehouse, make_small_inputs(spark, [make_incident("a-first")]))
    published = small_warehouse.snapshot()
    assert [name for name in model.WAREHOUSE.tables if name in published] == remaining


def test_lookup_uses_declared_key_types(spark, store):
    dimension = replace(
        model.DATE.lookup_only(), key_types=("bigint", "smallint", "tinyint")
    )
    loads.load_dimensions(
        store, replace(make_small_inputs(spark), readings=None), [dimension]
    )
    assert [dtype for _, dtype in store.read(dimension.lookup_table).dtypes] == [
        "bigint",
        *dimension.key_types,
    ]


@pytest.mark.parametrize(
    ("field", "value"),
    [
        ("occurrence_year", None),
        ("occurrence_month", "Sep"),
        ("occurrence_day", "3rd"),
        ("hood_id", "nsa"),
    ],
)
def test_strict_cast_fails_on_invalid_value(spark, tmp_path, field, value):
    reports = add_row_numbers(
        "line_no",
        [
            make_incident("a", hood_id="NSA", day_of_year="1.0"),
            make_incident("b", **{field: value}),
        ],
    )
    data_dir = write_data_folder(tmp_path, {"incident_reports": reports})
    valid_row, invalid_row = rows_of(steps.cast_strict(spark, data_dir))
    assert (valid_row, invalid_row[-1]) == ((1, 2017, 1, 1, 1, 0, None), field)
    with pytest.raises(PySparkException, match=f"{field} does not convert"):
        steps.cast_strict(spark, data_dir, strict=True).count()


def test_typed_load_rejects_entire_files_and_reports_first_error(store, tmp_path):
    exports = {
        "good.csv": SMALL_EXPORT,
        "bad.csv": SMALL_EXPORT.replace("January,2,2", "Jan,2nd,2"),
    }
    readings = {
        "good.csv": "Day,Month,Year\n31,2,2017\n",
        "short.csv": "Year,Month\n2017,1\n",
    }
    inputs = CsvInputs(
        write_files(tmp_path / "incidents", exports),
        write_files(tmp_path / "weather", readings),
    )
    with pytest.raises(DataQualityError):
        load_typed_records(store, inputs, LoadOptions(strict=True))
    assert store.snapshot().names() == []
    load_typed_records(store, inputs)
    assert rows_of(store.read(UNCONVERTIBLE_FILES)) == [
        ("incident_files", "bad.csv", 5, "occurrence_month", "Jan"),
        ("weather_files", "short.csv", 1, "obs_day", None),
    ]
    loaded = rows_of(store.read(TYPED_RECORDS))
    assert [row[1:3] for row in loaded[:-1]] == [
        ("good.csv", record_no) for record_no in (1, 2, 3, 5, 6, 7)
    ]
    assert loaded[-1] == ("weather_files", "good.csv", 1, 2017, 2, 31, None, None)

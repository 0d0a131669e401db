"""The first stage of every load: ingest raw tables or CSV files into the two source tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starloom.errors import DataQualityError
from starloom.operators.frames import stack
from starloom.plans import model
from starloom.plans.incidents import YEARS, judged_reports, rejected_incidents
from starloom.plans.star import CONSTRAINT_REPORT
from starloom.plans.weather import (
    READING_COLUMNS,
    deduplicate_hourly_readings,
    aggregate_hourly_to_daily,
)
from starloom.runtime.concurrency import run_concurrently
from starloom.sources import exports
from starloom.sources.layouts import (
    HOURLY_READINGS,
    INCIDENT_FIELDS,
    INCIDENT_REPORTS,
    WEATHER_HEADERS,
)
from starloom.sources.parquet import conform_to_layout
from starloom.sources.store import Draft, Snapshot


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how a load processes its input.

    Attributes:
        years: the consecutive years of incidents to load.
        fill_labels: fill a day's missing weather label from a nearby day instead of defaulting to 'normal'.
        unique_ids: deduplicate incidents whose ids differ only in case, keeping the first.
        strict: fail the load and publish nothing if a row is rejected or a key constraint is violated.
    """

    years: range = YEARS
    fill_labels: bool = False
    unique_ids: bool = False
    strict: bool = False


DEFAULT_LOAD_OPTIONS = LoadOptions()


def get_loaded_years(snapshot: Snapshot) -> range:
    """Return the year range used to load the stored incidents. Later updates use the same range."""
    return range(*snapshot.notes.get("years", (YEARS.start, YEARS.stop)))


def is_label_fill_enabled(snapshot: Snapshot) -> bool:
    """Return whether the stored daily weather was loaded with ``fill_labels``. Later updates use the same setting."""
    return snapshot.notes.get("fill_labels", False)


@dataclass(frozen=True)
class TableInputs:
    """The exports as DataFrames. Either may be omitted if the load does not need it."""

    reports: DataFrame | None = None
    readings: DataFrame | None = None

    def write_sources(self, draft: Draft, options: LoadOptions) -> None:
        """Validate that the inputs have all required columns, then write the source tables."""
        reports = (
            None
            if self.reports is None
            else conform_to_layout(self.reports, INCIDENT_REPORTS)
        )
        readings = (
            None
            if self.readings is None
            else conform_to_layout(self.readings, HOURLY_READINGS)
        )
        _write_sources(draft, reports, readings, options)


@dataclass(frozen=True)
class CsvInputs:
    """Paths to the raw exports, each a CSV file or directory. Records are ordered by file name, then by position."""

    incident_path: str
    weather_path: str

    def write_sources(self, draft: Draft, options: LoadOptions) -> None:
        """Write the source tables and quarantine malformed records that do not match their headers."""

        def read_incidents() -> tuple[DataFrame, DataFrame]:
            files = exports.open_incident_files(draft.spark, self.incident_path)
            files.require(INCIDENT_FIELDS, self.incident_path)
            return exports.read_incident_records(files), files.malformed().withColumn(
                "source", lit("incidents")
            )

        def read_weather() -> tuple[DataFrame, DataFrame]:
            files = exports.open_weather_files(draft.spark, self.weather_path)
            files.require(WEATHER_HEADERS, self.weather_path)
            readings = exports.read_weather_records(files, READING_COLUMNS)
            return readings, files.malformed().withColumn("source", lit("weather"))

        record_dfs, malformed_dfs = zip(
            *run_concurrently(draft.spark, [read_incidents, read_weather])
        )
        run_concurrently(
            draft.spark,
            [
                partial(
                    _quarantine,
                    draft,
                    model.MALFORMED_RECORDS,
                    stack(malformed_dfs),
                    options,
                ),
                partial(_write_sources, draft, *record_dfs, options),
            ],
        )


Inputs = TableInputs | CsvInputs


def _write_sources(
    draft: Draft,
    reports: DataFrame | None,
    readings: DataFrame | None,
    options: LoadOptions,
) -> None:
    """Write the source tables and, in the same draft, unpublish downstream tables that would become stale."""
    downstream_tables = (
        model.WAREHOUSE.tables
        if reports is not None
        else [*model.CLIMATE.tables, model.FACT]
    )
    draft.unpublish(model.STAGING, CONSTRAINT_REPORT, *downstream_tables)
    draft.notes.get("load", {}).get("stages", []).clear()
    write_tasks = [(_write_incidents, reports), (_write_weather, readings)]
    run_concurrently(
        draft.spark,
        [
            partial(write, draft, df, options)
            for write, df in write_tasks
            if df is not None
        ],
    )


def _write_incidents(draft: Draft, reports: DataFrame, options: LoadOptions) -> None:
    """Fully reload the incidents, discarding the state tracked by earlier incremental updates."""
    draft.unpublish(
        model.FIRST_REPORTS, model.DELETED_MEMBERS, model.HELD_BACK_INCIDENTS
    )
    draft.notes.update(
        years=[options.years.start, options.years.stop], unique_ids=options.unique_ids
    )
    validated_df = judged_reports(reports, options.years, unique_ids=options.unique_ids)
    rejected_df = draft.replace_unless(model.INCIDENTS, validated_df, "rejected")
    _quarantine(
        draft,
        model.REJECTED_INCIDENTS,
        rejected_incidents(rejected_df, options.years),
        options,
    )


def _write_weather(draft: Draft, readings: DataFrame, options: LoadOptions) -> None:
    """Write daily weather, retaining the hourly readings so late-arriving files can be merged without the export."""
    draft.notes["fill_labels"] = options.fill_labels
    draft.replace(model.WEATHER_HOURS, deduplicate_hourly_readings(readings))
    draft.replace(
        model.WEATHER,
        aggregate_hourly_to_daily(
            draft.read(model.WEATHER_HOURS), fill_labels=options.fill_labels
        ),
    )


def _quarantine(
    draft: Draft, table: str, rows: DataFrame, options: LoadOptions
) -> None:
    draft.replace(table, rows)
    if options.strict and (sample_row := draft.read(table).first()):
        raise DataQualityError(
            f"{draft.read(table).count()} rows would go to {table}, such as {sample_row.asDict()}"
        )

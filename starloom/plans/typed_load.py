"""Load the integer columns of delivered files, refusing a whole file in which one of them does not convert."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starloom.errors import DataQualityError
from starloom.functions.dates import DATE_COLUMNS
from starloom.functions.numbers import parse_int
from starloom.operators.conversion import FAILURE_COLUMN, ColumnSpec, convert
from starloom.operators.dedup import keep_first
from starloom.operators.frames import stack
from starloom.operators.joins import join_lookup
from starloom.plans.incidents import INTEGER_FIELDS, is_in_scope
from starloom.plans.inputs import DEFAULT_LOAD_OPTIONS, CsvInputs, LoadOptions
from starloom.runtime.concurrency import run_concurrently
from starloom.runtime.scratch import materialize
from starloom.sources import exports
from starloom.sources.layouts import INCIDENT_FILES, WEATHER_FILES
from starloom.sources.store import TableStore

TYPED_RECORDS = "typed_records"
UNCONVERTIBLE_FILES = "unconvertible_files"

_READING_DATE_FIELDS = tuple(
    ColumnSpec(part, f"obs_{part}", parse_int) for part in DATE_COLUMNS
)
_FILE_KEY = ["source", "file_name"]
_RECORD_KEY = [*_FILE_KEY, "record_no"]


def load_typed_records(
    store: TableStore, inputs: CsvInputs, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> None:
    """Write valid files' rows to ``typed_records`` and each rejected file's first error to ``unconvertible_files``.

    Incidents outside ``options.years`` are neither loaded nor validated, and rows are not deduplicated. In strict
    mode, any rejected file raises ``DataQualityError`` and nothing is committed.
    """

    def read_typed_incidents() -> DataFrame:
        records = exports.read_incident_records(
            exports.open_incident_files(store.spark, inputs.incident_path)
        )
        in_scope = records.filter(is_in_scope(options.years)).withColumn(
            "source", lit(INCIDENT_FILES.name)
        )
        return convert(in_scope, INTEGER_FIELDS, _RECORD_KEY)

    def read_typed_readings() -> DataFrame:
        files = exports.open_weather_files(store.spark, inputs.weather_path)
        records = files.select(
            {column.source: column.name.title() for column in _READING_DATE_FIELDS}
        )
        return convert(
            records.withColumn("source", lit(WEATHER_FILES.name)),
            _READING_DATE_FIELDS,
            _RECORD_KEY,
        )

    with store.edit() as draft:
        converted = materialize(
            stack(
                run_concurrently(
                    store.spark, [read_typed_incidents, read_typed_readings]
                )
            )
        )
        failures = converted.dropna(subset=FAILURE_COLUMN).select(
            *_RECORD_KEY, f"{FAILURE_COLUMN}.*"
        )
        draft.replace(
            UNCONVERTIBLE_FILES, keep_first(failures, _FILE_KEY, ["record_no"])
        )
        rejected = draft.read(UNCONVERTIBLE_FILES)
        if options.strict and (example := rejected.first()):
            raise DataQualityError(
                f"{rejected.count()} files do not convert, such as {example.asDict()}"
            )
        draft.replace(
            TYPED_RECORDS,
            join_lookup(
                converted.drop(FAILURE_COLUMN),
                rejected.select(_FILE_KEY),
                _FILE_KEY,
                "left_anti",
            ),
        )

"""Access to the input datasets in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.incidents import accepted_revisions, clean_incidents
from starloom.plans.inputs import TableInputs
from starloom.plans.model import with_weather
from starloom.plans.stations import station_readings
from starloom.plans.warehouse import build_warehouse
from starloom.plans.weather import build_daily_weather
from starloom.runtime.concurrency import run_concurrently
from starloom.runtime.scratch import materialize, new_scratch_folder
from starloom.sources import layouts
from starloom.sources.archive import unpack_files
from starloom.sources.parquet import read_input, stream_input
from starloom.sources.store import TableStore


@dataclass(frozen=True)
class DataFolder:
    """Provides a data directory's raw inputs and the cleaned tables that most reports build on."""

    spark: SparkSession
    path: str

    def path_of(self, layout: layouts.Layout) -> str:
        """Return the Parquet path of an input."""
        return f"{self.path}/{layout.name}.parquet"

    def read(self, layout: layouts.Layout) -> DataFrame:
        """Read an input as a batch DataFrame."""
        return read_input(self.spark, self.path_of(layout), layout)

    def stream(self, layout: layouts.Layout) -> DataFrame:
        """Read an input's files as a streaming DataFrame."""
        return stream_input(self.spark, self.path_of(layout), layout)

    def unpack(self, layout: layouts.Layout) -> str:
        """Extract an archive of source files to a directory and return its path."""
        return unpack_files(self.read(layout))

    def reports(self) -> DataFrame:
        """Read the raw incident export."""
        return self.read(layouts.INCIDENT_REPORTS)

    def readings(self) -> DataFrame:
        """Read the raw weather export."""
        return self.read(layouts.HOURLY_READINGS)

    def inputs(self) -> TableInputs:
        """Return the incident and weather exports as load inputs."""
        return TableInputs(self.reports(), self.readings())

    def revisions(self) -> DataFrame:
        """Read the raw revision feed."""
        return self.read(layouts.INCIDENT_REVISIONS)

    def requests(self) -> DataFrame:
        """Read the delete requests."""
        return self.read(layouts.DELETE_REQUESTS)

    def incidents(self) -> DataFrame:
        """Return the cleaned incidents."""
        return clean_incidents(self.reports())

    def accepted_revisions(self) -> DataFrame:
        """Return the valid, cleaned records from the revision feed, including duplicates."""
        return accepted_revisions(self.revisions())

    def weather(self) -> DataFrame:
        """Return the citywide daily weather."""
        return build_daily_weather(self.readings())

    def station_readings(self) -> DataFrame:
        """Return cleaned readings, deduplicated by station and timestamp."""
        return station_readings(self.readings())

    def staged(self) -> DataFrame:
        """Join cleaned incidents to daily weather, materializing both because callers read them more than once."""
        tasks = [
            lambda: materialize(self.incidents()),
            lambda: materialize(self.weather()),
        ]
        return with_weather(*run_concurrently(self.spark, tasks))

    def new_store(self) -> TableStore:
        """Create an empty table store for a single run."""
        return TableStore(self.spark, new_scratch_folder(self.spark, "tables").path)

    def new_warehouse(self) -> TableStore:
        """Build the full warehouse in a new table store and return the store."""
        build_warehouse(store := self.new_store(), self.inputs())
        return store

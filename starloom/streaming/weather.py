"""Streaming jobs that ingest weather data."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.maintenance.ledgers import upsert_first_rows
from starloom.maintenance.refresh import refresh_warehouse
from starloom.maintenance.weather import merge_weather_files
from starloom.operators.joins import filter_by_keys
from starloom.plans import model, stations
from starloom.plans.weather import DAILY_WEATHER_SCHEMA
from starloom.runtime.scratch import materialize
from starloom.sources.csv_folder import CsvFiles, stream_lines
from starloom.sources.store import Draft, TableStore
from starloom.streaming.sink import publish_batches


def stream_weather_folder(
    store: TableStore, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Stream new CSV files from a folder into the daily weather table and refresh any downstream warehouse."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        refresh_warehouse(
            draft,
            merge_weather_files(
                draft, CsvFiles.from_lines(batch_df, session=store.spark)
            ),
        )

    with store.edit() as initial_draft:
        if model.WEATHER not in initial_draft:
            initial_draft.declare(model.WEATHER, DAILY_WEATHER_SCHEMA)
    lines_df = stream_lines(store.spark, folder)
    return publish_batches(
        lines_df,
        store,
        "weather_folder",
        process_batch,
        interval=interval,
        pin_batches=False,
    )


def stream_station_days(
    store: TableStore, readings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream into ``station_readings`` and recompute only the affected days of ``station_daily_weather``."""

    def process_batch(draft: Draft, df: DataFrame) -> None:
        changes_df = upsert_first_rows(
            draft,
            stations.STATION_READINGS,
            df,
            stations.STATION_TIME_KEY,
            ["reading_no"],
        )
        day_keys_df = materialize(
            changes_df.select(*stations.STATION_DAY_KEY).distinct()
        )
        daily_df = stations.aggregate_station_days(
            filter_by_keys(draft.read(stations.STATION_READINGS), day_keys_df)
        )
        draft.merge(stations.STATION_DAYS, remove=[day_keys_df], add=daily_df)

    cleaned_df = stations.with_obs_date(stations.clean_station_readings(readings))
    return publish_batches(
        cleaned_df, store, stations.STATION_DAYS, process_batch, interval=interval
    )

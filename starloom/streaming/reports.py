"""Streaming jobs that process incoming incident reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import DATE_COLUMNS, in_years
from starloom.maintenance.ledgers import adjust_counts
from starloom.maintenance.reports import accept_reports
from starloom.maintenance.weather import merge_readings
from starloom.operators.frames import stack
from starloom.plans import model
from starloom.plans.inputs import get_loaded_years
from starloom.plans.weather import READING_COLUMNS
from starloom.runtime.concurrency import run_concurrently
from starloom.sources.store import Draft, TableStore
from starloom.streaming.sink import (
    multiplex_streams,
    demultiplex_batch,
    publish_batches,
)

DAILY_COUNTS = "daily_incident_counts"
DAILY_CRIME_WEATHER = "daily_crime_weather"


def stream_clean_incidents(
    store: TableStore, reports: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the incident source table to match a full load of all reports received so far."""
    return publish_batches(
        reports, store, "clean_incidents", accept_reports, interval=interval
    )


def stream_daily_crime_weather(
    store: TableStore,
    reports: DataFrame,
    readings: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_crime_weather``: one row per day with incidents, weather or both, in any arrival order."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        changed_date_dfs = run_concurrently(
            draft.spark,
            [
                lambda: adjust_counts(
                    draft,
                    DAILY_COUNTS,
                    accept_reports(draft, demultiplex_batch(batch_df, "report")),
                    DATE_COLUMNS,
                ),
                lambda: merge_readings(
                    draft, demultiplex_batch(batch_df, "reading")
                ).select(*DATE_COLUMNS),
            ],
        )
        affected_dates = stack(changed_date_dfs).filter(
            in_years(col("year"), get_loaded_years(draft))
        )
        counts = draft.read(DAILY_COUNTS).join(
            affected_dates, list(DATE_COLUMNS), "left_semi"
        )
        weather = draft.read(model.WEATHER).join(
            affected_dates, list(DATE_COLUMNS), "left_semi"
        )
        daily_df = counts.join(weather, list(DATE_COLUMNS), "full").fillna(
            {"incidents": 0}
        )
        draft.merge(DAILY_CRIME_WEATHER, remove=[affected_dates], add=daily_df)

    multiplexed_df = multiplex_streams(
        {"report": reports, "reading": readings.select(*READING_COLUMNS)}
    )
    return publish_batches(
        multiplexed_df, store, DAILY_CRIME_WEATHER, process_batch, interval=interval
    )

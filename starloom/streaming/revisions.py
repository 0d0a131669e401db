"""Streaming jobs that process the incident revision feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import DATE_COLUMNS
from starloom.maintenance.ledgers import adjust_counts
from starloom.maintenance.revisions import newest_first
from starloom.operators.dedup import CHANGE_COLUMN, added_rows, diff_first_rows
from starloom.operators.frames import stack
from starloom.plans import model
from starloom.plans.incidents import (
    accepted_revisions,
    bad_column,
    deduplicate_revisions,
    find_invalid_rows,
    is_accepted,
    deduplicate_incidents,
)
from starloom.plans.inputs import get_loaded_years
from starloom.plans.star import attach_surrogate_keys
from starloom.sources.store import Draft, Snapshot, TableStore
from starloom.streaming.sink import publish_batches

CLEAN_REVISIONS = "clean_revisions"
STAGED_REVISIONS = "staged_revisions"
FEED_QUALITY = "feed_quality"
MONTHLY_COUNTS = "monthly_counts"

# Append-only history of each incident's group keys: one row from the export and one per applied revision.
COUNTED_INCIDENTS = "counted_incidents"

COUNT_GROUP_KEYS = ("year", "month", "hood_id", "crime_type")


def stream_clean_revisions(
    store: TableStore, revisions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate revisions and append each to ``clean_revisions`` or, if rejected, to ``rejected_revisions``."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(
            CLEAN_REVISIONS, accepted_revisions(batch_df, get_loaded_years(draft))
        )
        draft.append(
            model.REJECTED_REVISIONS,
            find_invalid_rows(batch_df, get_loaded_years(draft)),
        )

    return publish_batches(
        deduplicate_revisions(revisions),
        store,
        CLEAN_REVISIONS,
        process_batch,
        interval=interval,
    )


def stream_stage_revisions(
    store: TableStore,
    revisions: DataFrame,
    warehouse: Snapshot,
    interval: str | None = None,
) -> StreamingQuery:
    """Append clean revisions to ``staged_revisions`` with daily weather and surrogate keys from ``warehouse``."""
    accepted_df = accepted_revisions(revisions, get_loaded_years(warehouse)).select(
        "revision_no", "event_id", *DATE_COLUMNS, "hood_id"
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        enriched_df = model.with_weather(batch_df, warehouse.read(model.WEATHER))
        draft.append(
            STAGED_REVISIONS,
            attach_surrogate_keys(
                enriched_df, warehouse, [model.CLIMATE, model.NEIGHBOURHOOD]
            ),
        )

    return publish_batches(
        deduplicate_revisions(accepted_df),
        store,
        STAGED_REVISIONS,
        process_batch,
        interval=interval,
    )


def stream_monthly_counts(
    store: TableStore,
    revisions: DataFrame,
    warehouse: Snapshot,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``monthly_counts``, moving each incident to the group of its latest accepted revision.

    The first run initializes the counts from the incidents in ``warehouse``, deduplicated by ID.
    """
    if COUNTED_INCIDENTS not in store.snapshot():
        _initialize_monthly_counts(store, warehouse.read(model.INCIDENTS))
    accepted_df = accepted_revisions(revisions, get_loaded_years(warehouse))

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        changes = diff_first_rows(
            draft.read(COUNTED_INCIDENTS), batch_df, ["event_id"], newest_first()
        )
        draft.append(COUNTED_INCIDENTS, added_rows(changes))
        adjust_counts(draft, MONTHLY_COUNTS, changes, COUNT_GROUP_KEYS)

    group_updates = accepted_df.select("event_id", *COUNT_GROUP_KEYS, "revision_no")
    return publish_batches(
        group_updates, store, MONTHLY_COUNTS, process_batch, interval=interval
    )


def _initialize_monthly_counts(store: TableStore, incidents: DataFrame) -> None:
    if "revision_no" not in incidents.columns:
        incidents = incidents.withColumn("revision_no", lit(None).cast("bigint"))
    with store.edit() as draft:
        draft.replace(
            COUNTED_INCIDENTS,
            deduplicate_incidents(incidents).select(
                "event_id", *COUNT_GROUP_KEYS, "revision_no"
            ),
        )
        adjust_counts(
            draft,
            MONTHLY_COUNTS,
            draft.read(COUNTED_INCIDENTS).withColumn(CHANGE_COLUMN, lit(1)),
            COUNT_GROUP_KEYS,
        )


def stream_feed_quality(
    store: TableStore, revisions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``feed_quality``: volume and reject counts per 24-hour ``revised_at`` window, sliding every 6 hours."""
    years = get_loaded_years(store.snapshot())
    timestamped_df = revisions.filter(col("revised_at").isNotNull())
    metric_flags = {
        "revisions": lit(True),
        "accepted": is_accepted(years),
        "rejected": bad_column(years).isNotNull(),
    }
    deduplicated_df = deduplicate_revisions(
        timestamped_df.withColumns(metric_flags).select(
            "revision_no", "revised_at", *metric_flags
        )
    )
    windowed_counts = (
        stack(
            [
                timestamped_df.select("revised_at", lit(True).alias("deliveries")),
                deduplicated_df,
            ]
        )
        .groupBy(window("revised_at", "24 hours", "6 hours"))
        .agg(
            *[
                count_if(metric).alias(metric)
                for metric in ("deliveries", *metric_flags)
            ]
        )
        .select(col("window.start").alias("period_start"), "deliveries", *metric_flags)
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.merge(
            FEED_QUALITY, remove=[batch_df.select("period_start")], add=batch_df
        )

    return publish_batches(
        windowed_counts,
        store,
        FEED_QUALITY,
        process_batch,
        interval=interval,
        output_mode="update",
    )

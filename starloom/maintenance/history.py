"""Track incident versions and their validity periods as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from starloom.maintenance.ledgers import filter_new_rows
from starloom.operators.frames import stack
from starloom.operators.joins import filter_by_keys
from starloom.operators.versions import build_version_history
from starloom.plans.incidents import (
    CLEAN_FIELDS,
    DETAIL_FIELDS,
    accepted_revisions,
    deduplicate_revisions,
    deduplicate_incidents,
)
from starloom.plans.inputs import get_loaded_years
from starloom.runtime.scratch import materialize
from starloom.sources.store import TableStore

HISTORY = "incident_history"

# No-op revisions are stored too: an earlier revision that arrives late can turn them into new versions.
HISTORY_REVISIONS = "incident_history_revisions"


def initialize_history(store: TableStore, incidents: DataFrame) -> None:
    """Reset the history, using the export's cleaned incidents as the initial versions."""
    null_revision = lit(None).cast(
        "struct<revision_no: bigint, revised_at: timestamp_ntz>"
    )
    with store.edit() as draft:
        initial_versions = deduplicate_incidents(materialize(incidents))
        draft.replace(
            HISTORY,
            initial_versions.select(
                *_version_columns(lit(1), null_revision, null_revision)
            ),
        )
        draft.unpublish(HISTORY_REVISIONS)


def record_revisions(store: TableStore, revisions: DataFrame) -> None:
    """Rebuild the version history of incidents that have new revisions. Revisions may arrive out of order."""
    revision_columns = ("revision_no", "revised_at")
    with store.edit() as draft:
        incoming = deduplicate_revisions(
            accepted_revisions(revisions, get_loaded_years(draft))
        )
        new_revisions = filter_new_rows(
            draft, HISTORY_REVISIONS, incoming, "revision_no"
        )
        if new_revisions.isEmpty():
            return
        draft.append(HISTORY_REVISIONS, new_revisions)
        affected_ids = materialize(new_revisions.select("event_id").distinct())
        initial_versions = (
            draft.read(HISTORY)
            .filter(col("from_revision").isNull())
            .select(*CLEAN_FIELDS)
        )
        states = filter_by_keys(
            stack([initial_versions, draft.read(HISTORY_REVISIONS)]), affected_ids
        )
        versions = build_version_history(
            states, ["event_id"], "revision_no", DETAIL_FIELDS, revision_columns
        )
        updated_history = versions.select(
            *_version_columns(col("version_no"), struct(*revision_columns), col("next"))
        )
        draft.merge(HISTORY, remove=[affected_ids], add=updated_history)


def _version_columns(
    version_no: Column, revision: Column, next_revision: Column
) -> list[Column | str]:
    return [
        *CLEAN_FIELDS,
        version_no.cast("int").alias("version_no"),
        revision["revision_no"].alias("from_revision"),
        next_revision["revision_no"].alias("to_revision"),
        revision["revised_at"].alias("valid_from"),
        next_revision["revised_at"].alias("valid_to"),
        next_revision.isNull().alias("is_current"),
    ]

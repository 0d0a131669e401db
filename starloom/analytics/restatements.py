"""Reports on how revisions change the exported incidents. Both functions take cleaned incidents and revisions."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    desc,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from starloom.operators.dedup import keep_first
from starloom.operators.frames import stack
from starloom.operators.key_filter import KeyFilter
from starloom.operators.versions import find_changed_rows
from starloom.plans.incidents import DETAIL_FIELDS, deduplicate_incidents
from starloom.runtime.scratch import materialize


def load_diff(incidents: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the event ids that upserting the revisions would insert or update, with the changed columns."""
    latest_revisions = materialize(
        keep_first(revisions, ["event_id"], [desc("revision_no")])
    )
    revised_id_filter = KeyFilter.fitted(latest_revisions.select("event_id"))
    existing = deduplicate_incidents(
        revised_id_filter.maybe_in(incidents, col("event_id"))
    )
    changed = find_changed_rows(existing, latest_revisions, ["event_id"], DETAIL_FIELDS)
    return changed.select("event_id", "change_kind", "changed_columns", "revision_no")


def counts_as_of(
    incidents: DataFrame, revisions: DataFrame, dates: Sequence[datetime.date]
) -> DataFrame:
    """Return point-in-time incident counts per month and crime type, as of the start of each date.

    A single aggregation per id resolves its state for all dates.
    """
    group_keys = ("year", "month", "crime_type")
    precedence = struct("revision_no", bitwise_not("line_no"))

    def get_state_as_of(date: datetime.date):
        is_known = col("revision_no").isNull() | (col("revised_at").cast("date") < date)
        state = max_by(struct(*group_keys), when(is_known, precedence))
        return struct(lit(date).alias("as_of"), state.alias("state"))

    states = (
        stack([incidents, revisions])
        .groupBy("event_id")
        .agg(array(*map(get_state_as_of, dates)).alias("states"))
    )
    existing = (
        states.select(inline("states"))
        .filter(col("state").isNotNull())
        .select("as_of", "state.*")
    )
    return existing.groupBy("as_of", *group_keys).agg(count("*").alias("incidents"))

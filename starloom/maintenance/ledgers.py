"""State tables that track ingested rows so that late-arriving and duplicate rows are handled correctly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import (
    CHANGE_COLUMN,
    SortOrder,
    added_rows,
    retracted_rows,
    diff_first_rows,
)
from starloom.operators.frames import stack
from starloom.operators.joins import filter_by_keys
from starloom.runtime.scratch import materialize
from starloom.sources.store import Draft


def upsert_first_rows(
    draft: Draft,
    table: str,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    stored_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert into ``table``, keeping the first row per key by ``order_by`` across all batches, and return the changes.

    If ``stored_columns`` is given, only those columns are persisted; incoming changes retain all columns.
    """
    stored_columns = stored_columns or incoming.columns
    if table not in draft:
        draft.declare(table, incoming.select(*stored_columns).schema)
    changes = diff_first_rows(draft.read(table), incoming, keys, order_by)
    if not changes.isEmpty():
        draft.merge(
            table,
            remove=[retracted_rows(changes).select(*keys)],
            add=added_rows(changes).select(*stored_columns),
        )
    return changes


def filter_new_rows(draft: Draft, table: str, df: DataFrame, key: str) -> DataFrame:
    """Materialize and return the rows whose ``key`` is not yet in ``table``. ``key`` must be unique in ``df``.

    The table is filtered to the incoming keys first, since a direct anti join would shuffle all of it for a few rows.
    """
    df = materialize(df)
    if table not in draft:
        return df
    existing_keys = filter_by_keys(draft.read(table).select(key), df.select(key))
    return materialize(df.join(existing_keys, key, "left_anti").select(*df.columns))


def adjust_counts(
    draft: Draft, table: str, changes: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Apply ``changes`` to the per-group ``incidents`` counts and return the groups whose count changed.

    Counts are updated incrementally. Null is a valid group value, and groups whose count reaches zero are removed.
    """
    deltas = materialize(
        changes.groupBy(*group_keys)
        .agg(F.sum(CHANGE_COLUMN).alias("incidents"))
        .filter("incidents != 0")
    )
    combined = stack([draft.read(table), deltas]) if table in draft else deltas
    draft.replace(
        table,
        combined.groupBy(*group_keys)
        .agg(F.sum("incidents").alias("incidents"))
        .filter("incidents > 0"),
    )
    return deltas.select(*group_keys)

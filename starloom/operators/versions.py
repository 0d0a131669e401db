"""Change detection between two table snapshots, and version history across a sequence of snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from starloom.functions.text import matching_names
from starloom.operators.series import with_previous_and_next


def find_changed_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the rows of ``new_df`` that are new or differ in ``tracked_cols``. Both inputs must have unique keys.

    Adds ``change_kind`` ('inserted' or 'updated') and the sorted ``changed_columns``. Comparisons are null-safe.
    """
    joined_df = new_df.join(
        old_df.select(*keys, struct(*tracked_cols).alias("_old")), list(keys), "left"
    )
    is_matched = col("_old").isNotNull()
    changed_columns = matching_names(
        {
            name: is_matched & ~col(name).eqNullSafe(col("_old")[name])
            for name in tracked_cols
        }
    )
    change_kind = when(~is_matched, "inserted").when(
        struct(*tracked_cols) != col("_old"), "updated"
    )
    changes_df = joined_df.withColumns(
        {"change_kind": change_kind, "changed_columns": changed_columns}
    )
    return changes_df.filter(col("change_kind").isNotNull()).drop("_old")


def build_version_history(
    states_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tracked_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return one row per version: each key's first row and every row whose ``tracked_cols`` differ from the previous row.

    Adds ``version_no`` (1-based per key) and ``next`` (the next version's ``version_cols``, or null for the latest).
    """
    state = struct(*tracked_cols)
    with_previous_df = with_previous_and_next(states_df, keys, [order_by], state)
    versions_df = with_previous_df.filter(~state.eqNullSafe(col("previous"))).select(
        *states_df.columns
    )
    return with_previous_and_next(
        versions_df, keys, [order_by], struct(*version_cols), position="version_no"
    ).drop("previous")

"""Build lookups from natural keys to gapless surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StringType

from starloom.operators.dedup import first_seen
from starloom.operators.joins import is_large_scan
from starloom.operators.ordering import number_distinct_keys, with_row_number


def assign_surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    *,
    first_seen_by: str | None = None,
    start: int = 1,
    rare_repeats: bool = False,
) -> DataFrame:
    """Assign a surrogate key to each distinct natural key in ``df`` that contains no nulls.

    Keys are numbered from ``start`` in natural-key order or, if ``first_seen_by`` is set, by each key's minimum
    value in that column. The assignment is deterministic either way. ``rare_repeats`` avoids a separate
    deduplication shuffle where possible.
    """
    valid_df = df.dropna(subset=list(natural_key))
    if first_seen_by:
        distinct_keys = first_seen(valid_df, natural_key, first_seen_by)
        order_by = [first_seen_by, *natural_key]
    elif (
        rare_repeats
        and _can_group_without_normalization(valid_df.select(*natural_key))
        and is_large_scan(valid_df)
    ):
        return number_distinct_keys(valid_df.select(*natural_key), surrogate_key, start)
    else:
        distinct_keys = valid_df.select(*natural_key).distinct()
        order_by = natural_key
    return with_row_number(distinct_keys, order_by, surrogate_key, start).select(
        surrogate_key, *natural_key
    )


def _can_group_without_normalization(keys_df: DataFrame) -> bool:
    """Return whether all key columns are integers or strings with binary collation.

    Spark normalizes floats and collated strings before grouping, which adds a shuffle that breaks range partitioning.
    """
    return all(
        isinstance(field.dataType, IntegralType) or field.dataType == StringType()
        for field in keys_df.schema
    )

"""Zero-fill sparse counts for reports that must include days or pairs with no events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    size,
    struct,
    when,
)


def densify_axis(
    counts: DataFrame, keys: Sequence[str], axis: str, axis_values: Column, measure: str
) -> DataFrame:
    """Return one row per key and element of the constant array ``axis_values``, zero-filling ``measure``.

    ``counts`` must have one row per key and ``axis`` value, and that value must be null or in ``axis_values``.
    The list collected per key is therefore bounded by the axis length (e.g. the calendar), not the data volume.
    """
    entry = when(col(axis).isNotNull(), struct(axis, measure))
    grouped_df = counts.groupBy(*keys).agg(
        map_from_entries(collect_list(entry)).alias("_counted")
    )
    zero_map = map_from_arrays(axis_values, array_repeat(lit(0), size(axis_values)))
    dense_map = map_zip_with(
        zero_map, "_counted", lambda _, zero, count: coalesce(count, zero)
    )
    return grouped_df.select(*keys, explode(dense_map).alias(axis, measure))

"""Window calculations over ordered series of any length.

A plain window processes an entire series in one task. These operators range-partition and sort the rows,
apply the window within each partition of a series, and propagate a one-row summary across partitions.
Only series that span a partition boundary need a summary, so the broadcast is limited to at most two
rows per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from starloom.operators.dedup import SortOrder
from starloom.operators.joins import join_null_safe
from starloom.operators.ordering import (
    ROW_INDEX_COL,
    PARTITION_ID_COL,
    global_row_number,
    sort_into_partitions,
)


def with_previous_and_next(
    df: DataFrame,
    series_keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    position: str | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next``: the nearest non-null ``value`` before and after each row in its series.

    If ``position`` is set, also add a column of that name with the 1-based row number within each series.
    """
    partitioned_df = sort_into_partitions(df, [*series_keys, *order_by])
    neighbours_df = _add_previous_and_next(partitioned_df, series_keys, value)
    if position:
        neighbours_df = (
            _add_running_total(neighbours_df, partitioned_df, series_keys, lit(1))
            .withColumnRenamed("running", position)
            .drop("total")
        )
    return neighbours_df.drop(PARTITION_ID_COL, ROW_INDEX_COL)


def with_running_total(
    df: DataFrame, series_keys: Sequence[str], order_by: SortOrder, weight: Column
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` including the current row, and ``total``, the series total."""
    partitioned_df = sort_into_partitions(df, [*series_keys, *order_by])
    return _add_running_total(partitioned_df, partitioned_df, series_keys, weight).drop(
        PARTITION_ID_COL, ROW_INDEX_COL
    )


def fill_nearest(
    df: DataFrame,
    column: str,
    series_keys: Sequence[str],
    order_by: SortOrder,
    max_distance: int | None = None,
) -> DataFrame:
    """Fill nulls in ``column`` with the nearest non-null value in the series, preferring the earlier row on ties.

    Adds ``distance``, the number of rows to that value (0 if the row was already non-null). Both columns
    are null if there is no value within ``max_distance`` rows. Equivalent to propagating values one row
    at a time for ``max_distance`` passes, but needs only one pass.
    """
    partitioned_df = sort_into_partitions(df, [*series_keys, *order_by])
    has_value = col(column).isNotNull()
    neighbours_df = _add_previous_and_next(
        partitioned_df.withColumn("_row", global_row_number(partitioned_df)),
        series_keys,
        when(has_value, struct("_row", col(column).alias("value"))),
    )
    previous_distance = col("_row") - col("previous._row")
    distance = when(has_value, 0).otherwise(
        least(previous_distance, col("next._row") - col("_row"))
    )
    if max_distance is not None:
        distance = when(distance <= max_distance, distance)
    filled_value = (
        when(has_value, col(column))
        .when(col("distance") == previous_distance, col("previous.value"))
        .when(col("distance").isNotNull(), col("next.value"))
    )
    return (
        neighbours_df.withColumn("distance", distance)
        .withColumn(column, filled_value)
        .select(*df.columns, "distance")
    )


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the total weight and exact weighted percentiles per key, using the nearest-rank method (rounding up)."""
    cumulative_df = with_running_total(histogram_df, keys, [value_col], col(weight_col))
    percentile_exprs = [
        F.min(
            when(col("running") * 100 >= col("total") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.sum(weight_col).alias(weight_col), *percentile_exprs
    )


def compute_median_bounds(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return the one or two distinct values per key whose mean is the exact median of the histogram."""
    cumulative_df = with_running_total(histogram_df, keys, [value_col], col(weight_col))
    contains_midpoint = col("total").between(
        2 * (col("running") - col(weight_col)), 2 * col("running")
    )
    return cumulative_df.filter(contains_midpoint).select(*keys, value_col)


def _preceding_rows_window(
    partition_cols: Sequence[str], order_by: Column
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_cross_partition_aggregates(
    df: DataFrame,
    summaries_df: DataFrame,
    series_keys: Sequence[str],
    before_agg: Column,
    after_agg: Column,
) -> DataFrame:
    """Add ``_before`` and ``_after`` by aggregating the summaries of each series' earlier and later partitions."""
    aggregates_df = summaries_df.select(
        *series_keys,
        PARTITION_ID_COL,
        before_agg.over(
            _preceding_rows_window(series_keys, asc(PARTITION_ID_COL))
        ).alias("_before"),
        after_agg.over(
            _preceding_rows_window(series_keys, desc(PARTITION_ID_COL))
        ).alias("_after"),
    )
    cross_partition_df = aggregates_df.filter(
        col("_before").isNotNull() | col("_after").isNotNull()
    )
    return join_null_safe(
        df, broadcast(cross_partition_df), [*series_keys, PARTITION_ID_COL], "left"
    )


def _add_previous_and_next(
    partitioned_df: DataFrame, series_keys: Sequence[str], value: Column
) -> DataFrame:
    values_df = partitioned_df.withColumn("_value", value)
    non_null_index = when(col("_value").isNotNull(), col(ROW_INDEX_COL))
    boundary_values_df = values_df.groupBy(*series_keys, PARTITION_ID_COL).agg(
        min_by("_value", non_null_index).alias("_first"),
        max_by("_value", non_null_index).alias("_last"),
    )
    last_non_null = last("_value", ignorenulls=True)
    windowed_df = values_df.withColumns(
        {
            "previous": last_non_null.over(
                _preceding_rows_window(
                    [*series_keys, PARTITION_ID_COL], asc(ROW_INDEX_COL)
                )
            ),
            "next": last_non_null.over(
                _preceding_rows_window(
                    [*series_keys, PARTITION_ID_COL], desc(ROW_INDEX_COL)
                )
            ),
        }
    )
    return (
        _with_cross_partition_aggregates(
            windowed_df,
            boundary_values_df,
            series_keys,
            last("_last", ignorenulls=True),
            last("_first", ignorenulls=True),
        )
        .withColumns(
            {
                "previous": coalesce("previous", "_before"),
                "next": coalesce("next", "_after"),
            }
        )
        .drop("_value", "_before", "_after")
    )


def _add_running_total(
    df: DataFrame, partitioned_df: DataFrame, series_keys: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``running`` and ``total``. ``df`` is ``partitioned_df`` plus any columns not needed for the summaries."""
    partition_window = Window.partitionBy(*series_keys, PARTITION_ID_COL).orderBy(
        ROW_INDEX_COL
    )
    windowed_df = df.withColumns(
        {
            "running": F.sum(weight).over(
                partition_window.rowsBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            ),
            "total": F.sum(weight).over(
                partition_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    partition_sums_df = partitioned_df.groupBy(*series_keys, PARTITION_ID_COL).agg(
        F.sum(weight).alias("_sum")
    )
    return (
        _with_cross_partition_aggregates(
            windowed_df, partition_sums_df, series_keys, F.sum("_sum"), F.sum("_sum")
        )
        .fillna(0, ["_before", "_after"])
        .withColumn("running", col("_before") + col("running"))
        .withColumn("total", col("_before") + col("total") + col("_after"))
        .drop("_before", "_after")
    )

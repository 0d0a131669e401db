"""Assign global row numbers without moving all data to a single partition.

An unpartitioned window would sort everything in one task. Instead, the data is range-partitioned and sorted,
rows are numbered within each partition, and each partition's offset is added afterwards.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from starloom.functions.text import typed_literal
from starloom.operators.dedup import SortOrder
from starloom.operators.joins import estimate_partition_count
from starloom.runtime.scratch import materialize

PARTITION_ID_COL = "_slice"
ROW_INDEX_COL = "_place"

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def sort_into_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort ``df`` and add ``PARTITION_ID_COL`` and a zero-based ``ROW_INDEX_COL`` within each partition.

    The result is materialized because Spark resamples the range boundaries each time a sort runs, and all
    downstream steps must see the same boundaries, even after executor loss.
    """
    return materialize(_with_partition_row_index(df.orderBy(*order_by)))


def _with_partition_row_index(sorted_df: DataFrame) -> DataFrame:
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return sorted_df.withColumns(
        {PARTITION_ID_COL: spark_partition_id(), ROW_INDEX_COL: row_index}
    )


def global_row_number(indexed_df: DataFrame, start: int = 0) -> Column:
    """Return a global row number expression for the output of ``sort_into_partitions``.

    If there are multiple partitions, this collects one count per partition to the driver.
    """
    return _partition_offset(indexed_df, lit(1)) + col(ROW_INDEX_COL) + start


def _partition_offset(indexed_df: DataFrame, value: Column) -> Column:
    if len(indexed_df.inputFiles()) <= 1:
        return lit(0)
    totals = dict(indexed_df.groupBy(PARTITION_ID_COL).agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return get(typed_literal(list(offsets), "array<bigint>"), col(PARTITION_ID_COL))


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over all preceding rows. Values must be non-null integers."""
    indexed_df = sort_into_partitions(df, order_by)
    local_sum = F.sum(value_col).over(
        Window.partitionBy(PARTITION_ID_COL).orderBy(ROW_INDEX_COL)
    ) - col(value_col)
    return indexed_df.select(
        *df.columns,
        (_partition_offset(indexed_df, col(value_col)) + local_sum).alias(output_col)
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Prepend ``output_col``, a gapless bigint row number starting at ``start`` in the given order."""
    indexed_df = sort_into_partitions(df, order_by)
    return indexed_df.select(
        global_row_number(indexed_df, start).alias(output_col), *df.columns
    )


def number_distinct_keys(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Number the distinct rows of a stored, unskewed key table in ascending order, like ``with_row_number``.

    Range partitioning co-locates equal keys, so one shuffle handles both deduplication and sorting.
    """
    partitioned_df = df.repartitionByRange(estimate_partition_count(df), *df.columns)
    indexed_df = materialize(
        _with_partition_row_index(
            partitioned_df.distinct().sortWithinPartitions(*df.columns)
        ),
        compression="zstd",
    )
    return indexed_df.select(
        global_row_number(indexed_df, start).alias(output_col), *df.columns
    )


def get_top_rows(
    df: DataFrame, order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1 in ``rank_col``. Each partition keeps only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )

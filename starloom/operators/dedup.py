"""Batch and incremental deduplication by key, using an explicit sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    lit,
    row_number,
    struct,
    xxhash64,
)

from starloom.operators.frames import stack
from starloom.operators.joins import is_large_scan, join_lookup, filter_by_keys
from starloom.operators.key_filter import KeyFilter
from starloom.operators.key_runs import is_bitmap_encodable, bitmap_bucket_and_bit
from starloom.runtime.scratch import materialize

SortOrder = Sequence[str | Column]

# In a changelog, this column is 1 for an added row and -1 for a retracted row.
CHANGE_COLUMN = "change"


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``. Null keys compare equal.

    Spark applies the limit both before and after the shuffle, so a hot key shuffles at most
    ``n`` rows per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key. Unlike ``dropDuplicates``, the result does not depend on partitioning."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def find_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose ``key`` is null or duplicated. Most effective when duplicates are rare.

    Each bucket of adjacent keys is shuffled as one bitmap, and is pruned if its cardinality equals its row count.
    """
    if not (
        is_bitmap_encodable(df.select(key).schema[0].dataType) and is_large_scan(df)
    ):
        return df
    bucket, bit = bitmap_bucket_and_bit(df, key)
    bucketed_df = df.filter(col(key).isNotNull()).withColumn("_run", bucket)
    buckets = bucketed_df.groupBy("_run").agg(
        (bit_count(bit_or(bit)) < count("*")).alias("crowded")
    )
    dup_buckets = materialize(buckets.filter("crowded").select("_run"))
    return stack(
        [
            df.filter(col(key).isNull()),
            join_lookup(bucketed_df, dup_buckets, ["_run"], "left_semi").drop("_run"),
        ]
    )


def split_unique_keys(
    df: DataFrame, keys: Sequence[str | Column], *, rare_repeats: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with known-unique keys and duplicate candidates, keeping each key's rows together.

    Only the keys are shuffled, so a step that leaves unique rows unchanged needs a full-row shuffle only for the
    candidates. Null keys compare equal. If the input is small or expensive to recompute, all rows are candidates.
    With ``rare_repeats``, a single-column key is prefiltered with ``find_duplicate_candidates``.
    """
    if not is_large_scan(df):
        return df.filter(lit(False)), df
    aliases = [f"key_{i}" for i in range(len(keys))]
    candidate_keys = df.select(*keys).toDF(*aliases)
    if rare_repeats and len(aliases) == 1:
        candidate_keys = find_duplicate_candidates(candidate_keys, aliases[0])
    counts = candidate_keys.groupBy(*aliases).count()
    dup_filter = KeyFilter.fitted(
        materialize(
            counts.filter(col("count") > 1).select(xxhash64(*aliases).alias("key"))
        )
    )
    return dup_filter.surely_out(df, xxhash64(*keys)), dup_filter.maybe_in(
        df, xxhash64(*keys)
    )


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Apply ``keep_first`` to a stored table with mostly unique keys. Known-unique rows skip the shuffle."""
    unique_df, candidates_df = split_unique_keys(df, keys)
    return unique_df.unionByName(keep_first(candidates_df, keys, order_by))


def first_seen(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return each distinct key with its minimum ``order_col`` value."""
    return df.groupBy(*keys).agg(F.min(order_col).alias(order_col))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the mode of pre-counted values, breaking ties by the smallest value."""
    return F.min(struct(-col(count_col), col(value_col).alias("value")))["value"]


def diff_first_rows(
    existing_df: DataFrame, new_df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Compute the changes to each key's first row from merging ``new_df`` into ``existing_df``.

    Returns a materialized changelog of the new rows that now rank first and the existing rows they replace.
    Ties keep the existing row, so replaying a batch is idempotent. Keys must be non-null.
    """
    candidates_df = materialize(
        deduplicate(new_df, keys, order_by).withColumn(CHANGE_COLUMN, lit(1))
    )
    if existing_df.isEmpty():
        return candidates_df
    matched_df = keep_first(
        filter_by_keys(existing_df, candidates_df.select(*keys)), keys, order_by
    )
    union_df = stack([candidates_df, matched_df.withColumn(CHANGE_COLUMN, lit(-1))])
    is_first = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by, CHANGE_COLUMN))
        == 1
    )
    return materialize(
        union_df.withColumn("_wins", is_first)
        .filter(col("_wins") == (col(CHANGE_COLUMN) == 1))
        .drop("_wins")
    )


def added_rows(changes: DataFrame) -> DataFrame:
    """Return the rows added by a changelog."""
    return changes.filter(col(CHANGE_COLUMN) == 1).drop(CHANGE_COLUMN)


def retracted_rows(changes: DataFrame) -> DataFrame:
    """Return the rows retracted by a changelog."""
    return changes.filter(col(CHANGE_COLUMN) == -1).drop(CHANGE_COLUMN)

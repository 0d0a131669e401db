"""Join strategies that handle skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from starloom.operators.frames import column_named, stack
from starloom.operators.key_filter import KeyFilter
from starloom.runtime.scratch import materialize

BUCKETS_PER_PARTITION = 16

# Broadcast threshold for measured lookups when Spark's estimate-based auto-broadcast is disabled.
ALWAYS_SAFE_BYTES = 2 * 1024 * 1024

# The broadcast threshold applies to on-disk size, so allow this multiple of it in memory.
MEMORY_PER_FILE_BYTE = 8

# Input-to-lookup row ratio above which it is worth filtering out unmatched rows before the shuffle.
FILTER_FROM_RATIO = 3

# Approximate limit on distinct keys in memory per task. Larger tables get more tasks to avoid spilling.
KEYS_PER_TASK = 1_000_000

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def can_broadcast(table: DataFrame) -> bool:
    """Return whether a lookup is small enough to broadcast, both on disk and in memory.

    Parquet dictionary-encodes repeated values, so small files can be very large in memory. The in-memory size is
    measured unless all columns are fixed-width and the table would fit even at one row per byte on disk.
    """
    disk_bytes = _estimate_size_bytes(table)
    threshold = _get_broadcast_threshold(table)
    if disk_bytes > threshold:
        return False
    row_width = 8 * (len(table.columns) + 2)
    memory_budget = MEMORY_PER_FILE_BYTE * threshold
    varlen_cols = [
        column_named(field.name)
        for field in table.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    if not varlen_cols and disk_bytes * row_width <= memory_budget:
        return True
    row_bytes = sum(
        (zeroifnull(octet_length(column.cast("string"))) for column in varlen_cols),
        lit(row_width),
    )
    return (
        table.coalesce(1).agg(F.sum(row_bytes)).collect()[0][0] or 0
    ) <= memory_budget


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(table: DataFrame) -> int:
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold if threshold >= 0 else ALWAYS_SAFE_BYTES


def _is_file_scan(rows: DataFrame) -> bool:
    """Return whether the plan reads files without a shuffle, so recomputing it is cheap and preserves row order."""
    nodes = [rows._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        is_broadcast = (
            node.nodeName() == "Join"
            and "broadcast" in node.hint().rightHint().toString()
        )
        if not is_broadcast and node.nodeName() not in (
            "Project",
            "Filter",
            "Generate",
            "Union",
            "LogicalRelation",
        ):
            return False
        nodes += _scala_seq_to_list(node.children())
    return True


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def is_large_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a file scan large enough to be worth rescanning to avoid a shuffle."""
    if not _is_file_scan(rows):
        return False
    leaves = _scala_seq_to_list(
        rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    )
    return sum(
        int(leaf.stats().sizeInBytes()) for leaf in leaves
    ) > _get_broadcast_threshold(rows)


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a stored table to one partition if its files are within the broadcast threshold.

    This lets it be grouped and joined without a shuffle.
    """
    return (
        table.coalesce(1)
        if _estimate_size_bytes(table) <= _get_broadcast_threshold(table)
        else table
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large input to a stored or materialized ``lookup``, keeping the columns of ``rows`` first.

    A lookup that passes the size check is broadcast to avoid shuffling ``rows``. A larger one uses a shuffle
    join with hot keys salted; if it has far fewer rows than ``rows``, a Bloom filter limits the shuffle to
    possible matches. ``how`` is inner, left, left_semi or left_anti.
    """
    keys = list(keys)
    if can_broadcast(lookup):
        joined_df = rows.join(broadcast(lookup), keys, how)
    else:
        joined_df = _shuffle_join(rows, lookup, keys, how)
    return joined_df.select(
        *map(column_named, dict.fromkeys(rows.columns + joined_df.columns))
    )


def _shuffle_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    rows = rows if _is_file_scan(rows) else materialize(rows)
    key_hash = xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])
    if rows.count() <= FILTER_FROM_RATIO * lookup.count():
        return _salted_join(rows, lookup, keys, key_hash, how)
    bloom_filter = KeyFilter.fitted(lookup.select(key_hash.alias("key")))
    joined_df = _salted_join(
        bloom_filter.maybe_in(rows, key_hash), lookup, keys, key_hash, how
    )
    return (
        joined_df
        if how in ("inner", "left_semi")
        else stack([joined_df, bloom_filter.surely_out(rows, key_hash)])
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], key_hash: Column, how: str
) -> DataFrame:
    """Join with hot keys salted, replicating only their lookup rows across the salt values.

    Rows are counted per hash bucket rather than per key, which keeps the aggregate small when most keys are
    unique. A bucket is skewed if it has more rows than an average shuffle partition, so there are fewer skewed
    buckets than partitions, which bounds their broadcast size. The salt is derived from a row's position in the
    stored input, so identical rows are spread out and task retries assign the same salts.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(key_hash, lit(num_partitions * BUCKETS_PER_PARTITION)).alias(
        "_bucket"
    )
    counts = materialize(
        rows.groupBy(bucket)
        .count()
        .coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    )
    target_rows = max(
        1.0, (counts.agg(F.sum("count")).first()[0] or 0) / num_partitions
    )
    skewed = counts.select(
        "_bucket", ceil(col("count") / target_rows).alias("_lanes")
    ).filter(col("_lanes") > 1)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = (
            df.select("*", bucket)
            .join(broadcast(skewed), "_bucket", "left")
            .fillna({"_lanes": 1})
        )
        return bucketed_df.withColumn("_lane", salt).drop("_bucket", "_lanes")

    salted_df = with_salt(
        rows.withColumn("_lane", monotonically_increasing_id()),
        pmod(xxhash64("_lane"), "_lanes"),
    )
    replicated_lookup = with_salt(
        lookup, explode(F.sequence(lit(0), col("_lanes") - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_lane"], how).drop("_lane")


def estimate_partition_count(table: DataFrame) -> int:
    """Estimate how many partitions a stored or materialized table needs for each task's keys to fit in memory."""
    return max(
        math.ceil(table.count() / KEYS_PER_TASK),
        table.sparkSession.sparkContext.defaultParallelism,
    )


def join_long_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join unskewed ``rows`` to a narrow ``lookup`` with unique keys.

    A large stored lookup uses a shuffle hash join to avoid sorting, repartitioned to bound each task's hash table.
    """
    if not _is_file_scan(lookup) or _estimate_size_bytes(lookup) <= min(
        _get_broadcast_threshold(lookup), ALWAYS_SAFE_BYTES
    ):
        return rows.join(lookup, list(keys), how)
    num_partitions = estimate_partition_count(lookup)
    return rows.repartition(num_partitions, *keys).join(
        lookup.repartition(num_partitions, *keys).hint("shuffle_hash"), list(keys), how
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``keys``, which must be stored or materialized.

    A large table is first filtered to the min/max range of each key column. The predicate is pushed down to the
    Parquet scan, so a batch of recent dates or IDs can skip older files based on their statistics.
    """
    if _estimate_size_bytes(rows) > _get_broadcast_threshold(rows):
        rows = _filter_by_key_ranges(rows, keys)
    return join_lookup(rows, keys, keys.columns, "left_semi")


def _filter_by_key_ranges(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to the min/max range of each column in ``keys``.

    Bounds are collected as strings to avoid time zone conversion of timestamps in Python.
    """
    columns = list(map(column_named, keys.columns))
    ranges = keys.agg(
        *[
            array(F.min(column), F.max(column)).cast("array<string>")
            for column in columns
        ]
    ).first()
    for column, field, bounds in zip(columns, keys.schema, ranges):
        rows = rows.filter(
            column.between(*[lit(bound).cast(field.dataType) for bound in bounds])
        )
    return rows


def with_group_count(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add each key's row count as column ``name``, or null if the key contains a null. ``rows`` is read twice.

    Counts are aggregated and joined back because a window would send all rows of a hot key to one task.
    """
    return join_lookup(rows, compute_group_counts(rows, keys, name), keys)


def compute_group_counts(
    rows: DataFrame, keys: Sequence[str], name: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialize one row per key with its row count and ``extra_cols``, which must be constant within each key."""
    extra_aggs = [first(column).alias(column) for column in extra_cols]
    return materialize(rows.groupBy(*keys).agg(count("*").alias(name), *extra_aggs))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )

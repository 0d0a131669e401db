"""Sum per-partition arrays, such as gradients, in shards to avoid a single-reducer bottleneck."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from starloom.runtime.shipping import ship_library

ComputeFn = Callable[[Iterator[pa.RecordBatch]], np.ndarray]
ComputeShardsFn = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]
FinalizeFn = Callable[[np.ndarray], np.ndarray]

_NUM_SHARDS = 256
_NUM_FETCHES = 16
_SCHEMA = "part long, numbers binary"


def sum_over_partitions(
    rows: DataFrame, compute: ComputeFn, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the results of ``compute`` over all partitions, sharding the reduction across tasks."""
    ship_library(rows.sparkSession)
    shards = rows.mapInArrow(partial(_compute_shards, compute), _SCHEMA).repartition(
        "part"
    )
    sums = (
        shards.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(_sum_shards, _SCHEMA)
        .toArrow()
    )
    total = np.zeros(shape, np.float32)
    shard_views = np.array_split(total.reshape(-1), _NUM_SHARDS)
    for shard_id, values in zip(sums["part"].to_pylist(), sums["numbers"]):
        shard_views[shard_id][:] = np.frombuffer(values.as_buffer(), np.float32)
    return total


def sum_in_parts(
    rows: DataFrame, compute: ComputeShardsFn, finish: FinalizeFn
) -> Iterator[tuple[int, np.ndarray]]:
    """Sum each shard from ``compute`` over all partitions; yield its index and ``finish`` of its flattened sum.

    The raw sums stay on the executors. Results are fetched in evenly sized partitions, omitting all-zero shards.
    The shuffle files are as large as the arrays, so they are cleaned up eagerly.
    """
    ship_library(rows.sparkSession)
    shards = rows.mapInArrow(
        lambda batches: _to_record_batches(enumerate(compute(batches))), _SCHEMA
    )
    partitioned = shards.repartitionById(
        _NUM_FETCHES, pmod("part", lit(_NUM_FETCHES)).cast("int")
    )
    sums = partitioned.mapInArrow(
        partial(_sum_shards, finish=finish), _SCHEMA
    ).rdd.persist(StorageLevel.DISK_ONLY)
    try:
        # Materialize in parallel first; toLocalIterator alone would compute the partitions sequentially.
        sums.count()
        sums.cleanShuffleDependencies(blocking=True)
        for shard_id, values in sums.toLocalIterator():
            yield shard_id, np.frombuffer(values, np.float32)
    finally:
        sums.unpersist(blocking=True)


def _compute_shards(
    compute: ComputeFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        enumerate(np.array_split(compute(batches).reshape(-1), _NUM_SHARDS))
    )


def _sum_shards(
    batches: Iterator[pa.RecordBatch], finish: FinalizeFn = np.asarray
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for shard_id, values in zip(batch["part"].to_pylist(), batch["numbers"]):
            totals[shard_id] = totals.get(shard_id, np.float64(0)) + np.frombuffer(
                values.as_buffer(), np.float32
            )
    return _to_record_batches(
        (shard_id, finish(total.astype(np.float32)))
        for shard_id, total in totals.items()
    )


def _to_record_batches(
    shards: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for shard_id, values in shards:
        if values.any():
            yield pa.record_batch(
                {"part": [shard_id], "numbers": [values.astype(np.float32).tobytes()]}
            )

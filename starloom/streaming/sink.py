"""Publish each micro-batch to a table store exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from starloom.errors import StarloomError
from starloom.operators.frames import stack
from starloom.runtime.scratch import materialize
from starloom.sources.store import Draft, TableStore

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def publish_batches(
    stream_df: DataFrame,
    store: TableStore,
    stream_name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    *,
    interval: str | None = None,
    output_mode: str = "append",
    pin_batches: bool = True,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` to update the store for each micro-batch.

    The batch ID is committed atomically with the changes, so a batch that Spark replays after a restart
    is skipped if it was already committed. With ``pin_batches``, the batch is materialized first, so
    ``process_batch`` can reuse it without rereading the source or updating the state twice.
    """
    batch_id_key = f"stream:{stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.edit() as draft:
            last_batch_id = draft.notes.get(batch_id_key, -1)
            if batch_id > last_batch_id:
                process_batch(
                    draft,
                    materialize(batch_df, store.spark) if pin_batches else batch_df,
                )
                draft.notes[batch_id_key] = batch_id
            elif batch_id == last_batch_id:
                # Spark commits the query's state only if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise StarloomError(
                    f"the checkpoint of stream {stream_name} is older than the tables in {store.location}"
                )

    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.location}/_streams/{stream_name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with _default_to_rocksdb_state_store(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use RocksDB if no provider is set, to keep state off-heap: it never expires without a watermark."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def multiplex_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union streams, with one struct column each, so they share a checkpoint and commit together in every batch."""
    return stack(
        stream_df.select(struct("*").alias(name)) for name, stream_df in streams.items()
    )


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a multiplexed micro-batch."""
    return batch_df.filter(col(stream_name).isNotNull()).select(f"{stream_name}.*")

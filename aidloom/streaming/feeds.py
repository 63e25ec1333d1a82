"""Helpers for reading file streams and writing streams to a table store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aidloom.runtime.session import session_settings
from aidloom.runtime.sizing import (
    LEAST_BYTES_PER_TASK,
    estimate_input_bytes,
    compute_task_count,
)
from aidloom.sinks.store import Release, Store

REPLAY_BYTES_PER_FILE = 64 << 20

# State grows with every new key, so keep it on disk. With changelog checkpointing, a batch uploads only its changes.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def write_feed(
    df: DataFrame, folder: str, order_by: Sequence[str], num_batches: int
) -> int:
    """Write a stored table as range-partitioned files for backfilling a stream, and return the file count per batch."""
    batch_bytes = estimate_input_bytes(df) / num_batches
    files_per_batch = compute_task_count(
        df.sparkSession, batch_bytes, LEAST_BYTES_PER_TASK, REPLAY_BYTES_PER_FILE
    )
    df.repartitionByRange(num_batches * files_per_batch, *order_by).write.parquet(
        folder
    )
    return files_per_batch


def start_into_store(
    stream: DataFrame,
    store: Store,
    name: str,
    apply: Callable[[Release, DataFrame], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes one release per micro-batch, exactly once.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is detected and skipped.
    The query triggers every ``interval``, such as ``"1 minute"``. Without one, it processes all available data and
    stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        if batch_id <= store.state.get("batches", {}).get(name, -1):
            # Force evaluation, since stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.update() as release:
            apply(release, batch_df)
            release.state.setdefault("batches", {})[name] = batch_id

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", store.checkpoint_location(name)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def start_upserts(
    aggregated_df: DataFrame,
    store: Store,
    table: str,
    keys: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Keep a stored table in sync with a streaming aggregation by upserting only the rows each batch changes."""

    def upsert_batch(release: Release, changed_df: DataFrame) -> None:
        release.upsert(table, changed_df, keys)

    with session_settings(aggregated_df.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return start_into_store(
            aggregated_df, store, table, upsert_batch, "update", interval
        )

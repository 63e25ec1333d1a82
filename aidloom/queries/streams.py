"""Queries that backfill each streaming job from a stored table in several micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aidloom.plans.load import Loader
from aidloom.queries.inputs import Inputs
from aidloom.queries.stored import stored_record_rows
from aidloom.runtime.scratch import temporary_folder
from aidloom.runtime.session import session_settings
from aidloom.runtime.sizing import estimate_input_bytes
from aidloom.sinks.store import Store
from aidloom.sources.tables import SCHEMAS
from aidloom.streaming import jobs
from aidloom.streaming.feeds import read_feed, write_feed

BATCHES = 3
FEED_BYTES_PER_PARTITION = 1 << 20

_ARRIVAL_ORDER = ("received_at", "update_id")


def _backfill(
    inputs: Inputs,
    table: str,
    order_by: Sequence[str],
    start_query: Callable[[DataFrame, Store], StreamingQuery],
) -> Store:
    """Run a streaming job over an entire table and return its output store.

    Stateful streams can't coalesce shuffle partitions, so the partition count is reduced up front for small feeds.
    """
    spark = inputs.spark
    store = inputs.new_store()
    source_df = inputs[table]
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = min(
        int(spark.conf.get(conf_key)),
        2 + estimate_input_bytes(source_df) // FEED_BYTES_PER_PARTITION,
    )
    with temporary_folder(spark, "feed") as folder:
        files_per_batch = write_feed(source_df, f"{folder}/{table}", order_by, BATCHES)
        with session_settings(spark, {conf_key: str(num_partitions)}):
            query = start_query(
                read_feed(spark, f"{folder}/{table}", SCHEMAS[table], files_per_batch),
                store,
            )
        query.awaitTermination()
    return store


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the datasets into the raw tables and return all loaded records."""
    inputs = Inputs(spark, data_dir)
    loader = Loader(inputs.standard())
    store = _backfill(
        inputs,
        "dump_files",
        ["path"],
        lambda files, target: jobs.load_files(files, target, loader),
    )
    records = stored_record_rows(store)
    return records.select(
        "path", "pos", "filetype", "prefix", "version", "identifier", "transactions"
    )


def stream_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each changed dataset."""
    store = _backfill(
        Inputs(spark, data_dir),
        "file_updates",
        _ARRIVAL_ORDER,
        jobs.track_current_files,
    )
    return store.read(jobs.CURRENT_FILES)


def stream_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dataset changes, deletions and late arrivals per publisher and day."""
    store = _backfill(
        Inputs(spark, data_dir),
        "file_updates",
        _ARRIVAL_ORDER,
        jobs.count_daily_updates,
    )
    return store.read(jobs.DAILY_UPDATES)


def stream_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type of each field, updated incrementally as rows arrive."""
    store = _backfill(
        Inputs(spark, data_dir),
        "raw_objects",
        ["id", "object_key"],
        jobs.track_field_types,
    )
    return store.read(jobs.FIELD_TYPES)


def stream_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD spending per month and country, updated incrementally as transactions arrive."""
    inputs = Inputs(spark, data_dir)

    def start_query(transactions: DataFrame, store: Store) -> StreamingQuery:
        return jobs.track_monthly_spend(
            replace(inputs.linked(), transactions=transactions),
            inputs.conversion(),
            store,
        )

    return _backfill(inputs, "aid_transactions", ["_link"], start_query).read(
        jobs.MONTHLY_SPEND
    )

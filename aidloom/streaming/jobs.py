"""Streaming jobs. Each starts a query that keeps tables in a store up to date and resumes from its checkpoint.

No job uses a watermark, because updates must be applied however late they arrive. State holds one row per update, path
or field, never includes file content, and is kept off-heap in Spark's RocksDB state store.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aidloom.analysis.spending import (
    IS_SPENDING,
    MONTHLY_INPUTS,
    MONTHLY_KEYS,
    monthly_shares,
    monthly_spend,
)
from aidloom.functions import lineage
from aidloom.operators.allocation import AllocationShares
from aidloom.operators.augment import augment_transactions, default_sector_candidates
from aidloom.operators.census import resolve_types, extract_typed_values
from aidloom.operators.currency import CurrencyConversion, build_activity_join
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import prefilter_bucketed_tables
from aidloom.operators.updates import UPDATE_ORDER
from aidloom.plans.load import DATASETS, Loader, unfinished
from aidloom.runtime.scratch import stage_bucketed
from aidloom.runtime.session import map_concurrently, session_settings
from aidloom.sinks.store import Release, Store
from aidloom.sources.dump import Dump
from aidloom.sources.tables import LinkedTables
from aidloom.streaming.feeds import start_into_store, start_upserts

CURRENT_FILES = "current_files"
DAILY_UPDATES = "daily_updates"
FIELD_TYPES = "field_types"
MONTHLY_SPEND = "monthly_spend"

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"

# Every batch reads the table of loaded datasets, so compact it periodically.
BATCHES_PER_COMPACTION = 32

# Lets a task with a single bucket write without sorting. It falls back to sorting if it sees a second bucket.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def load_files(
    files: DataFrame, store: Store, loader: Loader, interval: str | None = None
) -> StreamingQuery:
    """Append records from incoming datasets to the raw tables, skipping paths already listed in `DATASETS`."""

    def load_batch(release: Release, batch_df: DataFrame) -> None:
        loader.add(release, unfinished(release, Dump(batch_df)), release.number)
        if release.number % BATCHES_PER_COMPACTION == 0:
            release.compact(DATASETS)

    return start_into_store(files, store, "load_files", load_batch, interval=interval)


def track_current_files(
    updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``current_files``: the latest update and state (live, broken or deleted) of each changed path."""
    inspected = (
        Dump(updates.dropDuplicates(["update_id"]))
        .inspect()
        .selectExpr(
            "path",
            "fetched_at",
            "update_id",
            "action",
            "CASE WHEN action = 'delete' THEN 'deleted' WHEN status = 'ok' THEN 'live' ELSE 'broken' END AS state",
            "IF(action = 'delete', 0, records) AS records",
        )
    )
    files = summarise(
        inspected,
        ["path"],
        winner=f"max(struct({UPDATE_ORDER}, action, state, records))",
        updates="count(*)",
    )
    columns = [
        "winner.update_id",
        "winner.action",
        "winner.fetched_at",
        "updates",
        "winner.state",
        "winner.records",
    ]
    return start_upserts(
        files.select("path", *columns), store, CURRENT_FILES, ["path"], interval
    )


def count_daily_updates(
    updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_updates``: counts of puts, deletes and late arrivals per publisher and day."""
    deduplicated = updates.selectExpr(
        "update_id",
        "date(fetched_at) AS day",
        f"{lineage.prefix()} AS prefix",
        "action",
        "fetched_at",
        f"received_at > fetched_at + {LATE_ARRIVAL_THRESHOLD} AS is_late",
    ).dropDuplicates(["update_id"])
    daily_counts = summarise(
        deduplicated,
        ["day", "prefix"],
        puts="count_if(action = 'put')",
        deletes="count_if(action = 'delete')",
        late="count_if(is_late)",
        last_fetched="max(fetched_at)",
    )
    return start_upserts(
        daily_counts, store, DAILY_UPDATES, ["day", "prefix"], interval
    )


def track_field_types(
    objects: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``field_types``: the type and count of each field. Fields with conflicting types widen to text."""
    field_types = resolve_types(
        extract_typed_values(objects).selectExpr("*", "1L AS count")
    )
    return start_upserts(
        field_types, store, FIELD_TYPES, ["object_type", "key"], interval
    )


def track_monthly_spend(
    tables: LinkedTables,
    conversion: CurrencyConversion,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``monthly_spend``: USD per month and country, from streaming transactions joined to static tables.

    The static tables are pruned and staged once, bucketed by their join keys. Each batch selects its matching rows
    without shuffling those tables, aggregates its own totals and adds them to the stored totals. Currency lookup,
    aggregation and allocation share one shuffle by activity and one hot-key detection pass.
    """
    shares = monthly_shares(AllocationShares.of(tables.sectors, tables.places))
    static_tables = [
        (
            tables.activities.select("_link_activity", "defaultcurrency"),
            "_link_activity",
        ),
        (shares.sectors, "_link_activity"),
        (shares.places, "_link_activity"),
        (
            default_sector_candidates(tables.transaction_sectors).drop(
                "_link_activity"
            ),
            "_link_transaction",
        ),
    ]
    *per_activity, per_transaction = map_concurrently(
        store.spark, lambda entry: stage_bucketed(*entry), static_tables
    )

    def merge_batch(release: Release, batch_df: DataFrame) -> None:
        activities, sectors, places = prefilter_bucketed_tables(
            per_activity, batch_df.select("_link_activity")
        )
        (txn_sectors,) = prefilter_bucketed_tables(
            [per_transaction], batch_df.selectExpr("_link AS _link_transaction")
        )
        batch_tables = replace(
            tables,
            transactions=batch_df,
            activities=activities,
            transaction_sectors=txn_sectors,
        )
        batch_shares = AllocationShares(sectors, places)
        activity_join = build_activity_join(batch_df)
        totals = monthly_spend(
            augment_transactions(batch_tables, conversion, activity_join),
            batch_shares,
            activity_join,
        )
        if MONTHLY_SPEND in release:
            sum_exprs = {
                name: f"sum({name})"
                for name in totals.columns
                if name not in MONTHLY_KEYS
            }
            totals = summarise(
                totals.union(release.read(MONTHLY_SPEND)), MONTHLY_KEYS, **sum_exprs
            )
        release.write(MONTHLY_SPEND, totals)

    # Filters and projections inside foreachBatch aren't pushed down to the file scan, so apply them to the stream.
    spending = tables.transactions.where(IS_SPENDING).select(MONTHLY_INPUTS)
    with session_settings(spending.sparkSession, _CONCURRENT_WRITER_CONF):
        return start_into_store(
            spending, store, MONTHLY_SPEND, merge_batch, interval=interval
        )

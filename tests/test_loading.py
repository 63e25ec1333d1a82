"""Tests for loading, stream restart recovery, and late or duplicate updates."""

from __future__ import annotations

import json
import re
from dataclasses import replace
from datetime import date

import pytest

from aidloom.kinds import ACTIVITY
from aidloom.operators.currency import CurrencyConversion
from aidloom.queries.inputs import Inputs
from aidloom.runtime.files import list_files
from aidloom.sinks import store as store_module
from aidloom.sources.standard import Standard
from aidloom.sources.tables import SCHEMAS, LinkedTables
from aidloom.streaming import jobs
from aidloom.streaming.feeds import read_feed
from tests.support.frames import make_df
from tests.support.odd_rows import activities, update

# Synthetic test data; the third file is intentionally truncated.
FILES = [
    ("data/p/1.xml", "activity", activities("A", "B")),
    ("data/p/2.xml", "activity", activities("C")),
    ("data/p/3.xml", "activity", activities("X")[:-5]),
    ("data/p/4.xml", "activity", activities("D")),
]


def read_stored_activities(store) -> list[tuple]:
    store.refresh()
    return sorted(
        store.read(ACTIVITY.raw_table).select("id", "object.aid-identifier").collect()
    )


def inject_publish_failure(
    monkeypatch, release_number: int, after_publishing: bool
) -> None:
    """Make the job fail once, immediately before or after it publishes the given release."""
    original_publish = store_module.create_text

    def publish_with_failure(spark, location, text):
        should_fail = json.loads(text)["number"] == release_number
        if after_publishing or not should_fail:
            original_publish(spark, location, text)
        if should_fail:
            monkeypatch.undo()
            raise RuntimeError("stopped")

    monkeypatch.setattr(store_module, "create_text", publish_with_failure)


class Feed:
    def __init__(self, spark, folder, table: str):
        self.spark = spark
        self.folder = str(folder / "feed")
        self.table = table

    def add(self, *rows) -> Feed:
        make_df(self.spark, self.table, rows).coalesce(1).write.parquet(
            self.folder, mode="append"
        )
        return self

    def stream(self):
        return read_feed(
            self.spark, self.folder, SCHEMAS[self.table], files_per_batch=1
        )


def test_only_sampled_files_are_unpacked(spark, data_dir):
    assert (
        0
        < list_files(
            spark, f"{Inputs(spark, data_dir).unpacked_dump(3).folder}/data"
        ).count()
        <= 3
    )


def test_replaying_published_batch_after_failure_is_idempotent(
    spark, store, tmp_path, monkeypatch
):
    payment = {
        "_link": "1.transaction.0",
        "_link_activity": "1",
        "transactiontype_code": "3",
        "value": 5.0,
    }
    feed = (
        Feed(spark, tmp_path, "aid_transactions")
        .add(payment)
        .add(payment | {"_link": "1.transaction.1"})
    )
    tables = LinkedTables(*(make_df(spark, name, []) for name in LinkedTables.NAMES))
    activities_df = make_df(
        spark, "activities", [{"_link_activity": "1", "defaultcurrency": "USD"}]
    )
    conversion = CurrencyConversion(
        make_df(spark, "exchange_rates", []), date(2024, 6, 30)
    )

    def run_stream() -> None:
        streaming_tables = replace(
            tables, activities=activities_df, transactions=feed.stream()
        )
        jobs.track_monthly_spend(streaming_tables, conversion, store).awaitTermination()

    inject_publish_failure(monkeypatch, 1, after_publishing=True)
    with pytest.raises(Exception, match="stopped"):
        run_stream()
    run_stream()
    assert store.read(jobs.MONTHLY_SPEND).collect() == [(None, None, 2, 0, 10.0)]


@pytest.mark.parametrize(
    ("job", "table", "wanted"),
    [
        (
            jobs.track_current_files,
            jobs.CURRENT_FILES,
            {"update_id": 1, "updates": 2, "state": "deleted"},
        ),
        (
            jobs.count_daily_updates,
            jobs.DAILY_UPDATES,
            {"puts": 1, "deletes": 1, "late": 1},
        ),
    ],
    ids=["current files", "daily updates"],
)
def test_update_streams_recover_state_after_restart(
    spark, store, tmp_path, monkeypatch, job, table, wanted
):
    delete = update(1, "data/p/1.xml", 5, 5, None)
    older_put = update(2, "data/p/1.xml", 4, 300, activities("A"))
    feed = Feed(spark, tmp_path, "file_updates").add(delete)
    inject_publish_failure(monkeypatch, 1, after_publishing=True)
    with pytest.raises(Exception, match="stopped"):
        job(feed.stream(), store).awaitTermination()
    query = job(feed.add(delete, older_put).stream(), store)
    query.awaitTermination()
    assert all(
        "rocksdbPutCount" in operator.customMetrics
        for operator in query.lastProgress.stateOperators
    )
    assert [row.asDict() for row in store.read(table).select(*wanted).collect()] == [
        wanted
    ]


def test_field_type_widens_to_string_across_runs(spark, store, tmp_path):
    feed = Feed(spark, tmp_path, "raw_objects")
    for value, expected in (
        (1, ("number", "number", 1)),
        ("2024-01-30", ("string", "datetime,number", 2)),
    ):
        feed.add({"object_type": "t", "object": json.dumps({"a": value, "b": None})})
        jobs.track_field_types(feed.stream(), store).awaitTermination()
        assert store.read(jobs.FIELD_TYPES).collect() == [("t", "a", *expected)]

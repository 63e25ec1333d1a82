"""Tests for publishing tables: atomic releases, upserts and the SQL namespace."""

from __future__ import annotations

import pytest

from aidloom.sinks import store as store_module
from aidloom.sinks.store import Store
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df


def make_key_value_df(spark, *rows: tuple):
    return make_df(spark, "key STRING, value INT", rows)


def publish(store: Store, **values_by_table: int) -> None:
    with store.replace() as release:
        for name, value in values_by_table.items():
            release.write(name, make_key_value_df(store.spark, ("a", value)))


def test_release_replaces_all_tables_and_rolls_back_on_failure(spark, store):
    publish(store, kept=1, gone=1)
    expected_superseded = {store.location("kept"), store.location("gone")}
    with pytest.raises(ZeroDivisionError), store.replace() as release:
        release.write("kept", make_key_value_df(spark, ("a", 2)))
        expected_superseded.add(release.location("kept"))
        raise ZeroDivisionError
    assert Store(spark, store.root).read("kept").collect() == [("a", 1)]
    publish(store, kept=3)
    reopened_store = Store(spark, store.root)
    assert reopened_store.names == ["kept"] and reopened_store.read(
        "kept"
    ).collect() == [("a", 3)]
    assert set(reopened_store.superseded()) == expected_superseded


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.replace():
        publish(Store(spark, store.root), first=1)
    assert Store(spark, store.root).names == ["first"]


def test_upserts_and_deletes_apply_in_order_and_survive_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGES", 2)
    with store.update() as release:
        release.append(
            "t",
            make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)),
        )
        release.upsert("t", make_key_value_df(spark, ("a", 3), (None, 3)), ["key"])
    with store.update() as release:
        release.delete(
            "t", make_key_value_df(spark, ("b", 0), ("unknown", 0)).select("key")
        )
        release.append("t", make_key_value_df(spark, ("b", 4)))
    assert_same_rows(
        store.read("t").collect(), [("a", 3), ("b", 4), ("c", 1), (None, 3)]
    )
    with store.update() as release:
        release.upsert("t", make_key_value_df(spark, ("c", 5)), ["key"])
    assert_same_rows(
        spark.read.parquet(store.location("t")).collect(),
        [("a", 3), ("b", 4), ("c", 5), (None, 3)],
    )


def test_append_rejects_schema_mismatch(spark, store):
    publish(store, t=1)
    with pytest.raises(ValueError, match="don't fit"), store.update() as release:
        release.append(
            "t", make_key_value_df(spark, ("b", 2)).selectExpr("*", "1 AS added")
        )

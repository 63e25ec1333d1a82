"""Tests for counting a build's rows and comparing two builds whose records have different ids."""

from __future__ import annotations

import re

from aidloom.analysis.published import compare_builds, get_row_counts
from aidloom.kinds import KINDS
from aidloom.operators.catalog import TABLES_TABLE, TABLES_SCHEMA
from aidloom.runtime.session import session_settings
from aidloom.sinks.store import Store
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df, get_query_plan


def build(spark, store_dir, first_id: int, values: list[float]) -> Store:
    """Create a store with large raw tables and one transaction per value, all linked to the first record."""
    raw_df = spark.range(0, 1_000, 1, 1).selectExpr(
        f"id + {first_id} AS id",
        "'a.xml' AS path",
        "int(id) AS pos",
        "sha2(string(id), 512) AS object",
    )
    rows = [
        (f"{first_id}.transaction.{n}", str(first_id), "a", value)
        for n, value in enumerate(values)
    ]
    schema = "_link STRING, _link_activity STRING, prefix STRING, value_usd DOUBLE"
    store = Store(spark, str(store_dir))
    with store.replace() as release:
        for kind in KINDS:
            release.write(kind.raw_table, raw_df)
        release.write("transaction", make_df(spark, schema, rows))
    return store


def test_compare_shuffles_rows_once_and_sorts_by_digest_with_large_records(
    spark, tmp_path
):
    builds = build(spark, tmp_path / "rebuilt", 7, [1.0, 2.0]), build(
        spark, tmp_path / "fresh", 123, [1.0, 2.5, 3.0]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        comparison_df = compare_builds(*builds)
        plan = get_query_plan(comparison_df)
        assert comparison_df.collect() == [("transaction", "a", 2, 1, 3.0, 3, 3)]
    assert len(re.findall(r"\) Exchange\nInput [^\n]*digest#", plan)) == 1
    assert set(re.findall(r"\) Sort\nInput [^\n]*\nArguments: \[(\w+)", plan)) == {
        "digest"
    }


def test_compare_salts_skewed_records_without_materializing_digests(
    spark, tmp_path, as_if_large
):
    values = [float(n) for n in range(100)]
    builds = build(spark, tmp_path / "rebuilt", 7, values), build(
        spark, tmp_path / "fresh", 123, values[:-1]
    )
    comparison_df = compare_builds(*builds)
    plan = get_query_plan(comparison_df)
    assert comparison_df.collect() == [("transaction", "a", 100, 1, 4950.0, 99, 1)]
    assert not re.search(r"ReadSchema: [^\n]*digest", plan)
    assert re.search(r"hashpartitioning\(record#\d+, _salt_record", plan)


def test_compare_handles_duplicate_rows_null_links_and_empty_or_appended_tables(
    spark, tmp_path, as_if_large
):
    builds = build(spark, tmp_path / "rebuilt", 7, []), build(
        spark, tmp_path / "fresh", 123, []
    )
    schema = "_link STRING, _link_activity STRING, prefix STRING"
    for store, record_id, num_copies in zip(builds, ("7", "123"), (3, 2)):
        with store.update() as release:
            release.write(
                "sector",
                make_df(
                    spark,
                    schema,
                    [(f"{record_id}.sector.0", record_id, "a")] * num_copies,
                ),
            )
            release.append("sector", make_df(spark, schema, [(None, None, None)]))
    expected = [("sector", "a", 3, 1, None, 2, 1), ("sector", None, 1, 0, None, 1, 0)]
    assert_same_rows(compare_builds(*builds).collect(), expected)


def test_row_counts_scan_only_tables_missing_from_catalog(spark, store, monkeypatch):
    links_by_table = {
        "listed": ["1", "2"],
        "listed_empty": [],
        "unlisted": ["1", "1", None],
        "unlisted_empty": [],
    }
    catalog_rows = [
        ("listed", 2, 1, 2),
        ("listed_empty", 3, 0, 0),
        ("metadata", 4, 1, 1),
    ]
    with store.replace() as release:
        release.write(TABLES_TABLE, make_df(spark, TABLES_SCHEMA, catalog_rows))
        for name, links in links_by_table.items():
            release.write(name, make_df(spark, "_link STRING", zip(links)))
    scanned_tables = []
    original_read_across = store.read_across
    monkeypatch.setattr(
        store,
        "read_across",
        lambda names, schema: scanned_tables.extend(names)
        or original_read_across(names, schema),
    )
    assert get_row_counts(store) == {"listed": 2, "unlisted": 3}
    assert scanned_tables == ["unlisted", "unlisted_empty"]

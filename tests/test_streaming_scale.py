"""Tests that transaction micro-batches are pruned, avoid extra shuffles and handle edge cases as a batch job does."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from aidloom.operators import skew
from aidloom.operators.currency import CurrencyConversion
from aidloom.sinks.store import Release
from aidloom.sources.tables import SCHEMAS, LinkedTables
from aidloom.streaming import jobs
from aidloom.streaming.feeds import read_feed
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df, get_query_plan


def make_transaction(link: str | None, activity_link: str | None, **overrides) -> dict:
    defaults = {
        "transactiontype_code": "3",
        "transactiondate_isodate": datetime(2024, 1, 5),
        "value": 8.0,
    }
    return {"_link": link, "_link_activity": activity_link} | defaults | overrides


# The transactions are synthetic. The second batch contains no spending transactions.
BATCHES = [
    [make_transaction(f"1.transaction.{n}", "1") for n in range(60)],
    [make_transaction("1.transaction.60", "1", transactiontype_code="2")],
    [
        make_transaction("1.transaction.0", "1"),
        make_transaction(None, "1", transactiondate_isodate=None),
        make_transaction("2.transaction.0", "2", recipientcountry_code="", value=None),
        make_transaction("3.transaction.0", "3"),
        make_transaction("4.transaction.0", None),
    ],
]
EXPECTED_TOTALS = [
    ("2024-01", "KE", 120, 0, 122.0),
    ("2024-01", "UG", 120, 0, 366.0),
    (None, "KE", 2, 0, 2.0),
    (None, "UG", 2, 0, 6.0),
    ("2024-01", "", 1, 1, None),
    ("2024-01", None, 2, 2, None),
]


def run_monthly_spend_stream(spark, store, base_dir) -> list:
    """Run the monthly spend stream over BATCHES and return the stored totals.

    Activity 1 has two sectors and two countries, and its first transaction has a transaction-level sector.
    """
    for batch in BATCHES:
        make_df(spark, "aid_transactions", batch).coalesce(1).write.parquet(
            f"{base_dir}/feed", mode="append"
        )
    link_vocabulary_pairs = [
        ("1.transaction.0", "1"),
        ("1.transaction.1", "99"),
        (None, "1"),
    ]
    transaction_sectors = [
        {"_link_transaction": link, "vocabulary": vocabulary, "code": "111"}
        for link, vocabulary in link_vocabulary_pairs
    ]
    base_place = {"_link_activity": "1", "locationtype": "country"}
    places = [
        base_place | {"code": "KE", "percentage": 25.0},
        base_place | {"code": "UG", "percentage": 75.0},
    ]
    tables = LinkedTables(
        make_df(
            spark,
            "activities",
            [
                {"_link_activity": link, "defaultcurrency": "USD"}
                for link in ("1", "2", None)
            ],
        ),
        read_feed(spark, f"{base_dir}/feed", SCHEMAS["aid_transactions"], 1),
        make_df(spark, "transaction_sectors", transaction_sectors),
        make_df(
            spark,
            "activity_sectors",
            [{"_link_activity": "1", "code": code} for code in ("111", "112")],
        ),
        make_df(spark, "recipient_places", places),
    )
    conversion = CurrencyConversion(
        make_df(spark, "exchange_rates", []), date(2024, 6, 30)
    )
    jobs.track_monthly_spend(tables, conversion, store).awaitTermination()
    return store.read(jobs.MONTHLY_SPEND).collect()


def test_micro_batch_contains_only_required_rows_and_columns(
    spark, store, tmp_path, monkeypatch
):
    batch_stats = []
    original_start = jobs.start_into_store

    def spy_start(stream_df, target, name, process_batch, **options):
        def spy_process_batch(release, batch_df):
            batch_stats.append((batch_df.count(), batch_df.columns))
            process_batch(release, batch_df)

        return original_start(stream_df, target, name, spy_process_batch, **options)

    monkeypatch.setattr(jobs, "start_into_store", spy_start)
    assert_same_rows(run_monthly_spend_stream(spark, store, tmp_path), EXPECTED_TOTALS)
    assert sorted(count for count, _ in batch_stats) == [0, 5, 60]
    assert not any(
        "narrative" in column for _, columns in batch_stats for column in columns
    )


@pytest.mark.parametrize("most_keys", [3, 1_000])
def test_aggregates_join_allocation_shares_without_extra_shuffle(
    spark, store, tmp_path, as_if_large, monkeypatch, most_keys
):
    plans, original_write = [], Release.write

    def spy_write(release, name, df):
        plans.append(get_query_plan(df))
        return original_write(release, name, df)

    monkeypatch.setattr(skew, "MAX_BATCH_KEYS", most_keys)
    monkeypatch.setattr(Release, "write", spy_write)
    assert_same_rows(run_monthly_spend_stream(spark, store, tmp_path), EXPECTED_TOTALS)
    assert any("_salt" in plan for plan in plans) and not all(
        "_salt" in plan for plan in plans
    )
    assert not any(
        re.search(r"\) Exchange\nInput [^\n]*transactions#", plan) for plan in plans
    )

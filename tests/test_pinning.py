"""Tests for joining large lookup tables to a wide fact table without shuffling the fact table."""

from __future__ import annotations

import re

import pytest

from aidloom.operators import pinning, skew
from aidloom.operators.pinning import BLOCK_COLUMN, build_lookup_join, pinned
from aidloom.operators.skew import Lookup
from aidloom.queries import money, money_sql
from aidloom.sinks.store import Release
from tests.support.compare import assert_same_rows, run_sql
from tests.support.frames import make_df, get_query_plan

TRANSACTION_SHUFFLE_PATTERN = r"\) Exchange\nInput \[\d+\]: \[[^\n]*value_currency"


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the query plan of each written table, with blocks small enough that an activity spans several."""
    plans, original_write = {}, Release.write

    def capture_plan_and_write(release, name, df):
        plans[name] = get_query_plan(df)
        return original_write(release, name, df)

    monkeypatch.setattr(Release, "write", capture_plan_and_write)
    monkeypatch.setattr(pinning, "BLOCK_ROWS", 128)
    return plans


def test_pinning_is_noop_when_all_lookups_are_small(spark):
    facts_df = spark.range(10)
    with pinned(facts_df, spark.range(3)) as pinned_df:
        assert pinned_df is facts_df


@pytest.mark.parametrize("is_crowded", [False, True])
def test_lookup_join_matches_left_join_for_null_duplicate_and_missing_keys(
    spark, as_if_large, monkeypatch, is_crowded
):
    monkeypatch.setattr(pinning, "BLOCK_ROWS", 4)
    monkeypatch.setattr(skew, "CROWDED_ROWS", 20)
    facts_df = make_df(spark, "key STRING", zip(["a", "a", None, "b", "c"] * 8))
    lookup_df = make_df(
        spark,
        "key STRING, value INT",
        [("b", 1), (None, 2), ("d", 3), *(("a", n // 2) for n in range(40))],
    )
    original_conf = spark.conf.getAll
    with pinned(facts_df, lookup_df) as pinned_df:
        joined_df = build_lookup_join(pinned_df, "key", None)(
            pinned_df, Lookup(lookup_df, counted_in=lookup_df if is_crowded else None)
        )
        actual = joined_df.drop(BLOCK_COLUMN).collect()
    assert_same_rows(actual, facts_df.join(lookup_df, "key", "left").collect())
    assert spark.conf.getAll == original_conf


def test_transactions_are_augmented_without_being_shuffled(
    spark, data_dir, as_if_large, written_plans
):
    rows = money.augment_transactions(spark, data_dir).collect()
    assert_same_rows(rows, run_sql(data_dir, money_sql.DOLLARS_AND_DEFAULT_SECTOR)[1])
    assert not re.search(TRANSACTION_SHUFFLE_PATTERN, written_plans["transaction"])


def test_both_derived_tables_are_registered_without_shuffling_transactions(
    spark, data_dir, as_if_large, written_plans
):
    rows = money.register_derived(spark, data_dir).collect()
    assert_same_rows(rows, run_sql(data_dir, money_sql.DERIVED_FIELDS)[1])
    assert not re.search(
        TRANSACTION_SHUFFLE_PATTERN,
        written_plans["transaction"] + written_plans["transaction_breakdown"],
    )

"""Tests for currency conversion, allocation and fund tracing, using hand-computed cases."""

from __future__ import annotations

from datetime import date
from itertools import permutations

import pytest

from aidloom.analysis.tracing import trace_funds_to_origin
from aidloom.operators.allocation import AllocationShares
from aidloom.operators.currency import CurrencyConversion, build_activity_join
from tests.support import expected
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df

AS_OF = date(2024, 6, 30)
RATES = [
    ("2023-03-31", 0.5, "EUR"),
    ("2024-05-31", 0.8, "EUR"),
    ("2024-06-30", 0.4, "EUR"),
    ("2024-05-31", 0.0, "ZZZ"),
]

# Cases for an amount of 100: (currency, value date, USD under the recent rule, USD under the historical rule).
CONVERSIONS = [
    ("EUR", "2023-03-15", 125, 200),
    ("EUR", "2024-06-10", 250, 125),
    ("EUR", "2024-07-10", None, 125),
    ("eur", None, 125, 125),
    ("EUR", "", 125, 125),
    ("USD", "2030-01-01", 100, 100),
    ("usd", "2024-05-10", None, None),
    ("ZZZ", "2024-05-10", None, None),
    (None, "2024-05-10", None, None),
]


@pytest.mark.parametrize(("rule", "column"), [("recent", 2), ("historical", 3)])
def test_conversion_rules(spark, rule, column):
    conversion = CurrencyConversion(
        make_df(spark, "date STRING, rate DOUBLE, currency STRING", RATES), AS_OF, rule
    )
    rows = [(str(index), 100.0, *case[:2]) for index, case in enumerate(CONVERSIONS)]
    amounts_df = make_df(
        spark,
        "_link STRING, value DOUBLE, currency STRING, value_valuedate STRING",
        rows,
    )
    assert [
        row.value_usd for row in sorted(conversion.amounts(amounts_df).collect())
    ] == [c[column] for c in CONVERSIONS]


def test_rejects_unknown_conversion_rule(spark):
    with pytest.raises(ValueError, match="rate_month"):
        CurrencyConversion(make_df(spark, "exchange_rates", []), AS_OF, "newest")


def test_allocates_amounts_by_activity_weights(spark):
    sectors = {
        "even": [None, None],
        "third": [50, None],
        "zero": [0, 40],
        "negative": [150, -50],
        "cancel": [50, -50],
    }
    locations = {
        "covered": ([70, 30], [50]),
        "implied": ([None], [50]),
        "shared": ([50], [None]),
        "own": ([60, 40], []),
    }
    sector_rows = [
        {"_link_activity": name, "code": f"s{n}", "percentage": weight}
        for name, weights in sectors.items()
        for n, weight in enumerate(weights)
    ]
    location_rows = [
        {
            "_link_activity": name,
            "locationtype": location_type,
            "code": f"{location_type[0]}{n}",
            "percentage": weight,
        }
        for name, weights_by_type in locations.items()
        for location_type, weights in zip(("country", "region"), weights_by_type)
        for n, weight in enumerate(weights)
    ]
    shares = AllocationShares.of(
        make_df(spark, "activity_sectors", sector_rows),
        make_df(spark, "recipient_places", location_rows),
    )
    rows = [
        (name, "298" if name == "own" else None, 600.0)
        for name in [*sectors, *locations, "bare"]
    ]
    amounts_df = make_df(
        spark, "_link_activity STRING, recipientregion_code STRING, value DOUBLE", rows
    )
    columns = (
        "_link_activity",
        "sector_code",
        "recipientcountry_code",
        "recipientregion_code",
        "value",
    )
    assert_same_rows(
        shares.allocate(amounts_df, build_activity_join(amounts_df))
        .select(*columns)
        .collect(),
        [
            ("even", "s0", None, None, 300.0),
            ("even", "s1", None, None, 300.0),
            ("third", "s0", None, None, 200.0),
            ("third", "s1", None, None, 400.0),
            ("zero", "s1", None, None, 600.0),
            ("negative", "s0", None, None, 900.0),
            ("negative", "s1", None, None, -300.0),
            ("cancel", None, None, None, 600.0),
            ("covered", None, "c0", "", 420.0),
            ("covered", None, "c1", "", 180.0),
            ("implied", None, "c0", "", 600.0),
            ("shared", None, "c0", "", 200.0),
            ("shared", None, "", "r0", 400.0),
            ("own", None, None, "298", 600.0),
            ("bare", None, None, None, 600.0),
        ],
    )


def converted(spark, *payments: tuple):
    """Build USD transactions from (activity, transaction type, amount, counterparty activity or organisation) tuples."""
    rows = [
        {
            "_link_activity": activity,
            "aididentifier": activity,
            "reportingorg_ref": f"{activity}-org",
            "transactiontype_code": type_code,
            "value": amount_usd,
            "providerorg_ref": counterparty,
            "providerorg_provideractivityid": counterparty,
            "receiverorg_receiveractivityid": counterparty,
        }
        for activity, type_code, amount_usd, counterparty in payments
    ]
    return make_df(spark, "aid_transactions", rows).selectExpr(
        "*", "value AS value_usd"
    )


def collect_traced_funds(spark, *payments: tuple) -> list:
    return trace_funds_to_origin(converted(spark, *payments)).collect()


def test_pooled_spending_is_traced_proportionally_without_double_counting(spark):
    rows = collect_traced_funds(
        spark,
        ("donor", "3", 60, "fund"),
        ("fund", "1", 60, "donor"),
        ("fund", "1", 20, "foundation"),
        ("fund", "3", 40, "charity"),
        ("fund", "4", 8, None),
        ("charity", "4", 50, None),
    )
    assert_same_rows(
        rows,
        [
            ("donor-org", "own_funds", (1 * 6 + 2 * 30) / 36, 36.0),
            ("foundation", "outside_funder", (0 * 2 + 1 * 10) / 12, 12.0),
            ("charity-org", "own_funds", 0.0, 10.0),
        ],
    )


def test_slowly_converging_cycle_is_solved_exactly(spark):
    cycle = [
        ("a", "1", 9_999_990, "b"),
        ("b", "1", 9_999_990, "a"),
        ("a", "1", 10, "outside"),
        ("a", "4", 10**7, None),
    ]
    assert_same_rows(
        collect_traced_funds(spark, *cycle),
        [("outside", "outside_funder", 2 * 999_999.0, 10.0)],
    )


def test_long_chain_into_cycles_is_traced_to_nearest_cent(spark):
    chain = [(f"n{step}", "3", 100, f"n{step + 1}") for step in range(60)]
    cycles = [
        (src, "3", 1, dst) for src, dst in permutations(["n60", "a", "b", "c"], 2)
    ]
    payments_df = converted(
        spark,
        *chain,
        *cycles,
        ("b", "1", 30, "outside"),
        ("b", "4", 9, None),
        ("n60", "4", 100, None),
    )
    exact = expected.solve_spending_origins(
        [row.asDict() for row in payments_df.collect()]
    )
    actual = {
        row[:2]: row.spent_usd for row in trace_funds_to_origin(payments_df).collect()
    }
    assert actual == pytest.approx(exact, abs=0.005)


def test_cycle_without_origin_has_no_final_spending(spark):
    assert collect_traced_funds(
        spark, ("a", "3", 5, "b"), ("b", "3", 5, "a"), ("c", "4", 1, None)
    ) == [("c-org", "own_funds", 0, 1)]

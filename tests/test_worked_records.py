"""Test queries against hand-calculated results for a small synthetic dataset of nested records, payments and updates."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aidloom.queries import audits, estimates, networks, reports, streams
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df

parse_timestamp = datetime.fromisoformat


def activity(
    identifier: str,
    relations: dict[str, str],
    extra_fields: dict | None = None,
    prefix: str = "p",
) -> dict:
    related = [
        {"@ref": related_id, "@type": relation_type}
        for related_id, relation_type in relations.items()
    ]
    base = {
        "aid-identifier": identifier,
        "@default-currency": "EUR",
        "reporting-org": {"@ref": prefix.upper()},
    }
    return {
        "filetype": "activity",
        "prefix": prefix,
        "object": base | {"related-activity": related} | (extra_fields or {}),
    }


def paid(
    type_code: str, iso_date: str, amount: float, currency: str | None = None
) -> dict:
    transaction = {
        "transaction-type": {"@code": type_code},
        "transaction-date": {"@iso-date": iso_date},
    }
    return transaction | {"value": {"$": amount, "@currency": currency}}


def budget(
    start_date: str, end_date: str, amount: float, currency: str | None = None
) -> dict:
    dates = {
        "period-start": {"@iso-date": start_date},
        "period-end": {"@iso-date": end_date},
    }
    return dates | {"value": {"$": amount, "@currency": currency}}


def period(end_date: str, targets: list[str], actuals: list[str]) -> dict:
    values = {
        "target": [{"@value": value} for value in targets],
        "actual": [{"@value": value} for value in actuals],
    }
    return {"period-end": {"@iso-date": end_date}} | values


TOP_ACTIVITY_FIELDS = {
    "transaction": [paid("3", "2023-01-01", 50), paid("2", "2023-01-01", 9_000)],
    "budget": [None, budget("2023-01-01", "2023-12-31", 500)],
    "sector": [
        {"@code": "111", "@percentage": 30},
        {"@code": "122", "@percentage": 10},
    ],
    "recipient-country": [{"@code": "KE"}],
    "recipient-region": [{"@code": "298"}],
    "result": [
        {
            "indicator": [
                {
                    "period": [
                        period("2023-06-30", ["1,200", " 10 "], ["10.0"]),
                        period("2023-12-31", ["5"], ["45%"]),
                    ]
                },
                {
                    "@ascending": False,
                    "period": [None, period("2023-12-31", ["-2"], ["+3"])],
                },
            ]
        }
    ],
}
FUNDER_ORGANISATION_FIELDS = {
    "organisation-identifier": "P",
    "total-budget": [
        budget("2023-01-01", "2023-12-31", 400, "EUR"),
        budget("2024-12-31", "2023-01-01", 1),
    ],
}
RECORDS = [
    activity("top", {"top": "1", "nowhere": "1"}, TOP_ACTIVITY_FIELDS),
    activity(
        "middle",
        {"top": "1"},
        {"transaction": [paid("4", "2023-12-31", 7, "USD"), paid("3", "", 1)]},
    ),
    activity(
        "leaf", {"top": "1"}, {"transaction": [paid("3", "2023-05-05", 4, "XXX")]}
    ),
    activity(
        "leaf",
        {"middle": "1"},
        {"transaction": [paid("3", "2023-05-05", 10)]},
        prefix="q",
    ),
    activity("ring-a", {"ring-b": "1"}),
    activity("ring-b", {"ring-a": "1"}),
    activity(
        "sibling",
        {"ring-b": "3"},
        {"budget": [budget("2024-01-01", "2024-03-31", 3, "XXX")]},
    ),
    activity("lone", {"nowhere": "1"}),
    {"filetype": "organisation", "prefix": "p", "object": FUNDER_ORGANISATION_FIELDS},
]

# Each tuple is (amount in USD, receiver name, receiver reference).
PAYMENTS = [
    (1, "Well Aid", "W-2"),
    (2, "well  aid.", "W-2"),
    (3, "Well Aid", "W-1"),
    (4, "Wall Aid", "W-3"),
    (6, " WALL AID ", None),
    (7, "Will Aid", None),
    (500, "will aid", None),
    (501, "Aid Well", None),
]
UPDATES = [
    (1, "put", "2024-07-01 08:00", "2024-07-01 09:00"),
    (2, "delete", "2024-07-01 23:59", "2024-07-09 00:00"),
    (2, "delete", "2024-07-01 23:59", "2024-07-09 00:00"),
    (3, "put", "2024-07-02 00:00", "2024-07-02 00:01"),
]
TABLES = {
    "exchange_rates": [{"date": "2024-05-31", "rate": 0.5, "currency": "EUR"}],
    "activities": [{"_link_activity": "1", "prefix": "p", "defaultcurrency": "USD"}],
    "aid_transactions": [
        {"_link": f"1.t.{index}", "_link_activity": "1", "prefix": "p", "value": value}
        | {"receiverorg_narrative": receiver_name, "receiverorg_ref": receiver_ref}
        for index, (value, receiver_name, receiver_ref) in enumerate(PAYMENTS)
    ],
    "file_updates": [
        {"update_id": update_id, "path": "data/p/a.xml", "action": action}
        | {
            "fetched_at": parse_timestamp(fetched_at),
            "received_at": parse_timestamp(received_at),
        }
        for update_id, action, fetched_at, received_at in UPDATES
    ],
}

EXPECTED_ROWS = {
    networks.activity_hierarchy: [
        ("top", None, "top", 0),
        ("middle", "top", "top", 1),
        ("leaf", "middle", "top", 2),
        ("ring-a", "ring-b", None, None),
        ("ring-b", "ring-a", None, None),
        ("sibling", None, "sibling", 0),
        ("lone", None, "lone", 0),
    ],
    networks.programme_rollup: [
        ("top", 2, 100.0, 129.0),
        ("middle", 1, 9.0, 29.0),
        ("leaf", 0, 20.0, 20.0),
        ("sibling", 0, 0.0, 0.0),
        ("lone", 0, 0.0, 0.0),
    ],
    networks.related_activity_groups: [
        *((identifier, "leaf", 3, 2) for identifier in ("top", "middle", "leaf")),
        *(
            (identifier, "ring-a", 3, 1)
            for identifier in ("ring-a", "ring-b", "sibling")
        ),
        ("lone", "lone", 1, 1),
    ],
    reports.budget_breakdown: [
        ("1.budget.1", "2023-01-01", "111", "KE", "", 0.75, 750.0),
        ("1.budget.1", "2023-01-01", "122", "KE", "", 0.25, 250.0),
        ("7.budget.0", "2024-01-01", None, None, None, 1.0, None),
    ],
    reports.organisation_budget_vs_spend: [
        ("9.totalbudget.0", "P", "2023-01-01", "2023-12-31", 800.0, 3, 107.0),
        ("9.totalbudget.1", "P", "2024-12-31", "2023-01-01", None, 0, 0.0),
    ],
    reports.result_achievement: [
        ("1.result.0.indicator.0.period.0", "top", "2023-06-30", 10.0, 10.0, True),
        ("1.result.0.indicator.0.period.1", "top", "2023-12-31", 5.0, None, None),
        ("1.result.0.indicator.1.period.1", "top", "2023-12-31", -2.0, 3.0, False),
    ],
    audits.unusual_amounts: [("1.t.7", "p", None, 501.0, 5.0, 100.2, 8)],
    audits.match_receiver_names: [
        ("wall aid", 1, "W-3", "wall aid", 0),
        ("will aid", 2, "W-2", "well aid", 1),
        ("aid well", 1, None, None, None),
    ],
    estimates.frequent_receivers: [("W-1", 1, 4), ("W-2", 2, 4), ("W-3", 1, 4)],
    streams.stream_daily_updates: [
        (date(2024, 7, 1), "p", 1, 1, 1, parse_timestamp("2024-07-01 23:59")),
        (date(2024, 7, 2), "p", 1, 0, 0, parse_timestamp("2024-07-02 00:00")),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, test_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("records")
    for table_name, rows in TABLES.items():
        make_df(spark, table_name, rows).coalesce(1).write.parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    records = [
        {"id": record_id, "dataset": "d", "filename": "d.xml"} | row
        for record_id, row in enumerate(RECORDS, 1)
    ]
    schema = pq.read_schema(test_data / "sf0.001" / "raw_records.parquet")
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / "raw_records.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_ROWS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder).collect(), EXPECTED_ROWS[query])

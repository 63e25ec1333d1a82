"""Tests for flattening nested records with arbitrary schemas into tables."""

from __future__ import annotations

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aidloom.functions import names
from aidloom.functions.sql import literal, quote
from aidloom.kinds import RecordKind
from aidloom.operators.census import resolve_types, type_census
from aidloom.operators.flatten import NestedRecords
from aidloom.plans.process import split_records
from aidloom.queries.inputs import Inputs
from aidloom.runtime.session import case_sensitive
from aidloom.sources.json_documents import read_json_records
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df

SCHEMA = """id BIGINT, filetype STRING, dataset STRING, prefix STRING, object STRUCT<
    `aid-identifier`: STRING,
    title: STRUCT<narrative: ARRAY<STRUCT<`$`: STRING, `@xml:lang`: STRING>>>,
    `activity-status`: STRUCT<`@code`: STRING>,
    result: ARRAY<STRUCT<indicator: ARRAY<STRUCT<period: ARRAY<STRUCT<actual: ARRAY<STRUCT<`@value`: STRING>>>>>>>>>"""


def make_nested_records(spark, fields: dict) -> NestedRecords:
    return NestedRecords(
        make_df(spark, SCHEMA, [(7, "activity", "set", "publisher", fields)])
    )


def test_structs_are_flattened_into_parent_row(spark):
    title = {"narrative": [{"$": "Wells"}, {"$": "Puits", "@xml:lang": "fr"}, None]}
    records = make_nested_records(
        spark,
        {"aid-identifier": "XX-1-A", "title": title, "activity-status": {"@code": "2"}},
    )
    assert records.table("activity").first().asDict() == {
        "_link": "7",
        "_link_activity": "7",
        "dataset": "set",
        "prefix": "publisher",
        "aididentifier": "XX-1-A",
        "title_narrative": "Wells, FR: Puits",
        "activitystatus_code": "2",
    }
    assert not records.has_table("activitystatus")


def test_nested_rows_have_foreign_keys_to_all_ancestors_including_empty_ones(spark):
    indicators = [{}] * 3 + [{"period": [{"actual": [{"@value": "5"}]}]}]
    records = make_nested_records(
        spark, {"result": [{}] * 12 + [{"indicator": indicators}]}
    )
    assert records.table("result_indicator_period_actual").first()[:5] == (
        "7.result.12.indicator.3.period.0.actual.0",
        "7",
        "7.result.12",
        "7.result.12.indicator.3",
        "7.result.12.indicator.3.period.0",
    )
    assert records.table("activity").isEmpty() and records.table("result").isEmpty()
    assert records.table("result", keep_empty=True).count() == 13


def test_type_counts_match_between_nested_records_and_json_rows(spark, data_dir):
    records = Inputs(spark, data_dir).labelled_records()
    objects_df = records.raw_objects()
    assert_same_rows(records.type_census().collect(), type_census(objects_df).collect())
    assert objects_df.where(
        "id = 900003 AND object_type = 'transaction_sector'"
    ).first().parent_keys == ('[{"transaction":"transaction.1"}]')


def test_flattens_json_documents_without_predefined_schema(spark, store, tmp_path):
    part = {"w.kg": 2.5, "bits": [None, {"on": True}]}
    documents = [
        {"no": 1, "a": {"b": 1}, "a_b": "x", "grid": [[1], [2]], "part-list": [part]},
        {
            "no": 2,
            "a": {"b": 5},
            "made": "2024-01-30T10:00:00-05:00",
            "tags": ["p", "q"],
            "Tags": 1,
            "part-list": [],
        },
    ]
    (tmp_path / "shop").mkdir()
    (tmp_path / "shop/c++ machines.json").write_text(
        "\n".join(map(json.dumps, documents))
    )
    kind = RecordKind("machine")
    with store.replace() as release:
        split_records(
            release,
            [
                NestedRecords(
                    read_json_records(spark, str(tmp_path / "shop"), kind, "no"), [kind]
                )
            ],
        )
    assert store.names == ["machine", "partlist", "partlist_bits"]
    with case_sensitive(spark):
        machines = (
            store.read("machine")
            .selectExpr("_link", "a_b", "grid", "tags", "Tags", "string(made)")
            .collect()
        )
    assert sorted(machines) == [
        ("1", "x", "[[1],[2]]", None, None, None),
        ("2", "5", None, ["p", "q"], 1.0, "2024-01-30 10:00:00"),
    ]
    assert store.read("partlist").collect() == [
        ("1.partlist.0", "1", "c++ machines", "shop", 2.5)
    ]
    assert sorted(
        store.read("partlist_bits").select("_link", "on", "__error").collect()
    ) == [
        ("1.partlist.0.bits.0", None, "A non object is in array of objects"),
        ("1.partlist.0.bits.1", True, None),
    ]


def test_resolves_one_type_per_field(spark):
    fields = {
        "number": [1, 2.5, None],
        "mixed": [1, "1"],
        "code": ["00010"],
        "times": ["2024-01-30", "2024-01-30T10:00:00Z", "2024-01-30 10:00:00.5-05:00"],
        "offset": ["2024-01-30", "2024-01-30T10:00:00+02:00"],
        "flag": [True, False],
        "list": [["a"], []],
        "nothing": [None],
    }
    rows = [
        {"object_type": "t", "object": json.dumps({key: value})}
        for key in fields
        for value in fields[key]
    ]
    resolved = resolve_types(type_census(make_df(spark, "raw_objects", rows))).collect()
    assert {row.key: (row.value_type, row["count"]) for row in resolved} == {
        "number": ("number", 2),
        "mixed": ("string", 2),
        "code": ("string", 1),
        "times": ("datetime", 3),
        "offset": ("string", 2),
        "flag": ("boolean", 2),
        "list": ("array", 2),
    }


@pytest.mark.parametrize(
    ("path", "column"),
    [
        (["value", "$"], "value"),
        (["$"], "_"),
        (["@xml:lang"], "lang"),
        (["point", "@srsName"], "point_srsName"),
    ],
)
def test_column_names(path, column):
    assert names.column_name(path) == column


@given(st.sets(st.text("aA:_1é", min_size=1, max_size=3), max_size=12))
def test_stored_table_names_are_unique(tables):
    for rename in (names.folder_name, names.database_table_name):
        assert len(set(names.build_rename_map(tables, rename).values())) == len(tables)


def test_sql_quoting_round_trips_special_characters(spark):
    texts = ["it's", "a\\'b", "`", "${env:HOME}", "\n%d\\u0041", "\U0001f30d", ""]
    row = (
        spark.range(1)
        .selectExpr(
            *(f"{literal(text)} AS {quote(f'c.`{n}')}" for n, text in enumerate(texts))
        )
        .first()
    )
    assert row.asDict() == {f"c.`{n}": text for n, text in enumerate(texts)}

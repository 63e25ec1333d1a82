"""Tests for activity revision history, using synthetic updates and hand-computed expected results."""

from __future__ import annotations

from datetime import datetime

import pytest

from aidloom.plans.history import (
    list_revisions,
    get_records_as_of,
    write_activity_history,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df
from tests.support.odd_rows import activities, update

PATH = "data/p/1.xml"
TRANSACTION_XML = '<transaction a="1" b="2"><value>5 &amp; 6</value></transaction>'
EQUIVALENT_TRANSACTION_XML = '\n <transaction xmlns:x="y" b="2" a="1"> <!-- same --><value><![CDATA[5 & 6]]></value></transaction>'


def at(hour: int | None) -> datetime | None:
    return hour and datetime(2024, 7, 1, hour)


@pytest.mark.parametrize("size", ["small", "as_if_large"])
def test_revision_spans_consecutive_snapshots_with_equal_records(
    spark, store, request, size
):
    if size != "small":
        request.getfixturevalue(size)
    files = [
        (PATH, "activity", activities("A", "B", body=TRANSACTION_XML)),
        ("data/p/2.xml", "activity", activities("A", " ")),
    ]
    updates = [
        update(
            9,
            PATH,
            1,
            50,
            activities("B", "A", version="1.05", body=EQUIVALENT_TRANSACTION_XML),
        ),
        update(2, PATH, 2, 2, activities("OUTVOTED")),
        *[update(3, PATH, 2, 2, activities("A", *["B"] * 30, body=TRANSACTION_XML))]
        * 2,
        update(4, PATH, 3, 3, activities("A", body=TRANSACTION_XML)[:-1]),
        update(5, PATH, 4, 4, activities("A", body=TRANSACTION_XML)),
        update(6, PATH, 5, 5, activities("A", body=TRANSACTION_XML.replace("5", "5 "))),
        update(7, PATH, 6, 6, None),
        update(8, "data/p/3.xml", 7, 7, activities("C")),
    ]
    with store.replace() as release:
        input_dfs = make_df(spark, "dump_files", files), make_df(
            spark, "file_updates", updates
        )
        history = write_activity_history(release, *input_dfs)
    expected = [
        (PATH, "A", 1, None, 3, "removed", 1, 1),
        (PATH, "A", 2, 4, 5, "changed", 1, 1),
        (PATH, "A", 3, 5, 6, "removed", 1, 1),
        (PATH, "B", 1, None, 2, "changed", 1, 1),
        (PATH, "B", 2, 2, 3, "removed", 30, 30),
        ("data/p/2.xml", "A", 1, None, None, None, 1, 0),
        ("data/p/3.xml", "C", 1, 7, None, None, 1, 0),
    ]
    assert_same_rows(
        list_revisions(history).collect(),
        [(*row[:3], *map(at, row[3:5]), *row[5:]) for row in expected],
    )
    (record,) = (
        get_records_as_of(history, "2024-07-01 04:00:00")
        .where(f"path = '{PATH}'")
        .collect()
    )
    assert (
        record.xml
        == f"<aid-activity><aid-identifier>A</aid-identifier>{TRANSACTION_XML}</aid-activity>"
    )

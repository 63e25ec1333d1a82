"""Fuzz tests that compare randomly corrupted records against brute-force reference models. All corruption is synthetic."""

from __future__ import annotations

import json
import random
from xml.dom import minidom
from aidloom.operators.flatten import NestedRecords
from aidloom.runtime.sizing import create_local_df
from aidloom.sources.tables import read_table
from tests.support import table_model
from tests.support.compare import table_rows

FUZZ_VALUES = [
    "",
    " ",
    "1",
    " 1 ",
    "+.5",
    "true",
    "2024-02-30",
    "2024-06-15Z",
    "DAC",
    "D",
    "Funding",
    "%s%d",
    'a"\\é',
]


def mutate_xml(content: str, rng: random.Random) -> str:
    """Randomly remove, duplicate and move elements, corrupt their attributes, and occasionally overwrite the version."""
    document = minidom.parseString(content.removeprefix("﻿"))
    elements = list(document.documentElement.getElementsByTagName("*"))
    for element in rng.sample(elements, len(elements) // 3):
        parent = element.parentNode
        clone = element.cloneNode(deep=rng.random() < 0.7)
        for name in list(clone.attributes.keys()):
            if rng.random() < 0.3:
                clone.removeAttribute(name)
            elif rng.random() < 0.5:
                clone.setAttribute(name, rng.choice(FUZZ_VALUES))
        parent.insertBefore(clone, rng.choice(parent.childNodes))
        if rng.random() < 0.4:
            parent.removeChild(element)
    if rng.random() < 0.2:
        document.documentElement.setAttribute("version", rng.choice(["1.03", "2.03"]))
    return document.toxml()


def inject_nulls(value, rng: random.Random):
    """Randomly replace parts of a nested value with nulls and empty lists."""
    if rng.random() < 0.15:
        return [] if isinstance(value, list) and rng.random() < 0.5 else None
    if isinstance(value, dict):
        return {
            name: inject_nulls(field_value, rng) for name, field_value in value.items()
        }
    return (
        [inject_nulls(item, rng) for item in value]
        if isinstance(value, list)
        else value
    )


def test_flattening_records_with_nulls_matches_reference_model_after_repartition(
    spark, data_dir
):
    rng = random.Random(2)
    source_rows = table_rows(data_dir, "raw_records")[-60:] * 4
    records = [
        row | {"id": n, "object": inject_nulls(row["object"], rng)}
        for n, row in enumerate(source_rows)
    ]
    records_df = create_local_df(
        spark,
        (row.values() for row in records),
        read_table(spark, data_dir, "raw_records").schema,
    )
    rows = [
        json.loads(row.object)
        for row in NestedRecords(records_df.repartition(5, "prefix"))
        .raw_objects()
        .collect()
    ]
    expected_by_link = {
        obj.link: obj.row({}) for obj in table_model.objects(records) if obj.has_row
    }
    assert (
        len(rows) == len(expected_by_link)
        and {row["_link"]: row for row in rows} == expected_by_link
    )

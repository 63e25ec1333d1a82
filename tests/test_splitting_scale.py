"""Tests that splitting large record sets shuffles and reads only the data that the requested tables need."""

from __future__ import annotations

import pytest

from aidloom.kinds import RecordKind
from aidloom.operators.flatten import NestedRecords
from aidloom.plans import process
from aidloom.runtime import sizing
from aidloom.runtime.session import session_settings
from aidloom.sources.json_documents import read_json_records
from tests.support.frames import get_query_plan

BOX_RECORD_KIND = RecordKind("box")


@pytest.fixture
def boxes(spark, tmp_path):
    """Return records with five items and one tag each, read from one gzipped JSON file per core."""
    items_expr = "transform(sequence(1, 5), n -> named_struct('weight', xxhash64(id, n))) AS item"
    documents_df = spark.range(1_000).selectExpr(
        "id AS number", items_expr, "array(named_struct('name', 'red')) AS tag"
    )
    documents_df.write.json(f"{tmp_path}/documents/boxes", compression="gzip")
    return read_json_records(spark, f"{tmp_path}/documents", BOX_RECORD_KIND, "number")


def test_input_with_one_file_per_core_is_not_repartitioned(boxes, monkeypatch):
    monkeypatch.setattr(sizing, "LEAST_BYTES_PER_TASK", 100)
    assert "Exchange" not in get_query_plan(sizing.ensure_min_parallelism(boxes))


@pytest.mark.parametrize(
    ("least_values", "is_shuffled"), [(10, False), (200_000, True)]
)
def test_table_is_shuffled_only_to_avoid_small_files(
    spark, boxes, monkeypatch, least_values, is_shuffled
):
    monkeypatch.setattr(process, "LEAST_VALUES_PER_FILE", least_values)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        splitter = process._RecordSplitter([NestedRecords(boxes, [BOX_RECORD_KIND])])
    splitter.add_column("item", "weight", None, 5_000)
    items_df = splitter.table("item")
    assert (
        "Exchange" in get_query_plan(items_df)
    ) == is_shuffled and items_df.count() == 5_000


def test_type_census_skips_arrays_of_unrequested_tables(boxes):
    records = NestedRecords(boxes, [BOX_RECORD_KIND])
    all_type_stats = records.type_census().collect()
    assert {row.object_type for row in all_type_stats} == {"box", "item", "tag"}
    assert sorted(records.type_census({"tag"}).collect()) == sorted(
        row for row in all_type_stats if row.object_type != "item"
    )

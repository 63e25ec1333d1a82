"""Tests that splitting large files across tasks does not change read or write results. All XML is synthetic."""

from __future__ import annotations

import io
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aidloom.kinds import ACTIVITY
from aidloom.operators.ordering import sort_records, write_sorted_dump
from aidloom.runtime.scratch import Workspace, stage
from aidloom.sinks import large_files
from aidloom.sources import dump as dump_module
from aidloom.sources.dump import REGISTRY_SCHEMA, Dump
from aidloom.sources.standard import Node
from aidloom.sources.xml_reader import END_OF_FILE, XmlFile, to_elements
from tests.support.frames import make_df
from tests.support.odd_rows import activities
from tests.test_loading import FILES

TREES = {ACTIVITY: Node(ACTIVITY.record_tag)}
NAMES = [f"N{number}" for number in range(1_500)]

XML_HEADER = """<!DOCTYPE r [<!ENTITY who "Zoë"><!ENTITY twins "<aid-activity/><aid-activity/>">
    <!ATTLIST aid-activity hierarchy CDATA "1">]><!-- <aid-activity> --><aid-activities version="2.03" a="b>c">"""
# Child nodes of the root. Many contain decoy tags that a reader starting mid-file could mistake for records.
CHILDREN = [
    "<aid-activity><aid-identifier>&who; é</aid-identifier></aid-activity>",
    "<aid-activity\n/>",
    "&twins;",
    "<!-- <aid-activity><title/></aid-activity> -->",
    "<!-- <aid-activity><![CDATA[ <?open -->",
    "<?note <aid-activity/> ?>",
    "<aid-activity><title><![CDATA[<aid-activity/><aid-activity> </aid-activities>]]></title></aid-activity>",
    "<aid-activity><ext:copy><aid-activity/><aid-activity/></ext:copy></aid-activity>",
    "<archive><aid-activities><aid-activity/></aid-activities></archive>",
    f"<aid-activity><title>{'long ' * 150}</title></aid-activity>",
    "stray text\n",
]


def make_xml_with_decoy_tags(children) -> str:
    return f"{XML_HEADER}{''.join(children)}</aid-activities><!-- <aid-activity/></aid-activities> -->"


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(dump_module, "LEAST_XML_BYTES_PER_TASK", 1)
    monkeypatch.setattr(dump_module, "OPENING_BYTES", 1)
    monkeypatch.setattr(dump_module, "_task_count", lambda *_: 8)


def count_records_per_partition(dump: Dump) -> Counter:
    return Counter(
        row[0]
        for row in dump.documents(TREES, TREES)
        .selectExpr("spark_partition_id()")
        .collect()
    )


@given(
    st.lists(st.sampled_from(CHILDREN), max_size=12),
    st.integers(1, 400),
    st.sampled_from(["utf-8", "utf-16"]),
)
def test_consecutive_spans_yield_same_records_as_whole_file(
    children, span_bytes, encoding
):
    file = XmlFile(
        lambda: io.BytesIO(make_xml_with_decoy_tags(children).encode(encoding)),
        None,
        {},
    )
    records, start = [], 0
    while start != END_OF_FILE:
        span = file.scan(ACTIVITY.record_tag, start, start + span_bytes)
        records += file.records(ACTIVITY.record_tag, to_elements, span)
        start = span.end
    assert records == list(file.records(ACTIVITY.record_tag, to_elements))


@pytest.mark.parametrize("range_bytes", [173, 900])
def test_range_reads_match_whole_file_rows_and_statuses(
    spark, tmp_path, monkeypatch, range_bytes
):
    text = make_xml_with_decoy_tags(
        CHILDREN[n * n % 47 % len(CHILDREN)] for n in range(60)
    ).replace("aid-", "gift-")
    contents = {
        "plain": text.encode(),
        "marked": text.encode("utf-8-sig"),
        "wide": text.encode("utf-16"),
        "big-endian": f"\ufeff{text}".encode("utf-16-be"),
        "latin": b'<?xml version="1.0" encoding="ISO-8859-1"?>'
        + text.encode("latin-1"),
        "no-records": f"<gift-activities>{'<x/>' * 500}</gift-activities>".encode(),
        "empty-root": f"<gift-activities/>{'<!-- <gift-activity/> -->' * 50}".encode(),
        "last-byte": text.encode() + b"<",
        "middle": text.replace(
            "<gift-activity\n/>", "<gift-activity>&</gift-activity>", 1
        ).encode(),
        "cut-off": text.encode()[:3_000],
        "two-roots": (activities(*NAMES[:20]) * 2).replace("aid-", "gift-").encode(),
        "page": f"<html>{'<gift-activity/>' * 100}</html>".encode(),
        "not-xml": b"<gift-activity> oops " * 100,
    }
    rows = [
        (f"data/p/{name}.xml", "activity", content)
        for name, content in contents.items()
    ]
    dump = Dump.unpack(
        make_df(spark, "path STRING, filetype STRING, content BINARY", rows),
        f"{tmp_path}/dump",
        "gift",
    )
    expected = sorted(dump.inspect().collect()), sorted(
        dump.elements(TREES, TREES).collect()
    )
    assert Counter(row.status for row in expected[0]) == {
        "ok": 7,
        "malformed": 5,
        "wrong_root": 1,
    }

    monkeypatch.setattr(dump_module, "HELD_BYTES", range_bytes)
    dump = Dump.open(spark, dump.folder, "gift")
    assert dump.parts.where("indexed.start > 0").count() > 25
    assert (
        sorted(dump.inspect().collect()),
        sorted(dump.elements(TREES, TREES).collect()),
    ) == expected


def test_large_file_with_unknown_root_is_validated_in_ranges(
    spark, tmp_path, monkeypatch
):
    feed = f"<feed>{'<entry><entry/></entry><!-- <entry> -->' * 200}</feed>"
    rows = [
        ("data/p/whole.xml", "activity", feed),
        ("data/p/cut-off.xml", "activity", feed[:-1]),
    ]
    monkeypatch.setattr(dump_module, "HELD_BYTES", 1_000)
    dump = Dump.unpack(make_df(spark, "dump_files", rows), f"{tmp_path}/dump")
    assert max(row.bytes for row in dump.parts.collect()) < 1_100
    statuses = {
        row.path: (row.status, row.root, row.records)
        for row in dump.inspect().collect()
    }
    assert statuses == {
        "data/p/whole.xml": ("wrong_root", "feed", 0),
        "data/p/cut-off.xml": ("malformed", None, 0),
    }


def test_long_records_and_comments_do_not_need_one_iteration_per_range(
    spark, tmp_path, monkeypatch
):
    long_records = activities(*NAMES[:12], body="<title/>" * 400)
    content = long_records.replace(
        "<aid-activity>", f"<!-- {'<aid-activity/>' * 1_000} --><aid-activity>", 1
    )
    dump = Dump.unpack(
        make_df(spark, "dump_files", [("data/p/1.xml", "activity", content)]),
        f"{tmp_path}/dump",
    )
    calls, original_measure = [], Workspace.measure
    monkeypatch.setattr(
        Workspace,
        "measure",
        lambda *args, **kwargs: calls.append(1) or original_measure(*args, **kwargs),
    )
    monkeypatch.setattr(dump_module, "HELD_BYTES", 1_000)
    assert (
        dump.inspect().select("status", "records").collect() == [("ok", 12)]
        and len(calls) == 2
    )


def test_indexed_read_parses_only_selected_records(spark, tmp_path, small_tasks):
    content = make_xml_with_decoy_tags(
        [
            *(f"<aid-activity>{name}</aid-activity>" for name in NAMES),
            "&twins;",
            *CHILDREN[:1],
        ]
    )
    dump = Dump.unpack(
        make_df(spark, "dump_files", [("data/p/1.xml", "activity", content)]),
        f"{tmp_path}/dump",
    )
    index_df = stage(dump.record_index(), "index")
    (tmp_path / "dump/data/p/1.xml").write_text(content.replace(">N700<", "<&&&&<"))
    selected_df = dump.only(
        index_df.where("pos IN (699, 701) OR pos >= 1500")
    ).elements(TREES, {})
    texts = selected_df.selectExpr("pos", "concat_ws('', elements.text)").collect()
    assert sorted(texts) == [
        (699, "N699"),
        (701, "N701"),
        (1_500, ""),
        (1_501, ""),
        (1_502, "Zoë é"),
    ]


@pytest.mark.parametrize(
    "listed_bytes", [None, 9_000, 500_000], ids=["unknown", "too few", "too many"]
)
def test_incorrect_registry_sizes_do_not_drop_records(
    spark, tmp_path, small_tasks, listed_bytes
):
    (tmp_path / "data/p").mkdir(parents=True)
    (tmp_path / "data/p/1.xml").write_text(activities(*NAMES))
    registry_rows = [
        (f"data/p/{name}.xml", "activity", None, listed_bytes)
        for name in ("1", "absent")
    ]
    make_df(spark, REGISTRY_SCHEMA, registry_rows).write.parquet(f"{tmp_path}/registry")
    dump = Dump.open(spark, str(tmp_path))
    assert sorted(dump.inspect().select("status", "records").collect()) == [
        ("missing", 0),
        ("ok", 1_500),
    ]
    assert sorted(row.pos for row in dump.documents(TREES, {}).collect()) == list(
        range(1_500)
    )


def test_sample_is_partitioned_by_actual_size(spark, tmp_path, monkeypatch):
    large_rows = [(f"data/a/{n}.xml", "activity", activities(*NAMES)) for n in range(3)]
    small_rows = [(f"data/b/{n}.xml", "activity", activities("A")) for n in range(20)]
    dump = Dump.unpack(
        make_df(spark, "dump_files", large_rows + small_rows), f"{tmp_path}/dump"
    )
    monkeypatch.setattr(dump_module, "LEAST_XML_BYTES_PER_TASK", 5_000)
    monkeypatch.setattr(
        dump_module, "MOST_XML_BYTES_PER_TASK", len(activities(*NAMES)) // 7
    )
    record_counts = count_records_per_partition(dump.sample(2))
    assert (
        len(record_counts) >= 14
        and record_counts.total() == 3_000
        and max(record_counts.values()) < 1.6 * 3_000 / 14
    )
    assert count_records_per_partition(dump.where("path LIKE '%/b/%'").sample(2)) == {
        0: 2
    }


def test_files_are_balanced_across_partitions_by_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dump_module, "_task_count", lambda *_: 8)
    sizes = {
        f"data/p/{number}.xml": 1_000_000 if number % 8 == 0 else 1_000
        for number in range(64)
    }
    registry_df = make_df(
        spark,
        REGISTRY_SCHEMA,
        [(path, "activity", None, size) for path, size in sizes.items()],
    )
    registry_df.write.parquet(f"{tmp_path}/registry")
    assignments = (
        Dump.open(spark, str(tmp_path))
        .parts.selectExpr("path", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.task for row in assignments if sizes[row.path] > 1_000) == list(
        range(8)
    )


@pytest.mark.parametrize(
    "scheme", ["file:", "none:"], ids=["in place", "joined from parts"]
)
def test_range_writes_of_large_sorted_files_match_whole_file_writes(
    spark, standard, tmp_path, monkeypatch, scheme
):
    body = "<transaction/><title>é</title>"
    large_rows = [
        (f"data/q/{n}.xml", "activity", activities(*NAMES[n:], body=body))
        for n in (0, 9)
    ]
    sorted_df = stage(
        sort_records(
            Dump(make_df(spark, "dump_files", [*FILES, *large_rows])), standard
        ),
        "sorted",
    )
    assert write_sorted_dump(sorted_df, f"{tmp_path}/whole") == 0
    monkeypatch.setattr(large_files, "LEAST_BYTES_PER_TASK", 1_000)
    monkeypatch.setattr(large_files, "MOST_BYTES_PER_TASK", 40_000)
    monkeypatch.setattr(large_files, "MOUNTED_SCHEME", scheme)
    assert write_sorted_dump(sorted_df, f"{tmp_path}/ranged") >= 16

    def read_output_files(name: str) -> dict:
        files = (
            path for path in (tmp_path / name / "data").rglob("*") if path.is_file()
        )
        return {
            str(path.relative_to(tmp_path / name)): path.read_bytes() for path in files
        }

    assert read_output_files("ranged") == read_output_files("whole")
    registry_sizes = (
        Dump.open(spark, f"{tmp_path}/ranged").files.select("path", "bytes").collect()
    )
    assert dict(registry_sizes) == {
        path: len(content) for path, content in read_output_files("whole").items()
    }

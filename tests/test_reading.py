"""Tests for reading dumps from disk, type parsing, validation and sorting."""

from __future__ import annotations

import io
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aidloom.functions.lexical import TYPE_PATTERNS, parse_as_type
from aidloom.kinds import ACTIVITY
from aidloom.operators.ordering import sort_records, write_sorted_dump
from aidloom.runtime.files import safe_join_path
from aidloom.sources import xml_reader
from aidloom.sources.dump import Dump
from aidloom.sources.standard import Node
from tests.support import xml_model
from tests.support.frames import make_df
from tests.support.odd_rows import CURRENT_ACTIVITIES, activities


def make_dump(spark, *contents: str) -> Dump:
    return Dump(
        make_df(
            spark,
            "dump_files",
            [(f"data/p/{n}.xml", "activity", text) for n, text in enumerate(contents)],
        )
    )


def save(base_dir: Path, path: str, content: bytes) -> None:
    (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
    (base_dir / path).write_bytes(content)


@given(
    chunk_bytes=st.integers(1, 400),
    held_bytes=st.sampled_from([0, xml_reader.HELD_BYTES]),
)
def test_xml_file_yields_all_records_or_none_for_any_chunk_size(
    chunk_bytes, held_bytes
):
    def read_records(content: str) -> list:
        xml_file = xml_reader.XmlFile(lambda: io.BytesIO(content.encode()), "utf-8", {})
        assert (xml_file.root, xml_file.version) == ("aid-activities", "2.03")
        return [
            xml_reader.to_elements(record)
            for record in xml_file.records("aid-activity")
        ]

    expected_records = read_records(CURRENT_ACTIVITIES)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(xml_reader, "CHUNK_BYTES", chunk_bytes)
        patch.setattr(xml_reader, "HEAD_BYTES", chunk_bytes)
        patch.setattr(xml_reader, "HELD_BYTES", held_bytes)
        assert (
            read_records(CURRENT_ACTIVITIES) == expected_records
            and len(expected_records) == 3
        )
        assert read_records(CURRENT_ACTIVITIES[:-5]) == []


def test_reads_dump_without_registry_with_mixed_encodings_and_custom_tag_stem(
    spark, tmp_path
):
    # All five files, including the two malformed ones, are synthetic.
    text = activities("Café").replace("aid-", "gift-")
    save(
        tmp_path,
        "data/a/latin.xml",
        b'<?xml version="1.0" encoding="ISO-8859-1"?>' + text.encode("latin-1"),
    )
    save(tmp_path, "data/a/wide.xml", text.encode("utf-16"))
    save(
        tmp_path,
        "data/b/unknown-encoding.xml",
        b'<?xml version="1.0" encoding="nonsense"?><gift-activities/>',
    )
    save(
        tmp_path,
        "data/b/organisations.xml",
        b"<gift-organisations><gift-organisation/></gift-organisations>",
    )
    save(tmp_path, "data/b/empty.xml", b"")
    dump = Dump.open(spark, str(tmp_path), tag_stem="gift")
    assert sorted(
        dump.inspect().select("path", "filetype", "status", "records").collect()
    ) == [
        ("data/a/latin.xml", "activity", "ok", 1),
        ("data/a/wide.xml", "activity", "ok", 1),
        ("data/b/empty.xml", None, "malformed", 0),
        ("data/b/organisations.xml", "organisation", "ok", 1),
        ("data/b/unknown-encoding.xml", None, "malformed", 0),
    ]
    records_df = dump.sample(2).elements(
        {ACTIVITY: Node(ACTIVITY.record_tag)}, legacy={}
    )
    identifiers_df = records_df.selectExpr("elements[1].node", "elements[1].text")
    assert identifiers_df.collect() == [("aid-activity/aid-identifier", "Café")] * 2

    non_empty_dump = dump.where("path != 'data/b/empty.xml'")
    assert sorted(non_empty_dump.through_hadoop().inspect().collect()) == sorted(
        non_empty_dump.inspect().collect()
    )


@pytest.mark.parametrize("path", ["/etc/x.xml", "data/../../x.xml"])
def test_safe_join_path_rejects_path_traversal(path):
    with pytest.raises(ValueError, match="outside"):
        safe_join_path("/dump", path)


def test_parse_as_type_matches_reference_model(spark):
    years = "0000 0004 1900 2000 2023 2024".split()
    date_parts = "00 01 02 04 12 13 29 30 31".split()
    suffixes = (
        "Z",
        "+02:00",
        "T23:59:59.5-05:00",
        "T24:00:00",
        " 10:00:00",
        "T10:00:00.",
    )
    raw_values = [
        f"{year}-{month}-{day}"
        for year in years
        for month in date_parts
        for day in date_parts
    ]
    raw_values += [f"2024-01-30{suffix}" for suffix in suffixes]
    raw_values += [
        "",
        ".",
        "1.",
        "-.5",
        "+7",
        " 7\n",
        "7\u00a0",
        "1e3",
        "1,000",
        "NaN",
        "1d",
    ]
    raw_values += ["yes", "True", "true", "0", None]
    df = make_df(spark, "raw STRING", [(text,) for text in raw_values])
    for raw, *parsed_values in df.selectExpr(
        "raw", *(parse_as_type("raw", type_name) for type_name in TYPE_PATTERNS)
    ).collect():
        assert parsed_values == [
            xml_model.decode(raw, type_name) for type_name in TYPE_PATTERNS
        ], raw


def test_sorting_is_lossless_and_idempotent(spark, standard, data_dir, tmp_path):
    output_dir = tmp_path / "sorted"
    without_stray_text = CURRENT_ACTIVITIES.replace("stray text", "")
    write_sorted_dump(
        sort_records(
            make_dump(spark, without_stray_text, CURRENT_ACTIVITIES), standard
        ),
        str(output_dir),
    )
    assert (
        "<transaction></transaction>stray text<"
        in (output_dir / "data/p/1.xml").read_text()
    )
    sorted_root = xml_model.parse((output_dir / "data/p/0.xml").read_text())
    model = xml_model.Standard(data_dir)
    original_root = xml_model.parse(without_stray_text)
    assert sorted_root.attributes == original_root.attributes
    assert sorted_root.children == [
        model.sorted(record, record.tag) for record in original_root.all("aid-activity")
    ]
    assert [
        row.changed
        for row in sort_records(Dump.open(spark, str(output_dir)), standard).collect()
    ] == [False] * 6

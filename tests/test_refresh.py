"""End-to-end CLI tests of the daily refresh job, using one record with hand-computed expected results."""

from __future__ import annotations

import gzip
import json
import re
import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from aidloom.analysis.published import audit_dollar_values, compare_builds
from aidloom.cli import main
from aidloom.plans.extracts import read_extracts, write_country_extracts
from aidloom.plans.materialize import materialize_tables
from aidloom.sinks.csv_files import read_csv, write_csv
from aidloom.sinks.store import Store
from aidloom.sources.tables import LinkedTables
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df, get_query_plan
from tests.support.odd_rows import activities, update

SAMPLE_ACTIVITY_XML = """<aid-activities version="2.03"><aid-activity default-currency="EUR">
    <aid-identifier>XX-1-A</aid-identifier>
    <reporting-org ref="XX-1"><narrative>Org One</narrative></reporting-org>
    <title><narrative>Wells</narrative><narrative xml:lang="fr">Puits</narrative><narrative/></title>
    <activity-date type="1" iso-date="2023-01-01"/><activity-date type="1" iso-date="2023-02-01"/>
    <recipient-country code="KE" percentage="60"/><recipient-region code="298" percentage="20"/>
    <sector code="14030" percentage="30"/><sector code="12220" vocabulary="1" percentage="10"/>
    <sector code="00010" vocabulary="99" percentage="100"/>
    <transaction><transaction-type code="3"/><value value-date="2023-03-15">800</value></transaction>
    <transaction>
        <transaction-type code="3"/><value currency="USD" value-date="2024-01-10">500</value>
        <sector code="11110"/><recipient-country code="UG"/>
    </transaction>
    <result type="1"><indicator measure="1"><period><actual value="7"/></period></indicator></result>
</aid-activity></aid-activities>"""

SIDE_FILES = {
    "metadata.json": '{"updated_at": "2024-06-30T01:02:03Z"}',
    "mappings.json": "[]",
    "codelists/country.json": '{"attributes": {"name": "Country"}, "data": {"KE": {"name": "Kenya"}}}',
    "rates/all.csv": "d,r,c,f,s,cc,n\n2023-03-31,0.5,EUR,M,,,\n2024-05-31,0.8,EUR,M,,,\n",
}


def write_source_folder(folder: Path, data_dir: str, **datasets: str) -> str:
    for path, text in (
        SIDE_FILES | {f"data/pub1/{name}.xml": text for name, text in datasets.items()}
    ).items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text)
    shutil.copy(f"{data_dir}/schema_nodes.parquet", folder)
    return str(folder)


@pytest.fixture(scope="module")
def target(spark, data_dir, tmp_path_factory) -> Path:
    # The record is synthetic, and its second copy is deliberately truncated.
    source = write_source_folder(
        tmp_path_factory.mktemp("source"),
        data_dir,
        wells=SAMPLE_ACTIVITY_XML,
        cut_off=SAMPLE_ACTIVITY_XML[:400],
    )
    target = tmp_path_factory.mktemp("target")
    main(
        [
            "refresh",
            source,
            str(target),
            "--as-of",
            "2024-06-30",
            "--destination",
            str(target / "public"),
        ],
        spark,
    )
    return target


@pytest.fixture(scope="module")
def tables(spark, target) -> Store:
    return Store(spark, str(target / "tables"))


def test_refresh_flattens_record_into_linked_tables(tables):
    assert [name for name in tables.names if not name.startswith("_")] == [
        *(
            "activity",
            "activitydate",
            "metadata",
            "recipientcountry",
            "recipientregion",
            "result",
            "result_indicator",
        ),
        *(
            "result_indicator_period_actual",
            "sector",
            "transaction",
            "transaction_breakdown",
            "transaction_sector",
        ),
    ]
    activity = tables.read("activity").first()
    assert activity[:6] == ("1", "1", "wells", "pub1", "XX-1-A", datetime(2023, 2, 1))
    assert activity.title_narrative == "Wells, FR: Puits"
    assert tables.read("_rejects").select("path", "status").collect() == [
        ("data/pub1/cut_off.xml", "malformed")
    ]


def test_refresh_converts_and_allocates_transactions(tables):
    breakdown_df = tables.read("transaction_breakdown").select(
        "sector_code",
        "recipientcountry_codename",
        "recipientregion_code",
        "value",
        "value_usd",
        "percentage_used",
    )
    assert_same_rows(
        breakdown_df.collect(),
        [
            ("14030", "Kenya", "", 450.0, 562.5, 0.5625),
            ("14030", "", "298", 150.0, 187.5, 0.1875),
            ("12220", "Kenya", "", 150.0, 187.5, 0.1875),
            ("12220", "", "298", 50.0, 62.5, 0.0625),
            ("11110", None, None, 500.0, 500.0, 1.0),
        ],
    )


def test_stats_match_stored_table_schemas(spark, target, tables):
    stats = json.loads(
        Path(
            Store(spark, str(target / "public")).location("stats"), "stats.json"
        ).read_text()
    )
    assert stats["data_dump_updated_at"] == "2024-06-30 01:02:03"
    for name, fields in stats["fields"].items():
        assert [field["field"] for field in fields] == tables.schema(name).names
    table_order = {
        table["table_name"]: table["table_order"] for table in stats["tables"]
    }
    assert (
        table_order["transaction_breakdown"]
        == table_order["result_indicator_period_actual"]
        < table_order["metadata"]
    )


def test_audit_and_build_comparison_detect_changed_usd_value(tables, store):
    with store.replace() as release:
        release.copy_from(tables, [name for name in tables.names if name != "sector"])
        modified_usd = expr("IF(value = 800, 999, value_usd * (1 + 1e-12))")
        release.write(
            "transaction",
            tables.read("transaction").withColumn("value_usd", modified_usd),
        )
    audit_df = audit_dollar_values(store, date(2024, 6, 30)).select(
        "currency", "mismatches"
    )
    assert sorted(audit_df.collect()) == [("EUR", 1), ("USD", 0)]
    diff_df = (
        compare_builds(store, tables)
        .where("differing > 0")
        .select("table_name", "differing")
    )
    assert sorted(diff_df.collect()) == [("sector", 3), ("transaction", 2)]


def test_rerun_drops_data_missing_from_new_dump(
    spark, data_dir, target, tmp_path, capsys
):
    rerun_target = str(
        shutil.copytree(target / "tables", tmp_path / "target/tables").parent
    )
    main(
        [
            "refresh",
            write_source_folder(tmp_path / "source", data_dir, bare=activities("B")),
            rerun_target,
            "--no-export",
        ],
        spark,
    )
    tables = Store(spark, f"{rerun_target}/tables")
    assert "sector" not in tables and tables.read("transaction_breakdown").isEmpty()
    assert tables.read("activity").select("aididentifier").collect() == [("B",)]
    main(["superseded", rerun_target], spark)
    superseded_paths = capsys.readouterr().out.split()
    assert (
        any("/sector/" in path for path in superseded_paths)
        and tables.location("activity") not in superseded_paths
    )


def test_tables_can_be_rebuilt_from_merged_raw_tables(spark, data_dir, tmp_path):
    source = write_source_folder(tmp_path / "source", data_dir, bare=activities("B"))
    target = str(tmp_path / "target")
    make_df(
        spark,
        "file_updates",
        [update(1, "data/pub1/bare.xml", 1, 1, SAMPLE_ACTIVITY_XML)],
    ).write.parquet(f"{tmp_path}/updates")
    main(["load", source, target], spark)
    main(["merge", source, target, f"{tmp_path}/updates"], spark)
    main(
        [
            "process",
            source,
            target,
            "--as-of=2024-06-30",
            "--rate-month=historical",
            "--namespace=merged",
        ],
        spark,
    )
    assert spark.sql(
        "SELECT aididentifier, sum(value_usd) FROM merged.transaction GROUP BY 1"
    ).collect() == [("XX-1-A", 2100.0)]
    assert ("value_usd", "double", "The amount in US dollars.") in spark.sql(
        "DESCRIBE merged.transaction"
    ).collect()
    assert [
        spark.table(f"merged.{name}").count()
        for name in ("_raw_activity", "_monthly_currency")
    ] == [1, 2]


def test_custom_tag_stem_resolves_labels_and_missing_side_files_require_opt_out(
    spark, data_dir, tmp_path
):
    source = write_source_folder(
        tmp_path / "source",
        data_dir,
        wells=SAMPLE_ACTIVITY_XML.replace("aid-", "open-"),
    )
    mapping = {"path": "//open-activity/sector/@code", "codelist": "Sector"}
    Path(source, "mappings.json").write_text(json.dumps([mapping]))
    codelist = {"attributes": {"name": "Sector"}, "data": {"14030": {"name": "Water"}}}
    Path(source, "codelists/sector.json").write_text(json.dumps(codelist))
    main(["sort", source, f"{tmp_path}/sorted", "--tag-stem=open"], spark)
    assert (tmp_path / "sorted/data/pub1/wells.xml").exists()

    source_without_rates = str(
        shutil.copytree(
            source, tmp_path / "bare", ignore=shutil.ignore_patterns("rates")
        )
    )
    command = [
        "refresh",
        source_without_rates,
        f"{tmp_path}/target",
        "--tag-stem=open",
        "--no-export",
    ]
    with pytest.raises(FileNotFoundError, match="rates"):
        main(command, spark)
    main([*command, "--without", "rates"], spark)
    sectors_df = Store(spark, f"{tmp_path}/target/tables").read("sector")
    assert ("14030", "Water") in sectors_df.select("code", "codename").collect()


def test_country_extracts_use_partition_pruning_and_drop_stale_countries(spark, store):
    empty_tables = LinkedTables(
        *(make_df(spark, name, []) for name in LinkedTables.NAMES)
    )
    for codes in (["UG"], ["KE", "KE", "ke", "KE "]):
        places = [
            {"_link_activity": "1", "locationtype": "country", "code": code}
            for code in codes
        ]
        write_country_extracts(
            store,
            replace(empty_tables, places=make_df(spark, "recipient_places", places)),
        )
    extracts = {
        code: read_extracts(store, "recipient_places", code)
        for code in ("KE", "ke", "UG", None)
    }
    assert [extract_df.count() for extract_df in extracts.values()] == [4, 4, 0, 12]
    assert re.search(
        r"PartitionFilters: .*extract#\d+ = KE", get_query_plan(extracts["KE"])
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "a\rb",
        "a\r\nb",
        '"',
        '\\"',
        "a,b",
        "NULL",
        "#x",
        "\x00",
        "\ufeff",
        "00010",
    ]
    schema = "text STRING, moment TIMESTAMP_NTZ, number DOUBLE, list ARRAY<STRING>"
    df = make_df(
        spark,
        schema,
        [
            (text, datetime(2024, 3, 10, 2, 30, 0, 500), 0.1 + 0.2, [text])
            for text in texts
        ],
    )
    write_csv(df.coalesce(1), f"{tmp_path}/csv")
    assert read_csv(spark, f"{tmp_path}/csv", df.schema).collect() == df.collect()
    lines = gzip.decompress(next(tmp_path.glob("csv/*.gz")).read_bytes()).split(b"\n")
    assert lines[0] == b"text,moment,number,list"
    assert lines[1].startswith(b",2024-03-10 02:30:00.0005,") and lines[2].startswith(
        b'"",'
    )

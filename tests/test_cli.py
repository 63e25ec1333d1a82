"""Tests for the CLI commands not covered by the daily job tests."""

from __future__ import annotations

import shutil

import pytest

from aidloom.cli import main
from tests.support.compare import table_rows
from tests.support.odd_rows import activities


def test_queries_command_lists_names_and_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["money.monthly_rates"]
        == "One exchange rate per currency and month."
    )


def test_rejects_unknown_query_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["query", "money.nothing", "anywhere"])
    assert "there is no query 'money.nothing'" in capsys.readouterr().err


def test_query_command_writes_result_to_parquet(spark, data_dir, tmp_path):
    main(
        ["query", "money.convert_currency", data_dir, "--output", f"{tmp_path}/result"],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(
        table_rows(data_dir, "aid_transactions")
    )


def test_sort_command_sorts_dump_and_rejects_existing_output_dir(
    spark, data_dir, tmp_path
):
    (tmp_path / "data/p").mkdir(parents=True)
    (tmp_path / "data/p/a.xml").write_text(
        activities("A", body="<transaction/><title/>")
    )
    shutil.copy(f"{data_dir}/schema_nodes.parquet", tmp_path)
    main(["sort", str(tmp_path), f"{tmp_path}/sorted"], spark)
    assert "</title><transaction>" in (tmp_path / "sorted/data/p/a.xml").read_text()
    with pytest.raises(FileExistsError):
        main(["sort", str(tmp_path), str(tmp_path)], spark)

"""Tests for scratch storage, size checks, session settings and concurrent actions."""

from __future__ import annotations

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from aidloom.runtime.files import exists
from aidloom.runtime.limits import TABLE_COUNT_LIMIT
from aidloom.runtime.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    stage,
    steps,
    temporary_folder,
)
from aidloom.runtime.session import case_sensitive, map_concurrently, session_settings
from aidloom.runtime.sizing import collect_bounded, ensure_min_parallelism
from tests.support.frames import get_query_plan


def test_scratch_path_is_under_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "test")
    assert scratch_path.startswith(
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_scratch_path(cluster_session, "test")


def test_temporary_folder_deletes_only_its_own_files(spark):
    retained_df = stage(spark.range(3), "kept")
    with temporary_folder(spark, "test") as temp_dir:
        assert stage(spark.range(2), "rows", temp_dir).count() == 2
    assert not exists(spark, temp_dir) and retained_df.count() == 3


def test_collect_bounded_raises_above_limit(spark):
    with pytest.raises(ValueError, match="More than 5 columns"):
        collect_bounded(spark.range(6), 5, "columns")


@pytest.mark.parametrize(
    ("rows", "files", "is_spread"),
    [(100, 1, False), (200_000, 1, True), (200_000, 8, False)],
)
def test_repartitions_only_large_inputs_with_too_few_files(
    spark, rows, files, is_spread
):
    df = stage(
        spark.range(rows, numPartitions=files).selectExpr("xxhash64(id) AS noise"),
        "noise",
    )
    assert ("Exchange" in get_query_plan(ensure_min_parallelism(df))) == (
        is_spread and spark.sparkContext.defaultParallelism > 1
    )


def test_single_file_with_enough_row_groups_is_not_repartitioned(spark, tmp_path):
    noise_df = spark.range(200_000, numPartitions=1).selectExpr("xxhash64(id) AS noise")
    noise_df.write.option("parquet.block.size", 100_000).parquet(f"{tmp_path}/a table")
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "100000"}):
        assert "Exchange" not in get_query_plan(
            ensure_min_parallelism(spark.read.parquet(f"{tmp_path}/a table"))
        )


def test_case_sensitivity_is_restored_after_last_overlapping_context_exits(spark):
    first_stack = ExitStack()
    second_stack = ExitStack()
    first_stack.enter_context(case_sensitive(spark))
    second_stack.enter_context(case_sensitive(spark))
    first_stack.close()
    assert spark.conf.get("spark.sql.caseSensitive") == "true"
    second_stack.close()
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_concurrent_actions_do_not_share_job_properties(spark):
    def set_and_get_property(value: str) -> str:
        spark.sparkContext.setLocalProperty("mark", value)
        spark.range(1).collect()
        return spark.sparkContext.getLocalProperty("mark")

    assert map_concurrently(spark, set_and_get_property, "abcd") == list("abcd")


def test_steps_retains_only_latest_checkpoint(spark):
    with steps(spark, "test") as workspace:
        first_df, _ = workspace.measure(spark.range(3))
        first_file, *_ = first_df.inputFiles()
        second_df, total = workspace.measure(
            first_df.selectExpr("id + 1 AS id"), "sum(id)", replacing=first_df
        )
    assert total == 6 and second_df.count() == 3 and not exists(spark, first_file)


def test_limit_is_configurable_and_error_names_config_key(spark):
    with session_settings(spark, {TABLE_COUNT_LIMIT.setting: "2"}), pytest.raises(
        ValueError, match=TABLE_COUNT_LIMIT.setting
    ):
        TABLE_COUNT_LIMIT.collect(spark.range(3))
    assert len(TABLE_COUNT_LIMIT.collect(spark.range(3))) == 3

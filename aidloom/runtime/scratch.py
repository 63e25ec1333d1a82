"""Staging of intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from aidloom.runtime.files import NO_SUCCESS_MARKER_OPTIONS, qualify_path, hadoop_path
from aidloom.runtime.session import switched_on
from aidloom.runtime.sizing import is_small

Written = TypeVar("Written")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each process keeps all of its scratch data under one uniquely named folder.
_RUN_FOLDER_NAME = f"aidloom-{uuid.uuid4().hex}"


def _get_run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aidloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_RUN_FOLDER_NAME}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared checkpoint folder."""
    return f"{_get_run_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession) -> None:
    """Delete all scratch data created by this process. DataFrames that read from it can't be used afterwards."""
    filesystem, path = hadoop_path(spark, _get_run_folder(spark))
    filesystem.delete(path, True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch folder and delete it when the context exits."""
    folder = new_scratch_path(spark, purpose)
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


def stage(rows: DataFrame, purpose: str, inside: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet and read them back, truncating lineage and giving Spark accurate size stats.

    The files are kept until `remove_scratch` is called, unless they are written ``inside`` a `temporary_folder`.
    """
    folder = (
        f"{inside}/{purpose}"
        if inside
        else new_scratch_path(rows.sparkSession, purpose)
    )
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage_bucketed(rows: DataFrame, *keys: str) -> DataFrame:
    """Stage the rows bucketed by ``keys``, so that later joins on those keys don't shuffle them.

    Rows already partitioned by the keys aren't shuffled here either. Small inputs are staged without bucketing.
    """
    spark = rows.sparkSession
    if is_small(rows):
        return stage(rows, "buckets")
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return write_bucketed(
        rows.repartition(num_buckets, *keys),
        keys,
        num_buckets,
        new_scratch_path(spark, "buckets"),
    )


def write_bucketed(
    rows: DataFrame, keys: Sequence[str], num_buckets: int, folder: str
) -> DataFrame:
    """Write a bucketed table to a new folder and read it back. Each task writes one file per bucket in its data."""
    spark = rows.sparkSession
    table_name = f"aidloom_{uuid.uuid4().hex}"
    rows.write.bucketBy(num_buckets, *keys).saveAsTable(
        table_name, "parquet", path=qualify_path(spark, folder)
    )
    # Bucketing requires a catalog table. The DataFrame retains the bucket spec, so the catalog entry can be dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def stage_with_size_stats(summary_df: DataFrame, purpose: str) -> DataFrame:
    """Stage a summary of a large input, so that broadcast decisions use its own size rather than the input's."""
    return summary_df if is_small(summary_df) else stage(summary_df, purpose)


def write_and_observe(
    rows: DataFrame, write_fn: Callable[[DataFrame], Written], agg_expr: str
) -> tuple[Written, Any]:
    """Write the rows and compute an aggregate over them in the same pass, avoiding a second scan."""
    observation = Observation()
    write_result = write_fn(rows.observe(observation, expr(f"{agg_expr} AS measure")))
    return write_result, observation.get["measure"]


def stage_and_observe(
    rows: DataFrame, purpose: str, agg_expr: str, inside: str | None = None
) -> tuple[DataFrame, Any]:
    """Stage the rows and compute an aggregate in the same pass using `write_and_observe`."""
    return write_and_observe(
        rows, partial(stage, purpose=purpose, inside=inside), agg_expr
    )


class Workspace:
    """Tracks the staged tables of a multi-step job so that each can be deleted once it is no longer needed."""

    def __init__(self, folder: str):
        self._folder = folder
        self._names: dict[DataFrame, str] = {}

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage the rows, keeping them until they are freed or the workspace is closed."""
        name = uuid.uuid4().hex
        table = stage(rows, name, self._folder)
        self._names[table] = name
        return table

    def measure(
        self,
        rows: DataFrame,
        agg_expr: str = "count(*)",
        replacing: DataFrame | None = None,
    ) -> tuple[DataFrame, Any]:
        """Stage the rows and compute an aggregate using `write_and_observe`, then free the ``replacing`` table."""
        result = write_and_observe(rows, self.stage, agg_expr)
        self.free(replacing)
        return result

    def union(self, tables: Sequence[DataFrame]) -> DataFrame:
        """Union tables staged in this workspace using a single scan. They must share the same schema."""
        folders = [f"{self._folder}/{self._names[table]}" for table in tables]
        return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*folders)

    def free(self, *tables: DataFrame | None) -> None:
        """Delete the given tables, ignoring any that weren't staged in this workspace."""
        for table in tables:
            if name := self._names.pop(table, None):
                filesystem, path = hadoop_path(
                    table.sparkSession, f"{self._folder}/{name}"
                )
                filesystem.delete(path, True)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a temporary `Workspace`. Shuffle files are deleted after each step, since its result is materialised."""
    with temporary_folder(spark, purpose) as folder, switched_on(
        spark, SHUFFLE_CLEANUP_SETTING
    ):
        yield Workspace(folder)


@contextmanager
def steps(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Like `workspace`, but keep tables that weren't freed on exit, so an iterative job's result stays readable."""
    with switched_on(spark, SHUFFLE_CLEANUP_SETTING):
        yield Workspace(new_scratch_path(spark, purpose))

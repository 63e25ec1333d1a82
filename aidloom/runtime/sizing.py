"""Size estimates used to choose partition counts and to decide whether a DataFrame can be broadcast or collected."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import closing
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Below this on-disk size, the overhead of an extra task outweighs the gain in parallelism.
LEAST_BYTES_PER_TASK = 256 << 10
MAX_TASKS = 1_000_000


def _get_sql_conf(spark: SparkSession) -> Any:
    return spark._jsparkSession.sessionState().conf()


def _sources(rows: DataFrame) -> list[tuple[int, Any]]:
    """Return the size in bytes and the plan node of each leaf in the analyzed plan of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        (int(str(leaf.stats().sizeInBytes())), leaf)
        for leaf in map(leaves.apply, range(leaves.size()))
    ]


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total on-disk size of the inputs of ``rows`` without running a job.

    This is an upper bound for filters and aggregations of those inputs. Sources of unknown size count as very large.
    """
    return sum(size for size, _ in _sources(rows))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative when automatic broadcasting is disabled."""
    return _get_sql_conf(spark).autoBroadcastJoinThreshold()


def is_small(rows: DataFrame, allowance: int = -1) -> bool:
    """Return whether the total input size of ``rows`` is within the broadcast threshold or ``allowance`` bytes."""
    return estimate_input_bytes(rows) <= max(
        allowance, get_broadcast_threshold(rows.sparkSession)
    )


def compute_task_count(
    spark: SparkSession, work: float, least: float, most: float
) -> int:
    """Return a task count that caps work per task at ``most``, using up to one per core while each gets ``least``."""
    parallelism = min(spark.sparkContext.defaultParallelism, math.ceil(work / least))
    return min(MAX_TASKS, max(1, parallelism, math.ceil(work / most)))


def tasks_by_size(rows: DataFrame) -> int:
    """Return the number of tasks needed to keep each task's input within ``spark.sql.files.maxPartitionBytes``."""
    return min(
        MAX_TASKS,
        max(
            1,
            math.ceil(
                estimate_input_bytes(rows)
                / _get_sql_conf(rows.sparkSession).filesMaxPartitionBytes()
            ),
        ),
    )


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input that has too few splits to use the available cores. Large inputs are returned unchanged."""
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    size_bytes, largest_source = max(_sources(rows), key=lambda entry: entry[0])
    num_tasks = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(size_bytes / LEAST_BYTES_PER_TASK),
    )
    if num_tasks <= max(
        1, 2 * size_bytes / _get_sql_conf(spark).filesMaxPartitionBytes()
    ):
        return rows
    return (
        rows
        if 2 * _estimate_split_count(spark, largest_source) > num_tasks
        else rows.repartition(num_tasks)
    )


def _estimate_split_count(spark: SparkSession, source: Any) -> int:
    """Estimate the number of non-empty splits in a small source. Parquet files split only at row group boundaries."""
    file_format = (
        source.relation().toString() if source.nodeName() == "LogicalRelation" else None
    )
    if file_format not in ("parquet", "json"):
        return 1
    files = source.relation().inputFiles()
    if len(files) != 1 or file_format != "parquet":
        return len(files)
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    input_file = parquet.util.HadoopInputFile.fromPath(
        path, spark._jsparkSession.sessionState().newHadoopConf()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return min(
            reader.getRowGroups().size(),
            math.ceil(
                input_file.getLength() / _get_sql_conf(spark).filesOpenCostInBytes()
            ),
        )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect the metadata rows used to derive a schema, raising ``ValueError`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"More than {limit} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows via Arrow, so it has a known size and needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

"""Hot key detection. Skewed keys are found once per table and stored in a small salt table for joins."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, xxhash64
from pyspark.sql.types import DataType

from aidloom.runtime.files import NO_SUCCESS_MARKER_OPTIONS, exists
from aidloom.runtime.scratch import new_scratch_path, write_and_observe
from aidloom.runtime.sizing import MAX_TASKS, estimate_input_bytes, tasks_by_size

# A key is hot once it reaches this fraction of one task's rows. Each salt gets a smaller fraction, because salts are
# hash-partitioned and several may land in the same task.
HOT_KEY_FRACTION = 0.1
SALT_FRACTION = 1 / 32
MAX_SALTS = 1 << 20
# A hot key must also hold at least 1 / MAX_HOT_KEYS of all rows, which caps their number regardless of input size.
# No job has more tasks than this, so a key that fills a whole task always qualifies.
MAX_HOT_KEYS = MAX_TASKS
# Keys are counted in a sample sized to include about this many rows of the smallest possible hot key.
SAMPLED_ROWS = 30
MAX_CACHED_TABLES = 256

_SALT_TABLE_SCHEMA = "key_hash BIGINT, rows DOUBLE, salts INT"


class HotKeys(NamedTuple):
    """A salt table's ``folder``, its key type, and the estimated ``rows`` of the hottest key (0 if no key is hot).

    The table stores key hashes instead of keys, so it has at most `MAX_HOT_KEYS` rows of 20 bytes. It affects only
    partitioning: stale data or hash collisions don't change results.
    """

    folder: str
    key_type: DataType
    rows: float

    def attach(
        self, rows: DataFrame, key: str, column: str, least_rows: int = 0
    ) -> DataFrame:
        """Add a column with each key's salt count, which is 1 unless the key is hot and has at least ``least_rows``."""
        salt_table = (
            rows.sparkSession.read.schema(_SALT_TABLE_SCHEMA)
            .parquet(self.folder)
            .where(f"rows >= {least_rows}")
        )
        salt_counts = broadcast(
            salt_table.selectExpr("key_hash AS _key_hash", f"salts AS {column}")
        )
        joined = rows.join(
            salt_counts,
            xxhash64(expr(key).try_cast(self.key_type)) == col("_key_hash"),
            "left",
        )
        return joined.drop("_key_hash").withColumn(column, coalesce(column, lit(1)))


_found: dict[tuple, HotKeys] = {}


def find_hot_keys(rows: DataFrame, key: str, least_rows: int) -> HotKeys:
    """Find the keys, including null, that have at least ``least_rows`` and a significant fraction of one task's rows.

    Rows per task are derived from the shuffle partition count or the bytes per task, whichever gives fewer. Results
    are cached per process by key and input, regardless of which other columns are selected.
    """
    spark = rows.sparkSession
    keys = rows.selectExpr(f"{key} AS key")
    tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), tasks_by_size(rows)
    )
    plan = keys._jdf.queryExecution().optimizedPlan()
    cache_key = (
        plan.semanticHash(),
        *keys.dtypes,
        estimate_input_bytes(rows),
        tasks,
        least_rows,
    )
    hot_keys = _found.get(cache_key)
    if hot_keys is None or not exists(spark, hot_keys.folder):
        if len(_found) >= MAX_CACHED_TABLES:
            _found.clear()
        hot_keys = _found[cache_key] = _count(keys, tasks, least_rows)
    return hot_keys


def _count(keys: DataFrame, tasks: int, least_rows: int) -> HotKeys:
    fraction = min(1.0, SAMPLED_ROWS / least_rows)
    sampled = keys.sample(fraction, seed=0).groupBy(xxhash64("key").alias("key_hash"))
    counts = sampled.agg((count("*") / fraction).alias("rows")).coalesce(
        math.ceil(fraction * tasks)
    )
    frequent_keys = counts.where(col("rows") >= least_rows).withColumn(
        "total", counts.agg(F.sum("rows")).scalar()
    )
    task_load_expr = f"rows / greatest(total / {tasks}, {least_rows})"
    hot_keys = frequent_keys.where(
        f"{task_load_expr} >= {HOT_KEY_FRACTION} AND rows >= total / {MAX_HOT_KEYS}"
    )
    salt_count_expr = f"int(least(pow(2, ceil(log2({task_load_expr} / {SALT_FRACTION}))), {MAX_SALTS})) AS salts"

    folder = new_scratch_path(keys.sparkSession, "salts")
    salt_table = hot_keys.selectExpr("key_hash", "rows", salt_count_expr)
    _, max_rows = write_and_observe(
        salt_table,
        lambda rows: rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder),
        "max(rows)",
    )
    return HotKeys(folder, keys.schema["key"].dataType, max_rows or 0)

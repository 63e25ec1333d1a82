"""Join large lookups to a wide fact table without shuffling or sorting the fact rows.

The table is staged once in *blocks*: runs of consecutive input rows, each stored in a single bucket. Only the join keys
are shuffled against a lookup, and the matches are routed back to the blocks that contain those keys. This supports any
number of joins on different keys, and spreads a hot key across all the blocks it occupies.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from aidloom.operators.skew import Lookup, LookupJoin, join_on
from aidloom.runtime.scratch import stage, temporary_folder, write_bucketed
from aidloom.runtime.session import session_settings
from aidloom.runtime.sizing import is_small

BLOCK_COLUMN = "_block"
BLOCK_ROWS = 1 << 18
# Blocks are hashed to buckets, so extra buckets keep collisions rare.
BUCKETS_PER_BLOCK = 3
MAX_BUCKETS = 100_000

# When enabled, Spark reshuffles a table that is partitioned by only a subset of the join keys.
_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"
# Concurrent writers let a task keep one file open per block instead of sorting its rows by bucket.
_PINNED_SETTINGS = {
    _ALL_KEYS_SETTING: "false",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


@contextmanager
def pinned(facts: DataFrame, *lookups: DataFrame) -> Iterator[DataFrame]:
    """Yield the facts bucketed by `BLOCK_COLUMN` for `build_lookup_join`, or unchanged if all lookups can be broadcast.

    Derived DataFrames must be written before the ``with`` statement exits, because the bucketed copy is then deleted.
    """
    if all(map(is_small, lookups)):
        yield facts
        return
    spark = facts.sparkSession
    block_count = max(
        spark.sparkContext.defaultParallelism, facts.count() // BLOCK_ROWS
    )
    with_block_ids = facts.selectExpr(
        "*", f"monotonically_increasing_id() DIV {BLOCK_ROWS} AS {BLOCK_COLUMN}"
    )
    with temporary_folder(spark, "pinned") as folder, session_settings(
        spark, _PINNED_SETTINGS
    ):
        yield write_bucketed(
            with_block_ids,
            [BLOCK_COLUMN],
            min(MAX_BUCKETS, block_count * BUCKETS_PER_BLOCK),
            f"{folder}/facts",
        )


class _BlockJoin(LookupJoin):
    """A `LookupJoin` for `pinned` facts that uses block IDs instead of salts."""

    def _join_large(self, rows: DataFrame, lookup: Lookup) -> DataFrame:
        """Require co-partitioning on all keys while the lookup is evaluated, so its salted joins partition by salt."""
        with session_settings(rows.sparkSession, {_ALL_KEYS_SETTING: "true"}):
            return super()._join_large(rows, lookup)

    def _join_evenly(self, rows: DataFrame, lookup: Lookup) -> DataFrame:
        """Join by key and block. With unique lookup keys, a block's matches are bounded and fit in a hash table."""
        join_keys = [self._key, BLOCK_COLUMN]
        matches = stage(
            self._facts.select(join_keys).distinct().join(lookup.rows, self._key),
            "found",
        )
        use_hash_join = lookup.counted_in is None and not is_small(matches)
        return join_on(
            rows,
            matches.hint("shuffle_hash") if use_hash_join else matches,
            join_keys,
            lookup.condition,
            "left",
        )


def build_lookup_join(facts: DataFrame, key: str, salt_by: str | None) -> LookupJoin:
    """Create a `LookupJoin` that avoids shuffling the facts if they are `pinned`."""
    return (
        _BlockJoin(facts, key, None)
        if BLOCK_COLUMN in facts.columns
        else LookupJoin(facts, key, salt_by)
    )

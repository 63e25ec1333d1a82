"""Uniform random shuffling into shards of exact sizes.

Implements the coarse-grained permutation of Gustedt, "Efficient sampling of random permutations" (2008). Under a
uniform permutation, the matrix of row counts sent from each source block to each target follows a multivariate
hypergeometric distribution. It is therefore enough to sample that matrix, permute each block, exchange the rows, and
permute each target. This avoids a global sort and gives every target exactly its assigned size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from aidloom.llm.arrays import lengths_to_offsets, runs
from aidloom.llm.batches import broadcast_cached
from aidloom.runtime.scratch import stage
from aidloom.runtime.sizing import tasks_by_size

# A block is an input partition, or a chunk of about a million rows from a larger partition.
BLOCK_BITS = 20


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, consecutive from 0. Shard sizes differ by at most one row.

    Every permutation is equally likely, and the result is deterministic for a given seed and input partitioning. Each
    shard is split into slices that fit in a single task, and each output partition holds one slice sorted by slot.

    Column values are never inspected, so nulls, long texts and duplicate rows need no special handling. Empty input
    produces empty output. Existing ``shard`` or ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    # Materialize the rows to fix their ids, so that a retried task assigns the same rows to the same targets.
    indexed_df = stage(
        rows.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("place")
        ),
        "shuffle",
    )
    block_counts_df = indexed_df.groupBy(shiftright("place", BLOCK_BITS)).count()
    blocks, block_sizes = (
        np.array(sorted(block_counts_df.collect()), np.int64).reshape(-1, 2).T
    )
    slices_per_shard = math.ceil(tasks_by_size(indexed_df) / shards)
    slice_sizes = np.stack(
        [
            balanced_sizes(size, slices_per_shard)
            for size in balanced_sizes(block_sizes.sum(), shards)
        ]
    )
    get_matrix = broadcast_cached(
        rows.sparkSession,
        CommunicationMatrix(blocks, lengths_to_offsets(block_sizes), slice_sizes, seed),
    )

    def assign_targets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matrix = get_matrix()
        get_block_targets = lru_cache(1)(matrix.deal)
        first_slots = (matrix.slice_sizes.cumsum(axis=1) - matrix.slice_sizes).ravel()
        for row_ids in batches:
            block_ids, offsets = np.divmod(row_ids.to_numpy(), 1 << BLOCK_BITS)
            targets = np.concatenate(
                [
                    get_block_targets(block_ids[start])[offsets[start : start + count]]
                    for start, count in zip(*runs(block_ids))
                ]
            )
            yield pa.StructArray.from_arrays(
                [targets, first_slots[targets]], ["target", "first_slot"]
            )

    assign_targets_udf = arrow_udf(assign_targets, "target INT, first_slot BIGINT")
    assigned_df = indexed_df.withColumn("to", assign_targets_udf("place")).select(
        "row", "place", "to.*"
    )
    shuffle_window = Window.partitionBy("target").orderBy(
        xxhash64(lit(seed), "place"), "place"
    )
    return assigned_df.repartitionById(shards * slices_per_shard, "target").select(
        *(col("row")[name].alias(name) for name in rows.drop("shard", "slot").columns),
        expr(f"int(target DIV {slices_per_shard})").alias("shard"),
        (col("first_slot") + row_number().over(shuffle_window) - 1).alias("slot"),
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each block to each slice. Only the marginal totals per block and per slice are stored."""

    blocks: np.ndarray
    block_bounds: np.ndarray
    slice_sizes: np.ndarray
    seed: int

    def row(self, number: int) -> np.ndarray:
        """Return the number of rows that the block at index ``number`` sends to each slice.

        The block range is bisected repeatedly, and each split of the slices' capacity is seeded by the range being
        split. All tasks therefore agree on the same matrix, although each samples only the splits on the path to its
        own matrix row. Slices with no remaining capacity in a range are excluded from its splits.
        """
        capacity = self.slice_sizes.ravel()
        low = 0
        high = len(self.blocks)
        counts = np.zeros_like(capacity)
        slice_ids = np.arange(len(capacity))
        while high - low > 1:
            middle = (low + high) // 2
            available = np.flatnonzero(capacity)
            capacity = capacity[available]
            slice_ids = slice_ids[available]
            rng = np.random.default_rng([self.seed, low, high])
            first_half = sample_multivariate_hypergeometric(
                rng, capacity, self.block_bounds[middle] - self.block_bounds[low]
            )
            capacity, low, high = (
                (first_half, low, middle)
                if number < middle
                else (capacity - first_half, middle, high)
            )
        counts[slice_ids] = capacity
        return counts

    def deal(self, block: int) -> np.ndarray:
        """Randomly assign a target slice to each row of a block, matching the block's per-slice counts."""
        block_index = int(np.searchsorted(self.blocks, block))
        targets = np.repeat(
            np.arange(self.slice_sizes.size, dtype=np.int32), self.row(block_index)
        )
        return np.random.default_rng([self.seed, block_index, block_index]).permutation(
            targets
        )


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, count: int
) -> np.ndarray:
    """Sample ``count`` items without replacement and return the number drawn from each category.

    NumPy's built-in sampler is limited to a billion items. This one adds or removes items with equal probability until
    the sample has the requested size. Every step treats all items alike, so all subsets of that size are equally
    likely.
    """
    sampled = np.zeros_like(category_sizes)
    while shortfall := count - sampled.sum():
        pool = category_sizes - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * _sample_approximate_count(
            rng, pool, abs(shortfall)
        )
    return sampled


def _sample_approximate_count(
    rng: np.random.Generator, pool: np.ndarray, count: int
) -> np.ndarray:
    """Sample approximately ``count`` items and return the number drawn from each category.

    Large samples use one binomial draw per category. Small samples draw item indices and drop duplicates.
    """
    cumulative_sizes = pool.cumsum()
    if count > len(pool):
        return rng.binomial(pool, count / cumulative_sizes[-1])
    indices = np.sort(rng.integers(cumulative_sizes[-1], size=count))
    return np.bincount(
        cumulative_sizes.searchsorted(indices[runs(indices)[0]], "right"),
        minlength=len(pool),
    )


def balanced_sizes(total: int, parts: int) -> np.ndarray:
    """Split ``total`` into ``parts`` sizes that differ by at most one."""
    return total // parts + (np.arange(parts) < total % parts).astype(np.int64)

"""Tests that sharding produces exact shard sizes, preserves all rows and shuffles uniformly."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from aidloom.llm import queries, sharding
from aidloom.llm.sharding import (
    CommunicationMatrix,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
)
from aidloom.runtime.session import session_settings
from tests.llm.corpora import EDGE_CASE_ROWS, documents, collect_ids_and_texts
from tests.support.compare import assert_same_rows, table_rows
from tests.support.frames import get_query_plan


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected_positions = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


@pytest.mark.parametrize("count", [2, 3, 4, 8])
def test_samples_follow_hypergeometric_distribution(count):
    rng = np.random.default_rng(0)
    observed = Counter(
        tuple(sample_multivariate_hypergeometric(rng, np.array([3, 2, 4]), count))
        for _ in range(6_000)
    )
    for sample, frequency in observed.items():
        probability = math.prod(map(math.comb, (3, 2, 4), sample)) / math.comb(9, count)
        assert sum(sample) == count and abs(frequency / 6_000 - probability) < 0.02


def test_sparse_matrix_has_exact_marginals():
    slice_sizes = np.arange(2_000).reshape(4, -1) % 5
    matrix = CommunicationMatrix(
        np.arange(100), np.arange(101) * 40, slice_sizes, seed=2
    )
    rows = np.array([matrix.row(block) for block in range(100)])
    assert (
        (rows >= 0).all()
        and (rows.sum(axis=1) == 40).all()
        and (rows.sum(axis=0) == slice_sizes.ravel()).all()
    )


def test_separately_sampled_matrix_rows_have_exact_marginals_at_any_scale():
    block_sizes = np.array([5, 0, 3 * 10**11, 7, 10**11])
    slice_sizes = np.full((2, 2), 10**11 + 3)
    matrix = CommunicationMatrix(
        np.arange(5), np.cumsum([0, *block_sizes]), slice_sizes, seed=1
    )
    rows = np.array([matrix.row(block) for block in range(5)])
    assert (
        (rows >= 0).all()
        and (rows.sum(axis=1) == block_sizes).all()
        and (rows.sum(axis=0) == slice_sizes.ravel()).all()
    )


@pytest.mark.parametrize(
    ("rows", "shards"),
    [(EDGE_CASE_ROWS, 4), (EDGE_CASE_ROWS, 24), ([], 3)],
    ids=["odd", "few", "none"],
)
def test_every_row_is_assigned_a_unique_shard_and_slot(spark, rows, shards):
    docs = documents(spark, rows)
    sharded_df = shuffle_into_shards(docs, shards)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert_balanced_and_contiguous(sharded_df.collect(), shards)
    assert_same_rows(collect_ids_and_texts(sharded_df), rows)


def test_large_partitions_and_shards_are_split_and_well_shuffled(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_BITS", 10)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        sharded_df = shuffle_into_shards(spark.range(0, 20_000, numPartitions=4), 3)
        rows = sharded_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_balanced_and_contiguous(rows, 3)
    assert max(Counter(row.task for row in rows).values()) < 20_000 / 6
    ids = [row.id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]
    assert (
        abs(np.corrcoef(ids, range(20_000))[0, 1]) < 0.03
        and abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.03
    )


def assert_uniform_distribution(observed: Counter, outcomes) -> None:
    """Assert uniformity with a chi-squared test whose false positive rate is about 1 in 10,000."""
    outcomes = set(outcomes)
    expected = observed.total() / len(outcomes)
    dof = len(outcomes) - 1
    assert observed.keys() == outcomes
    assert sum(
        (frequency - expected) ** 2 / expected for frequency in observed.values()
    ) < dof + 5 * math.sqrt(2 * dof)


def test_all_assignments_of_a_tiny_table_are_equally_likely():
    def sample_assignment(seed):
        matrix = CommunicationMatrix(
            np.arange(3), np.array([0, 2, 3, 5]), np.array([[2], [2], [1]]), seed
        )
        return tuple(np.concatenate([matrix.deal(block) for block in range(3)]))

    assert_uniform_distribution(
        Counter(map(sample_assignment, range(3_000))), permutations([0, 0, 1, 1, 2])
    )


def test_all_permutations_of_four_rows_are_equally_likely(spark):
    shuffled_rows = (
        shuffle_into_shards(spark.range(0, 24_000, numPartitions=2), 3)
        .orderBy("shard", "slot")
        .collect()
    )
    # Each group of four contains two adjacent rows from each input partition.
    positions = (
        np.argsort([row.id for row in shuffled_rows])
        .reshape(2, -1, 2)
        .swapaxes(0, 1)
        .reshape(-1, 4)
    )
    assert_uniform_distribution(
        Counter(map(tuple, positions.argsort(axis=1))), permutations(range(4))
    )


def test_seed_determines_order_and_plan_has_one_exchange(spark):
    first_df, same_seed_df, other_seed_df = (
        shuffle_into_shards(spark.range(0, 200, numPartitions=3), 2, seed)
        for seed in (1, 1, 2)
    )
    assert get_query_plan(first_df).count(") Exchange") == 1
    assert first_df.collect() == same_seed_df.collect() != other_seed_df.collect()


def test_query_returns_checksum_for_every_document(spark, small_corpus):
    rows = queries.shuffled_shards(spark, small_corpus).collect()
    assert_balanced_and_contiguous(rows, 24)
    texts = [
        (row["doc_id"], row["text"].encode())
        for row in table_rows(small_corpus, "documents")
    ]
    assert_same_rows(
        (row[:3] for row in rows),
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts],
    )

"""Tests that MinHash signatures estimate Jaccard similarity and that groups match an all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from aidloom.llm import near_dedup, queries
from aidloom.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64
from aidloom.llm.near_dedup import SimilarityConfig, group_near_duplicates
from aidloom.llm.superminhash import (
    FRACTION_BITS,
    required_band_count,
    compute_band_keys,
    signatures,
)
from aidloom.llm.words import HashLists
from aidloom.runtime.scratch import Workspace
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, replace_random_words, prose
from tests.support.compare import assert_same_rows, table_rows


def compute_set_signatures(sets, size):
    return signatures(
        HashLists(
            np.concatenate(sets),
            lengths_to_offsets([len(elements) for elements in sets]),
        ),
        size,
    )


def make_random_sets(*shape):
    return np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64)


def signature_without_early_stopping(elements, size):
    signature = [2**64 - 1] * size
    for element in elements:
        permutation = list(range(size))
        for rank, random_bits in enumerate(
            mix64(
                element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
        ):
            high_bits, fraction = divmod(random_bits, 1 << FRACTION_BITS)
            swap_index = rank + (high_bits * (size - rank) >> 64 - FRACTION_BITS)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << FRACTION_BITS | fraction
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sets = [make_random_sets(size) for size in (1, 0, 2, 17, 400)]
    assert compute_set_signatures(sets, 32).tolist() == [
        signature_without_early_stopping(elements, 32) for elements in sets
    ]


def test_estimates_are_unbiased_with_lower_variance_than_independent_hashes():
    pool = make_random_sets(2_000, 60)
    estimates = (
        compute_set_signatures(pool[:, :45], 64)
        == compute_set_signatures(pool[:, 15:], 64)
    ).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005 and estimates.var() < 0.7 * 0.25 / 64


def test_lsh_bands_meet_target_recall_at_threshold():
    pool = make_random_sets(3_000, 100)
    num_bands = required_band_count(0.8, 5, 0.01)
    left_keys, right_keys = (
        compute_band_keys(compute_set_signatures(sets, 5 * num_bands), num_bands)
        for sets in (pool[:, :90], pool[:, 10:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.99


def make_threshold_boundary_docs():
    words = [f"w{n}" for n in range(24)]
    return list(
        enumerate(
            [
                " ".join(words),
                " ".join(words[:21]).upper(),
                " ".join(words[4:]),
                "é",
                "É",
            ],
            30,
        )
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + make_threshold_boundary_docs(), []], ids=["odd", "none"]
)
def test_edge_case_groups_match_brute_force(spark, rows):
    groups_df = group_near_duplicates(documents(spark, rows), SimilarityConfig(0.85))
    assert_same_rows(
        groups_df.collect(), brute_force.find_near_duplicate_groups(rows, "0.85")
    )


def test_chains_and_sparse_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "FIRST_PIVOTS", 2)
    monkeypatch.setattr(near_dedup, "LINKS_PER_TASK", 50)
    texts = [prose(1, 120)]
    for step in range(40):
        texts.append(replace_random_words(texts[-1], step, 1))
    texts += [
        replace_random_words(
            replace_random_words(prose(2, 100), n // 3, 1 + n // 3 % 3), 100 + n, n % 2
        )
        for n in range(150)
    ]
    rows = list(zip(random.Random(0).sample(range(1_000), len(texts)), texts))
    groups_df = group_near_duplicates(documents(spark, rows), SimilarityConfig(0.85))
    assert_same_rows(
        groups_df.collect(), brute_force.find_near_duplicate_groups(rows, "0.85")
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of pairs whose full shingle sets are compared in each step."""
    pair_counts, original_stage = [], Workspace.stage

    def stage_and_count_pairs(workspace, df):
        staged_df = original_stage(workspace, df)
        pair_counts.append(
            staged_df.count() if staged_df.columns == ["node", "pivot"] else 0
        )
        return staged_df

    monkeypatch.setattr(Workspace, "stage", stage_and_count_pairs)
    return pair_counts


def make_templated_docs(count: int) -> list[tuple[int, str]]:
    """Generate documents from one 400-word template, with 30 fields randomly set to "yes" or "no"."""
    rng = random.Random(0)
    template = prose(7, 400).split()
    template[9:390:13] = ["{}"] * 30
    return [
        (n, " ".join(template).format(*rng.choices(["yes", "no"], k=30)))
        for n in range(count)
    ]


def test_large_cluster_and_shared_passage_need_few_comparisons(
    spark, as_if_large, compared
):
    near_duplicates = [replace_random_words(prose(1, 300), n, 1) for n in range(400)]
    shared_passage_texts = [
        f"{prose(2, 60)} {prose(1_000 + n // 2, 20)}{' more' * (n % 2)}"
        for n in range(400)
    ]
    rows = list(
        enumerate(near_duplicates + shared_passage_texts + [prose(3, 50)] * 400)
    )
    assert_same_rows(
        group_near_duplicates(documents(spark, rows)).collect(),
        brute_force.find_near_duplicate_groups(rows, "0.8"),
    )
    assert 400 < sum(compared) < 10 * len(rows)


def test_templated_docs_without_rare_shingles_need_few_comparisons(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(near_dedup, "MEMBERS_PER_TILE", 100)
    rows = make_templated_docs(700)
    expected = brute_force.find_near_duplicate_groups(rows, "0.85")
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), SimilarityConfig(0.85)).collect(),
        expected,
    )
    assert sum(not row[3] for row in expected) > 50 and sum(compared) < 25 * len(rows)


def test_query_matches_brute_force(spark, small_corpus):
    rows = [
        (row["doc_id"], row["text"]) for row in table_rows(small_corpus, "documents")
    ]
    assert_same_rows(
        queries.near_copies(spark, small_corpus).collect(),
        brute_force.find_near_duplicate_groups(rows, "0.85"),
    )

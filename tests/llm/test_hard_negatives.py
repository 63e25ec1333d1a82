"""Tests that mined triplets match a brute-force reference that sorts all rows for each anchor."""

from __future__ import annotations

import math
import random
from itertools import chain, islice

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from aidloom.llm import hard_negatives
from aidloom.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    pack_sort_key,
    stream_triplets,
)
from aidloom.llm.vectors import to_fixed_point
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df

LONGS = st.integers(-(2**63), 2**63 - 1)


def make_vectors_df(spark, rows):
    df = make_df(
        spark, "vec_id BIGINT, label STRING, vector ARRAY<BIGINT>", rows
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(
            ["own", "tile", "positives", "is_anchor", "score", "a.b"], lit("theirs")
        )
    )


def expected_anchor_triplets(anchor_id, candidates, config):
    """Yield the expected triplets for one anchor, given (score, id, is_positive) for every other row."""
    ranked = sorted(candidates, key=lambda row: (-row[0], row[1]))
    for positive_score, positive_id, _ in [row for row in ranked if row[2]][
        : config.positives
    ]:
        lower_bound, upper_bound = (
            config.least_percent * positive_score,
            config.most_percent * positive_score,
        )
        negatives = [
            row
            for row in ranked
            if not row[2] and lower_bound <= 100 * row[0] <= upper_bound
        ]
        for rank, (negative_score, negative_id, _) in enumerate(
            negatives[: config.negatives], 1
        ):
            yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def expected_triplets(rows, anchor_stride, config=MiningConfig()):
    for anchor_id, anchor_label, anchor_vector in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        other_rows = (
            row
            for row in rows
            if row[0] != anchor_id and len(row[2]) == len(anchor_vector)
        )
        candidates = [
            (math.sumprod(anchor_vector, vector), vec_id, label == anchor_label)
            for vec_id, label, vector in other_rows
        ]
        yield from expected_anchor_triplets(anchor_id, candidates, config)


@given(st.lists(st.tuples(LONGS, LONGS, LONGS)))
def test_sort_key_orders_by_anchor_then_descending_score_then_id(keys):
    assert sorted(keys, key=lambda key: pack_sort_key(*key)) == sorted(
        keys, key=lambda key: (key[0], -key[1], key[2])
    )


@given(
    st.lists(st.tuples(st.integers(-2, 8), st.booleans()), max_size=40),
    st.sampled_from([95, 100]),
)
def test_stream_triplets_finds_all_triplets_with_tied_scores(scores, max_percent):
    config = MiningConfig(most_percent=max_percent)
    candidates = [
        (score, vec_id, is_positive)
        for vec_id, (score, is_positive) in enumerate(scores, -5)
    ]
    keys = sorted(
        (pack_sort_key(anchor, score, vec_id), is_positive)
        for score, vec_id, is_positive in candidates
        for anchor in (-1, 7)
    )
    assert_same_rows(
        stream_triplets(keys, config),
        chain(
            expected_anchor_triplets(-1, candidates, config),
            expected_anchor_triplets(7, candidates, config),
        ),
    )


def test_stream_triplets_yields_before_anchor_keys_are_exhausted():
    unbounded_keys = (
        (pack_sort_key(0, 100 - vec_id, vec_id), vec_id == 0) for vec_id in range(2**62)
    )
    assert [
        row[3] for row in islice(stream_triplets(unbounded_keys, MiningConfig()), 3)
    ] == [5, 6, 7]


def test_tiled_mining_matches_brute_force_with_heavily_duplicated_vector(
    spark, monkeypatch
):
    rng = random.Random(0)
    vectors = (
        [3, 3, 3] if n % 3 == 0 else [rng.randint(-4, 6) for _ in range(3)]
        for n in range(-50, 550)
    )
    rows = [
        (vec_id, rng.choice("aaabc"), vector)
        for vec_id, vector in enumerate(vectors, -50)
    ]
    monkeypatch.setattr(hard_negatives, "MOST_COMPONENTS", 300)
    triplets = mine_hard_negatives(
        make_vectors_df(spark, rows), expr("vec_id % 5 = 0")
    ).collect()
    assert len(triplets) > 1_000
    assert_same_rows(triplets, expected_triplets(rows, 5))


def test_mining_handles_edge_cases(spark):
    large = 2**30 + 1
    valid_rows = [
        *((n, "ab"[n % 2], [0, 0]) for n in range(4)),
        *((10 + n, "abb"[n], []) for n in range(3)),
        *(
            (20, "a", [large]),
            (21, "a", [large]),
            (22, "b", [large * 3 // 4]),
            (23, "b", [-1]),
            (24, "alone", [9]),
        ),
        *((30 + n, "aab"[n], [4 - n] * 5_000) for n in range(3)),
    ]
    ignored_rows = [
        (None, "a", [1]),
        (40, None, [1]),
        (41, "a", None),
        (42, "b", [None]),
        valid_rows[0],
        (1, "c", [0, 0]),
    ]
    triplets = mine_hard_negatives(
        make_vectors_df(spark, valid_rows + ignored_rows), lit(True)
    ).collect()
    assert (20, 21, 1, 22, large**2, large * (large * 3 // 4)) in triplets and (
        0,
        2,
        1,
        1,
        0,
        0,
    ) in triplets
    assert_same_rows(triplets, expected_triplets(valid_rows, 1))
    assert mine_hard_negatives(make_vectors_df(spark, []), lit(True)).collect() == []


def test_rejects_potential_score_overflow_and_empty_ranges(spark):
    with pytest.raises(Exception, match="smaller scale"):
        mine_hard_negatives(make_vectors_df(spark, [(1, "a", [2**32])]), lit(True))
    with pytest.raises(ValueError, match="rising range"):
        MiningConfig(least_percent=95)


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.999, -0.001, 1.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [1.0, -math.inf],
    ]
    rows = (
        make_df(spark, "embedding ARRAY<FLOAT>", zip(embeddings))
        .select(to_fixed_point("embedding", 256))
        .collect()
    )
    assert [row[0] for row in rows] == [[255, -1, 256], [], None, None, None, None]

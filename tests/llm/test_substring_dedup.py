"""Test suffix arrays against naive sorting, and substring deduplication against a brute-force set of all windows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aidloom.llm import queries, substring_dedup
from aidloom.llm.substring_dedup import remove_duplicate_substrings
from aidloom.llm.suffix_array import build_suffix_array
from aidloom.runtime.session import session_settings
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpora import EDGE_CASE_ROWS, documents, replace_random_words, prose
from tests.support.compare import assert_same_rows, table_rows


def assert_suffix_array_correct(data):
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def assert_matches_brute_force(spark, rows, width):
    result_rows = remove_duplicate_substrings(documents(spark, rows), width).collect()
    actual = (
        (row.doc_id, list(map(tuple, row.removed)), row.kept) for row in result_rows
    )
    assert_same_rows(actual, remove_repeated_substrings(rows, width))


@given(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes), st.integers(1, 12)
)
@settings(max_examples=300)
def test_suffix_array_of_short_and_periodic_strings(data, repeats):
    assert_suffix_array_correct(data * repeats)


def test_suffix_array_of_prose_number_sequences_and_fibonacci_words():
    previous_word, fibonacci_word = b"a", b"ab"
    while len(fibonacci_word) < 3_000:
        previous_word, fibonacci_word = fibonacci_word, fibonacci_word + previous_word
    for data in (
        prose(0, 800).encode() * 2,
        " ".join(map(str, range(1_500))).encode(),
        fibonacci_word,
    ):
        assert_suffix_array_correct(data)


@given(st.lists(st.integers(0, 120), max_size=150), st.booleans(), st.integers(1, 3))
def test_suffix_array_of_repeated_sorted_lists(numbers, descending, repeats):
    assert_suffix_array_correct(
        " ".join(map(str, sorted(numbers, reverse=descending))).encode() * repeats
    )


def make_width_boundary_docs():
    text = "".join(random.Random(0).choices("abcdefgh", k=400))
    periodic_docs = [
        (40 + size, (text[size : 2 * size].upper() * 200)[: 100 + size])
        for size in (1, 2, 7, 45, 60, 61, 99)
    ]
    texts = [text, f"<{text[:99]}>", f"<{text[100:200]}>", text[200:260], text[260:320]]
    return [*enumerate(texts, 30), *periodic_docs]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + make_width_boundary_docs(), []], ids=["odd", "none"]
)
def test_edge_cases_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows, 100)


def test_salting_skewed_passages_finds_all_duplicate_windows(
    spark, as_if_large, monkeypatch
):
    for name, value in {
        "PART_RUNS": 32,
        "PASSAGE_WINDOWS": 150,
        "SUFFIX_ARRAY_BYTES": 2_000,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    rng = random.Random(1)
    texts = [prose(1, 40)] * 300 + [
        replace_random_words(prose(2, 60), n, 2) for n in range(60)
    ]
    texts += [
        f"{prose(n, 5)} a line that very many share {prose(-n, 5)}" for n in range(300)
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=300)) for _ in range(30)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert_matches_brute_force(
            spark, list(enumerate(rng.sample(texts, len(texts)))), 30
        )


def test_rebalances_partition_skewed_by_many_common_phrases(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "PART_RUNS", 16)
    phrases = [prose(seed, 12) for seed in range(20)]
    texts = [" | ".join(phrases)] * 8 + [
        f"{i} {phrase}" for phrase in phrases for i in range(8)
    ]
    original_rebalance = substring_dedup._evened_out
    max_partition_sizes = []

    def rebalance_spy(excerpts_df, work):
        balanced_df = original_rebalance(excerpts_df, work)
        max_partition_sizes.extend(
            max(row["count"] for row in df.groupBy("part").count().collect())
            for df in (excerpts_df, balanced_df)
        )
        return balanced_df

    monkeypatch.setattr(substring_dedup, "_evened_out", rebalance_spy)
    assert_matches_brute_force(spark, list(enumerate(texts)), 30)
    size_before, size_after = max_partition_sizes
    assert size_before > 64 and size_after <= 32


def test_repeated_passages_query_matches_brute_force(spark, small_corpus):
    rows = [
        (row["doc_id"], row["text"]) for row in table_rows(small_corpus, "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (_, spans, deduped) in zip(
            rows, remove_repeated_substrings(rows, 100)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small_corpus).collect(), expected)

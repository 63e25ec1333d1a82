"""Tests that sequence packing places every token exactly once and minimizes padding."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aidloom.llm import queries
from aidloom.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    iter_min_slack_patterns,
    pack_documents,
)
from tests.llm.brute_force import encode_token_ids
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support.compare import assert_same_rows, table_rows


def total(counts):
    return sum(length * count for length, count in counts.items())


def split_into_chunks(rows, window):
    for doc_id, text in rows:
        token_ids = np.array(encode_token_ids(text, 1), "<u4")
        for start in range(0, len(token_ids), window):
            yield doc_id, start, len(token_ids), token_ids[
                start : start + window
            ].tobytes()


def get_sequence_lengths(chunks, window):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        sequences[chunk.sequence_id].append(chunk)
    assert list(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, length = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and length <= window
        yield length


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_solution_is_optimal(available, capacity):
    sums = (
        total(dict(zip(available, counts)))
        for counts in product(*(range(count + 1) for count in available.values()))
    )
    selected = solve_subset_sum(available, capacity)
    assert selected <= Counter(available) and total(selected) == max(
        size for size in sums if size <= capacity
    )


def test_packing_plan_is_compact_and_complete_for_billions_of_documents():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**10 // length) for length in range(1, 257)}
    patterns = list(iter_min_slack_patterns(counts, 256))
    packed_counts = Counter()
    for pattern, repeats in patterns:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert (
        packed_counts == counts
        and len(patterns) < 3 * 256
        and all(total(pattern) <= 256 for pattern, _ in patterns)
    )


@pytest.mark.parametrize(
    "lengths", [range(1_100, 1_701), range(700, 1_701), [1_025], [683]], ids=str
)
def test_hard_to_pack_lengths_are_split_to_meet_max_slack(lengths):
    counts = {length: 10**9 + length % 7 for length in lengths}
    *patterns, (last_pattern, _) = iter_min_slack_patterns(
        counts, 2_048, max_slack=0.01
    )
    assert len(patterns) < 3 * 2_048 and all(
        0.99 * 2_048 <= total(pattern) <= 2_048 for pattern, _ in patterns
    )
    assert (
        0
        < total(counts) - sum(total(pattern) * repeats for pattern, repeats in patterns)
        and total(last_pattern) <= 2_048
    )
    assert sum(pattern.total() * repeats for pattern, repeats in patterns) <= 2 * sum(
        counts.values()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_every_token_is_packed_once_and_sequences_are_padded(spark, rows):
    packed_df = pack_documents(documents(spark, rows), end_id=1, window=512)
    chunks = packed_df.collect()
    assert_same_rows(
        ((row.doc_id, row.start, row.doc_tokens, row.ids) for row in chunks),
        split_into_chunks(rows, 512),
    )
    expected = np.full((len(list(get_sequence_lengths(chunks, 512))), 512), 9, "<u4")
    for chunk in chunks:
        expected[chunk.sequence_id, chunk.offset : chunk.offset + chunk.length] = (
            np.frombuffer(chunk.ids, "<u4")
        )
    sequences = sorted(assemble_sequences(packed_df, pad_id=9, window=512).collect())
    assert b"".join(row.ids for row in sequences) == expected.tobytes()


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, as_if_large):
    rows = [(n, prose(n, n % 40) if n % 2 else "the same") for n in range(400)]
    first, second = (
        pack_documents(documents(spark, rows, num_partitions), 1, 64).collect()
        for num_partitions in (1, 7)
    )
    assert (
        sorted(first) == sorted(second)
        and np.mean(list(get_sequence_lengths(first, 64))) > 0.98 * 64
    )


@pytest.mark.parametrize("max_slack", [0, 0.1])
def test_slack_is_bounded_with_many_duplicates_just_over_half_a_window(
    spark, as_if_large, max_slack
):
    duplicate_text = prose(7, 30)
    window = 2 * len(encode_token_ids(duplicate_text, 1)) - 1
    rows = [(n, duplicate_text if n % 3 else prose(n, 3 * n)) for n in range(120)]
    chunks = pack_documents(
        documents(spark, rows), 1, window, max_slack=max_slack
    ).collect()
    *lengths, _ = get_sequence_lengths(chunks, window)
    assert min(lengths) >= (1 - max_slack) * window
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks):
        assert chunk.start == len(
            tokens_by_doc[chunk.doc_id]
        ) and 0 < 4 * chunk.length == len(chunk.ids)
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert tokens_by_doc == {doc_id: encode_token_ids(text, 1) for doc_id, text in rows}


def test_query_packs_all_chunks_with_little_padding(spark, corpus):
    chunks = queries.packed_sequences(spark, corpus).collect()
    expected = split_into_chunks(
        ((row["doc_id"], row["text"]) for row in table_rows(corpus, "documents")), 2048
    )
    actual = ((row.doc_id, row.start, row.doc_tokens, row.ids_crc32) for row in chunks)
    assert_same_rows(actual, ((*chunk[:3], zlib.crc32(chunk[3])) for chunk in expected))
    assert np.mean(list(get_sequence_lengths(chunks, 2048))) > 0.99 * 2048

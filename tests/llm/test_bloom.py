"""Tests that Bloom filters reject most non-members and have no false negatives, even when saturated."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from aidloom.llm import bloom
from aidloom.llm.documents import split_by_ids
from tests.llm.corpora import EDGE_CASE_ROWS, documents, collect_ids_and_texts
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df


def test_table_and_array_filters_accept_all_members_with_same_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "TABLE_WORD_BITS", 8)
    monkeypatch.setattr(bloom, "ARRAY_WORD_BITS", 8)
    df = spark.range(20_000).select("id", xxhash64("id").alias("hashed"))
    members_df = df.where("id < 1000")
    candidate_ids, rejected_ids = (
        {row.id for row in split_df.collect()}
        for split_df in bloom.split_by_bloom_filter(df, members_df, col("hashed"))
    )
    assert (
        set(range(1_000)) < candidate_ids
        and len(candidate_ids) < 1_300
        and rejected_ids == set(range(20_000)) - candidate_ids
    )
    hashes = df.orderBy("id").toArrow()["hashed"].to_numpy().view(np.uint64)
    assert (
        set(
            np.flatnonzero(
                bloom.ArrayBloomFilter(members_df, col("hashed")).may_hold(hashes)
            )
        )
        == candidate_ids
    )


@pytest.mark.parametrize("word_bits", [20, 3, 1], ids=["sparse", "crowded", "full"])
def test_split_by_ids_is_exact_despite_false_positives(spark, monkeypatch, word_bits):
    monkeypatch.setattr(bloom, "TABLE_WORD_BITS", word_bits)
    rows = [*EDGE_CASE_ROWS, *((doc_id, "text") for doc_id in range(100, 700))]
    ids = [None, 3, *range(0, 600, 3)]
    docs = documents(spark, rows).withColumns(
        {name: lit("clashing") for name in ("word", "bits", "listed")}
    )
    matched_df, unmatched_df = split_by_ids(
        docs, make_df(spark, "doc_id INT", [(doc_id,) for doc_id in ids])
    )
    assert matched_df.dtypes == unmatched_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_ids_and_texts(matched_df), [row for row in rows if row[0] in ids]
    )
    assert_same_rows(
        collect_ids_and_texts(unmatched_df), [row for row in rows if row[0] not in ids]
    )

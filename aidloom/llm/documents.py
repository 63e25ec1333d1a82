"""Helpers for selecting document columns and filtering documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from aidloom.llm.bloom import split_by_bloom_filter
from aidloom.runtime.sizing import ensure_min_parallelism

TEXT_BYTES = "CAST(coalesce(text, '') AS BINARY)"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 bytes of ``text`` (null as empty), with enough partitions to use every core."""
    return ensure_min_parallelism(
        docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS text")
    )


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` is in ``ids`` and the rest, using null-safe equality.

    The ids grow with the corpus, so they aren't broadcast. Only documents that pass a Bloom filter of the ids are
    shuffled, and a shuffle hash join avoids sorting them.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs, ids, expr("xxhash64(bigint(doc_id))")
    )
    lookup_df = ids.selectExpr("doc_id AS listed").hint("shuffle_hash")
    ids_match = col("doc_id").eqNullSafe(lookup_df["listed"])
    return candidates_df.join(lookup_df, ids_match, "left_semi"), unmatched_df.union(
        candidates_df.join(lookup_df, ids_match, "left_anti")
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``. See `split_by_ids`."""
    return split_by_ids(docs, ids)[0]


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``. See `split_by_ids`."""
    return split_by_ids(docs, ids)[1]

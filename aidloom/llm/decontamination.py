"""Benchmark decontamination: find documents that contain an exact or near-exact copy of a benchmark item.

Text is tokenized into lowercase alphanumeric words, so case, punctuation and whitespace never count as edits. In
scripts that are written without spaces, each character is a word.

The benchmark is indexed in blocks of bounded size (see `ItemIndex`). If it fits in one block, the index is broadcast
and documents are searched map-side. Otherwise tasks index the blocks, and each block receives the passages that could
contain its items (see `route_passages`), so the number of corpus scans doesn't grow with the benchmark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from aidloom.llm.batches import (
    TextBuffer,
    map_texts,
    broadcast_cached,
    iter_text_batches,
)
from aidloom.llm.documents import TEXT_BYTES
from aidloom.llm.edit_search import ItemIndex, EditTolerance, get_stride
from aidloom.llm.item_routes import route_passages
from aidloom.llm.words import HashLists, hash_normalized_words
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import join_lookup, with_running_totals
from aidloom.runtime.scratch import stage, workspace
from aidloom.runtime.sizing import ensure_min_parallelism

BLOCK_BYTES = 2 << 20
# If a block's passages exceed this size, they are split across several tasks, each of which indexes the block.
PARTITION_BYTES = 64 << 20

_DIGEST_EXPR = f"unhex(sha2({TEXT_BYTES}, 256)) AS digest"
_LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))
_MATCH_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "item": pa.int64(),
        "item_id": pa.int64(),
        "edits": pa.int32(),
    }
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and verified word edit distance (``edits``) of each item in ``text``.

    Texts and items that are null or have no words never match. Long texts and items are not truncated. A very short
    item must match the whole text (see `EditTolerance`). Items with the same text are reported once, under the
    smallest id. Each row is evaluated independently on its text alone, so null ids and duplicate rows need no special
    handling. Empty ``docs`` returns no rows, and an empty benchmark reports no leaks. An existing ``leaks`` column is
    replaced.
    """
    leaks_df = _search_leaks(docs.drop("leaks"), benchmark, tolerance, block_bytes)
    return leaks_df.selectExpr("row.*", "sort_array(leaks) AS leaks")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which `find_leaks` reports no leaks, with their columns unchanged."""
    return (
        _search_leaks(docs, benchmark, tolerance, block_bytes)
        .where("size(leaks) = 0")
        .select("row.*")
    )


class _IndexBlock:
    """Indexes for a block of items: one `ItemIndex` per stride, plus a whole-text lookup table for very short items."""

    def __init__(self, texts: pa.Array, tolerance: EditTolerance):
        word_hashes = hash_normalized_words(TextBuffer.of(texts))
        self._least_words = tolerance.least_words
        self._whole_texts = defaultdict(list)
        by_stride = defaultdict(list)
        for item_idx, item in enumerate(
            np.split(word_hashes.values.view(np.int64), word_hashes.bounds[1:-1])
        ):
            if len(item) >= max(1, tolerance.least_words):
                by_stride[get_stride(len(item))].append((item_idx, item))
            elif len(item):
                self._whole_texts[item.tobytes()].append(item_idx)
        groups = (zip(*group) for group in by_stride.values())
        self._indexes = [
            (item_indices, ItemIndex(items, tolerance))
            for item_indices, items in groups
        ]

    def search(self, words: HashLists) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, item index, minimum edit distance)`` for each item found in a text."""
        for item_indices, index in self._indexes:
            yield from (
                (text_idx, item_indices[item_idx], edits)
                for text_idx, item_idx, edits in index.search(words)
            )
        for text_idx in np.flatnonzero(np.diff(words.bounds) < self._least_words):
            text_key = words.values[
                slice(*words.bounds[text_idx : text_idx + 2])
            ].tobytes()
            yield from (
                (text_idx, item_idx, 0)
                for item_idx in self._whole_texts.get(text_key, [])
            )


def _search_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: EditTolerance, block_bytes: int
) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its ``leaks``."""
    items = benchmark.groupBy(expr(f"{TEXT_BYTES} AS text")).agg(
        expr("bigint(min(item_id)) AS item_id")
    )
    rows = ensure_min_parallelism(docs).select(struct("*").alias("row"), "text")
    if (items.selectExpr("sum(length(text))").first()[0] or 0) <= block_bytes:
        return rows.select("row", _broadcast_search(items, tolerance).alias("leaks"))
    texts = rows.selectExpr("row.doc_id", _DIGEST_EXPR, f"{TEXT_BYTES} AS text")
    matches_df = _partitioned_search(texts, items, tolerance, block_bytes)
    joined_df = join_lookup(
        rows.selectExpr("row", _DIGEST_EXPR), matches_df, "digest", "row.doc_id"
    )
    return joined_df.select("row", coalesce("found", _empty_leaks()).alias("leaks"))


def _empty_leaks() -> Column:
    return array().cast(from_arrow_type(_LEAKS_TYPE))


def _broadcast_search(items: DataFrame, tolerance: EditTolerance) -> Column:
    """Return a column of the leaks in ``text``, using a broadcast index. The items must fit in one block."""
    table = items.toArrow()
    if not len(table):
        return _empty_leaks()
    block_and_ids = (
        _IndexBlock(table["text"].combine_chunks(), tolerance),
        table["item_id"].to_pylist(),
    )
    get_block_and_ids = broadcast_cached(items.sparkSession, block_and_ids)

    def search_batch(texts: TextBuffer) -> pa.Array:
        (block, item_ids), leaks = get_block_and_ids(), [[] for _ in texts.lengths]
        for text_idx, item_idx, edits in block.search(hash_normalized_words(texts)):
            leaks[text_idx].append((item_ids[item_idx], edits))
        return pa.array(leaks, _LEAKS_TYPE)

    return map_texts(search_batch, from_arrow_type(_LEAKS_TYPE).simpleString())


def _partitioned_search(
    texts: DataFrame, items: DataFrame, tolerance: EditTolerance, block_bytes: int
) -> DataFrame:
    """Search for any number of items and return one row per matching text ``digest``, with its leaks in ``found``.

    Items are sorted by text before being split into blocks, so items that share a prompt span only a few blocks.
    """

    def search_partition(block_items: pa.Table, passages: pa.Table) -> pa.Table:
        block = _IndexBlock(block_items["text"].combine_chunks(), tolerance)
        item_keys = block_items.select(["item", "item_id"]).to_pylist()
        matches = []
        for batch, (data, bounds) in iter_text_batches(
            passages.to_batches(), column="words"
        ):
            for passage_idx, item_idx, edits in block.search(
                HashLists(data.view(np.uint64), bounds // 8)
            ):
                matches.append(
                    {"digest": batch["digest"][passage_idx].as_py(), "edits": edits}
                    | item_keys[item_idx]
                )
        return pa.Table.from_pylist(matches, _MATCH_SCHEMA)

    with workspace(texts.sparkSession, "leaks") as scratch:
        offsets_df = with_running_totals(
            items.selectExpr("*", "0 AS whole"),
            ["whole"],
            ["text"],
            {"item": "length(text)"},
        )
        items = scratch.stage(
            offsets_df.selectExpr(
                "* EXCEPT (whole)", f"item DIV {block_bytes} AS block"
            )
        )
        passages = route_passages(
            texts, ensure_min_parallelism(items), tolerance, scratch
        )
        partition_counts = scratch.stage(
            summarise(
                passages,
                ["block"],
                parts=f"ceil(sum(length(words)) / {PARTITION_BYTES})",
            )
        )
        replicated_items = items.join(partition_counts, "block").selectExpr(
            "*", "explode(sequence(0L, parts - 1)) AS part"
        )
        salted_passages = join_lookup(
            passages, partition_counts, "block", "number"
        ).selectExpr("*", "pmod(xxhash64(number), parts) AS part")
        cogrouped = (
            replicated_items.drop("parts")
            .groupBy("block", "part")
            .cogroup(salted_passages.drop("parts").groupBy("block", "part"))
        )
        matches_df = cogrouped.applyInArrow(
            search_partition, from_arrow_schema(_MATCH_SCHEMA)
        )
        best_matches_df = summarise(
            matches_df, ["digest", "item", "item_id"], edits="min(edits)"
        )
        return stage(
            summarise(
                best_matches_df,
                ["digest"],
                found="collect_list(struct(item_id, edits))",
            ),
            "leaks",
        )

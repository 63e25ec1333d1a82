"""Route each block of a large benchmark only the corpus passages that could contain one of its items.

An item that allows k edits is indexed by k + 1 disjoint word n-grams (the ``piece`` column), so by the pigeonhole
principle every match contains at least one of them unchanged. A first pass over the corpus hashes all n-grams of those
widths. The few that pass a Bloom filter are joined to the item n-grams, and a second pass extracts the surrounding
words. This stage only generates candidates: it has no false negatives and does not verify matches.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from aidloom.llm.arrays import GOLDEN_GAMMA, mix64, expand_segments
from aidloom.llm.batches import broadcast_cached, iter_text_batches
from aidloom.llm.bloom import ArrayBloomFilter, split_by_bloom_filter
from aidloom.llm.edit_search import EditTolerance, merge_spans
from aidloom.llm.words import HashLists, hash_normalized_words
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import join_lookup
from aidloom.runtime.scratch import Workspace

MAX_NGRAM_WIDTH = 6
# Sentinel width for very short items, which are indexed by a single hash of the whole text.
WHOLE_TEXT_WIDTH = 0

_NGRAM_SCHEMA = "block BIGINT, piece BIGINT, width BIGINT, ahead BIGINT, behind BIGINT"
_PASSAGE_SCHEMA = pa.schema(
    {"block": pa.int64(), "digest": pa.binary(), "words": pa.binary()}
)


def route_passages(
    texts: DataFrame, items: DataFrame, tolerance: EditTolerance, scratch: Workspace
) -> DataFrame:
    """Return each ``block``'s candidate passages: a row id (``number``), the text's ``digest`` and hashed ``words``.

    ``texts`` has ``doc_id``, ``digest`` and ``text``, and ``items`` has ``block`` and ``text``. Every match of an item
    is contained in one passage of its block. A passage is shorter than `EditTolerance.least_words` only if it is a
    whole text.
    """
    item_ngrams = items.mapInArrow(partial(_pieces, tolerance=tolerance), _NGRAM_SCHEMA)
    routes = summarise(
        item_ngrams,
        ["piece", "block", "width"],
        ahead="max(ahead)",
        behind="max(behind)",
    )
    routes, widths = scratch.measure(routes, "collect_set(width)")
    get_bloom = broadcast_cached(
        texts.sparkSession, ArrayBloomFilter(routes, col("piece"))
    )
    probe = partial(
        _iter_candidate_ngrams,
        known=get_bloom,
        widths=set(widths),
        least_words=tolerance.least_words,
    )
    candidates = _stage_with_row_ids(
        texts.mapInArrow(probe, "digest BINARY, piece BIGINT, place BIGINT"), scratch
    )

    matches = join_lookup(candidates, routes, "piece", "number").where(
        "block IS NOT NULL"
    )
    spans = matches.selectExpr(
        "digest", "array(block, greatest(0, place - behind), place + ahead) AS span"
    ).distinct()
    spans_by_digest = scratch.stage(
        summarise(spans, ["digest"], spans="sort_array(collect_list(span))")
    )
    candidate_texts, _ = split_by_bloom_filter(
        texts, spans_by_digest, xxhash64("digest")
    )
    joined = join_lookup(candidate_texts, spans_by_digest, "digest", "doc_id").where(
        "spans IS NOT NULL"
    )
    passages = _stage_with_row_ids(
        joined.mapInArrow(_extract_passages, from_arrow_schema(_PASSAGE_SCHEMA)),
        scratch,
    )
    scratch.free(routes, candidates, spans_by_digest)
    return passages


def _stage_with_row_ids(df: DataFrame, scratch: Workspace) -> DataFrame:
    """Stage the rows with a ``number`` column for salting, which is unique even across duplicate rows."""
    return scratch.stage(df.withColumn("number", monotonically_increasing_id()))


def _iter_ngram_hashes(
    words: HashLists, widths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the hashes of the n-grams of that width starting at every position."""
    hashes = np.zeros_like(words.values)
    for width in range(1, max(widths, default=0) + 1):
        last_words = words.values[width - 1 :]
        hashes = mix64(hashes[: len(last_words)] * GOLDEN_GAMMA + last_words)
        if width in widths:
            yield width, hashes


def _hash_short_texts(
    words: HashLists, least_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and whole-text hashes of the non-empty texts with fewer than ``least_words`` words."""
    lengths = np.diff(words.bounds)
    indices = np.flatnonzero((lengths > 0) & (lengths < least_words))
    hashes = [
        xxhash.xxh3_64_intdigest(words.values[slice(*words.bounds[i : i + 2])])
        for i in indices
    ]
    return indices, np.array(hashes, np.uint64)


def _pieces(
    batches: Iterator[pa.RecordBatch], tolerance: EditTolerance
) -> Iterator[pa.RecordBatch]:
    """Yield evenly spaced n-grams of each item, with the context in words needed ``behind`` and ``ahead`` of each."""
    for batch, texts in iter_text_batches(batches):
        words = hash_normalized_words(texts)
        lengths = np.diff(words.bounds)
        ngram_counts = np.array([tolerance.edits(length) + 1 for length in lengths])
        strides = lengths // ngram_counts
        margins = 2 * ngram_counts + tolerance.least_words
        widths = np.where(
            lengths < tolerance.least_words,
            WHOLE_TEXT_WIDTH,
            np.minimum(strides, MAX_NGRAM_WIDTH),
        )
        ngram_groups = [(*_hash_short_texts(words, tolerance.least_words), 0)]
        for width, hashes in _iter_ngram_hashes(words, set(widths)):
            item_idx, ngram_idx = expand_segments(ngram_counts * (widths == width))
            offsets = ngram_idx * strides[item_idx]
            ngram_groups.append(
                (item_idx, hashes[words.bounds[item_idx] + offsets], offsets)
            )
        for item_idx, hashes, offsets in ngram_groups:
            context = {
                "ahead": lengths[item_idx] - offsets + margins[item_idx],
                "behind": offsets + margins[item_idx],
            }
            ngrams = {
                "block": batch["block"].take(item_idx),
                "piece": hashes.view(np.int64),
                "width": widths[item_idx],
            }
            yield pa.record_batch(ngrams | context)


def _iter_candidate_ngrams(
    batches: Iterator[pa.RecordBatch],
    known: Callable[[], ArrayBloomFilter],
    widths: Collection[int],
    least_words: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the n-grams of each text that pass the Bloom filter, with their starting word position as ``place``."""
    for batch, texts in iter_text_batches(batches):
        words = hash_normalized_words(texts)
        text_idx, positions = expand_segments(np.diff(words.bounds))
        short_idx, hashes = _hash_short_texts(words, least_words)
        is_candidate = known().may_hold(hashes)
        candidates = [(words.bounds[short_idx[is_candidate]], hashes[is_candidate])]
        for width, hashes in _iter_ngram_hashes(words, widths):
            (starts,) = known().may_hold(hashes).nonzero()
            starts = starts[starts + width <= words.bounds[text_idx[starts] + 1]]
            candidates.append((starts, hashes[starts]))
        starts, hashes = map(np.concatenate, zip(*candidates))
        digests = batch["digest"].take(text_idx[starts])
        yield pa.record_batch(
            {
                "digest": digests,
                "piece": hashes.view(np.int64),
                "place": positions[starts],
            }
        )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the hashed words in each text's ``spans``, merging overlapping spans of the same block."""
    for batch, texts in iter_text_batches(batches):
        words, passages = hash_normalized_words(texts), []
        for digest, spans, (start, end) in zip(
            batch["digest"].to_pylist(), batch["spans"], pairwise(words.bounds)
        ):
            hashes = words.values[start:end]
            for block, group in groupby(spans.as_py(), key=lambda span: span[0]):
                merged = merge_spans(span[1:] for span in group)
                passages += (
                    {"block": block, "digest": digest, "words": hashes[a:b].tobytes()}
                    for a, b in merged
                )
        yield pa.RecordBatch.from_pylist(passages, _PASSAGE_SCHEMA)

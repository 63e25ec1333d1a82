"""Exact substring deduplication using suffix arrays of bounded size.

A suffix array only finds duplicate windows within its own text, so Spark first co-locates identical windows:

1. Each window gets an *anchor* (a minimizer), the minimum hash of the shorter substrings inside it. Identical windows
   have the same anchor and adjacent windows usually share one, so a single row represents a run of windows. Windows
   with a unique anchor cannot be duplicates and are skipped.
2. All runs of an anchor are routed to the same bucket (the ``part`` column), keyed by one of the locations where the
   anchor occurs. The runs of a duplicated passage share that location, so they are shuffled as a single excerpt.
3. Each task builds suffix arrays over batches of complete buckets. Identical windows are adjacent in the suffix array,
   and all but the earliest are duplicates.

An anchor with many runs is salted across several buckets. First occurrences within a salted bucket go through another
pass, this time anchored on the full window, until all identical windows have been compared. Each pass reduces their
number by a factor of hundreds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from aidloom.llm.arrays import GOLDEN_GAMMA, sliding_uint64, runs
from aidloom.llm.batches import (
    TextBuffer,
    byte_lengths,
    slices,
    small_arrow_batches,
    iter_text_batches,
)
from aidloom.llm.documents import select_id_and_text
from aidloom.llm.suffix_array import build_suffix_array
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import Lookup, join_lookup
from aidloom.runtime.scratch import Workspace, stage, workspace

# Long texts are split into overlapping passages of this many windows to bound the row size.
PASSAGE_WINDOWS = 1 << 14
# A bucket holds up to about PART_RUNS copies of one span of WINDOWS_PER_PASSAGE windows, bounding suffix array size.
WINDOWS_PER_PASSAGE = 2048
PART_RUNS = 512
# A bucket with more than SKEW_FACTOR * PART_RUNS excerpts is salted, even if each of its anchors has few runs.
SKEW_FACTOR = 2
# Sorting, hashing and comparing are fastest on batches that fit in the CPU cache.
SUFFIX_ARRAY_BYTES = 1 << 18
HASH_BATCH_BYTES = 1 << 16
COMPARE_BATCH_WINDOWS = 1 << 13

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_MATCH_SCHEMA = "doc_id BIGINT, text_hash BIGINT, start BIGINT, end BIGINT, text BINARY"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"removed": pa.list_(_SPAN_TYPE), "kept": pa.binary()})
_POSITION_MASK = np.uint64((1 << 32) - 1)


def remove_duplicate_substrings(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``width`` bytes that also starts earlier in the corpus.

    Corpus order is by document id, then by byte offset. Substrings may overlap but never span documents, and are always
    matched against the original input. Each input row is returned as ``doc_id``, ``removed`` (maximal spans from
    ``start`` to ``end``, exclusive) and ``kept`` (the remaining bytes, which may begin or end inside a UTF-8
    character).

    Null texts are treated as empty, and long texts are never truncated. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text count as one document and get the same result. Other
    columns are ignored, and empty input produces empty output.
    """
    if width < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    texts_df = select_id_and_text(docs).selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "text"
    )
    starts_expr = (
        f"explode(sequence(0L, length(text) - {width}, {PASSAGE_WINDOWS})) AS start"
    )
    passages_df = texts_df.where(f"length(text) >= {width}").selectExpr(
        "*", starts_expr
    )
    passages_df = passages_df.withColumn(
        "text", expr(f"substring(text, start + 1, {PASSAGE_WINDOWS + width - 1})")
    )

    with workspace(docs.sparkSession, "repeats") as work, small_arrow_batches(
        docs.sparkSession
    ):
        duplicate_dfs = []
        for iteration in count():
            excerpts_df = _build_candidate_excerpts(
                passages_df,
                width,
                width if iteration else max(8, 2 * width // 5),
                iteration,
                work,
            )
            matches_df = excerpts_df.mapInArrow(
                partial(_search_partitions, width=width), _MATCH_SCHEMA
            )
            matches_df, num_unresolved = work.measure(matches_df, "count(text)")
            duplicate_dfs.append(matches_df.where("text IS NULL"))
            passages_df = matches_df.where("text IS NOT NULL").drop("end")
            if not num_unresolved:
                break
        spans_df = summarise(
            reduce(DataFrame.union, duplicate_dfs),
            _DOCUMENT_KEYS,
            spans="collect_list(struct(start, end))",
        )
        spans_df = stage(
            spans_df.selectExpr("struct(doc_id, text_hash) AS document", "spans"),
            "repeats",
        )

    joined_df = texts_df.join(
        spans_df.hint("shuffle_hash"),
        struct(*_DOCUMENT_KEYS) == spans_df.document,
        "left",
    )
    remove_spans_udf = arrow_udf(_remove_spans, from_arrow_type(_RESULT_TYPE))
    result_col = remove_spans_udf(
        when(joined_df.spans.isNotNull(), col("text")), "spans"
    )
    return joined_df.withColumn("outcome", result_col).selectExpr(
        "doc_id", "outcome.removed", "coalesce(outcome.kept, text) AS kept"
    )


def _build_candidate_excerpts(
    passages_df: DataFrame, width: int, anchor_width: int, seed: int, work: Workspace
) -> DataFrame:
    """Return the passage excerpts that may contain duplicate windows, partitioned and sorted by ``part``."""
    passages_df = passages_df.selectExpr(
        "*", "xxhash64(doc_id, text_hash, start) AS passage"
    )
    find_runs = partial(
        _iter_anchor_runs, width=width, anchor_width=anchor_width, seed=seed
    )
    schema = "anchor BIGINT, passage BIGINT, first INT, windows INT, weight INT"
    anchor_runs_df = work.stage(
        passages_df.select("passage", "text").mapInArrow(find_runs, schema)
    )
    anchor_stats_df = summarise(
        anchor_runs_df,
        ["anchor"],
        weight="sum(weight)",
        place=f"min(passage ^ (first DIV {WINDOWS_PER_PASSAGE}))",
    )
    # Round salt counts up to a power of two, so that adjacent anchors with similar weights are salted the same way.
    salts_expr = (
        f"shiftleft(1L, int(greatest(0, ceil(log2(weight / {PART_RUNS}))))) AS salts"
    )
    shared_anchors_df = work.stage(
        anchor_stats_df.where("weight > 1").selectExpr("anchor", "place", salts_expr)
    )

    routed_df = join_lookup(
        anchor_runs_df, Lookup(shared_anchors_df, hashed=True), "anchor", "passage"
    ).where("salts IS NOT NULL")
    routed_df = routed_df.selectExpr(
        "passage",
        "first",
        "windows",
        "xxhash64(place, salts, pmod(passage, salts)) AS part",
        "salts > 1 AS is_salted",
    )
    # Gaps and islands: contiguous runs are preceded by the same number of windows that are not in this bucket.
    gaps_expr = "first + windows - sum(windows) OVER (PARTITION BY passage, part ORDER BY first ROWS UNBOUNDED PRECEDING)"
    merged_runs_df = summarise(
        routed_df.repartition("passage")
        .distinct()
        .selectExpr("*", f"{gaps_expr} AS gaps"),
        ["passage", "part", "is_salted", "gaps"],
        skipped="min(first)",
        length=f"max(first + windows) - min(first) + {width - 1}",
    )
    merged_runs_df = work.stage(merged_runs_df.drop("gaps"))
    work.free(anchor_runs_df, shared_anchors_df)
    if anchor_width < width:
        merged_runs_df = _evened_out(merged_runs_df, work)
    excerpts_df = passages_df.join(
        merged_runs_df.hint("shuffle_hash"), "passage"
    ).selectExpr(
        "part",
        "is_salted",
        *_DOCUMENT_KEYS,
        "start + skipped AS start",
        "substring(text, skipped + 1, length) AS text",
    )
    return excerpts_df.repartition("part").distinct().sortWithinPartitions("part")


def _evened_out(excerpts: DataFrame, work: Workspace) -> DataFrame:
    """Salt buckets that are skewed because their location holds several common phrases, each shared by different texts.

    Use this only in the first pass. Later passes must co-locate small sets of identical windows in order to terminate.
    """
    salt_counts_df = summarise(
        excerpts, ["part"], shares=f"ceil(count(*) / {PART_RUNS})"
    )
    skewed_df, has_skew = work.measure(salt_counts_df.where(f"shares > {SKEW_FACTOR}"))
    if not has_skew:
        return excerpts
    return join_lookup(excerpts, skewed_df, "part", "passage").withColumns(
        {
            "part": expr(
                "xxhash64(part, pmod(xxhash64(passage), coalesce(shares, 1)))"
            ),
            "is_salted": expr("is_salted OR shares IS NOT NULL"),
        }
    )


def _iter_anchor_runs(
    batches: Iterator[pa.RecordBatch], width: int, anchor_width: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same anchor. Its weight is 1 unless the run may contain duplicates."""
    for batch, texts in iter_text_batches(batches, HASH_BATCH_BYTES):
        hashes = (
            _sliding_reduce(
                sliding_uint64(texts.data) + np.uint64(seed),
                8,
                anchor_width,
                _combine_hashes,
            )
            * GOLDEN_GAMMA
        )
        hashes_with_positions = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_reduce(
            hashes_with_positions, 1, width - anchor_width + 1, np.minimum
        )
        window_ends = texts.bounds[1:] - width + 1
        boundaries = np.sort(np.concatenate([runs(minimizers)[0], texts.bounds[:-1]]))
        boundaries = boundaries[runs(boundaries)[0]]
        row_indices = np.searchsorted(texts.bounds, boundaries, "right") - 1
        is_window = boundaries < window_ends[row_indices]
        boundaries = boundaries[is_window]
        row_indices = row_indices[is_window]
        anchors = hashes[minimizers[boundaries] & _POSITION_MASK].view(np.int64)

        is_run_start = boundaries == texts.bounds[row_indices]
        is_run_start[1:] |= anchors[1:] != anchors[:-1]
        start_indices, occurrences = runs(is_run_start.cumsum())
        run_starts = boundaries[start_indices]
        row_indices = row_indices[start_indices]
        window_counts = (
            np.minimum(
                np.append(run_starts[1:], len(minimizers)), window_ends[row_indices]
            )
            - run_starts
        )
        yield pa.record_batch(
            {
                "anchor": anchors[start_indices],
                "passage": batch["passage"].to_numpy()[row_indices],
                "first": (run_starts - texts.bounds[row_indices]).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "weight": np.where(
                    occurrences > 1, 2 + window_counts // width, 1
                ).astype(np.int32),
            }
        )


def _sliding_reduce(
    values: np.ndarray, covered: int, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Extend aggregates over sliding windows of ``covered`` positions to ``width`` positions by repeated doubling."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * GOLDEN_GAMMA
    combined ^= combined >> 29
    combined += right
    combined *= GOLDEN_GAMMA
    return combined


def _search_partitions(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans in excerpts sorted by ``part``, processing them in chunks that never split a bucket."""
    pending = []
    for batch in batches:
        excerpts = pa.concat_batches([*pending, batch])
        bucket_starts, _ = runs(excerpts["part"].to_numpy())
        *complete_chunks, last_chunk = slices(
            np.add.reduceat(byte_lengths(excerpts["text"]), bucket_starts),
            SUFFIX_ARRAY_BYTES,
        )
        for chunk in complete_chunks:
            yield from _find_duplicate_spans(
                excerpts[bucket_starts[chunk.start] : bucket_starts[chunk.stop]], width
            )
        pending = [excerpts[bucket_starts[last_chunk.start] :]]
    for excerpts in pending:
        yield from _find_duplicate_spans(excerpts, width)


def _find_duplicate_spans(
    excerpts: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans with null text, then spans that may occur earlier in another bucket, with their text."""
    excerpts = excerpts.sort_by(
        [(name, "ascending") for name in (*_DOCUMENT_KEYS, "start")]
    )
    texts = TextBuffer.of(excerpts["text"])
    is_window = np.arange(len(texts.data)) <= np.repeat(
        texts.bounds[1:] - width, texts.lengths
    )
    suffixes = build_suffix_array(texts.data)
    suffixes = suffixes[is_window[suffixes]]

    is_group_start = np.ones(len(suffixes), bool)
    all_windows = np.ndarray(
        len(texts.data) - width + 1, f"V{width}", texts.data, strides=(1,)
    )
    for i in range(1, len(suffixes), COMPARE_BATCH_WINDOWS):
        windows = all_windows[suffixes[i - 1 : i + COMPARE_BATCH_WINDOWS]].view(
            np.uint8
        )
        mismatches = (windows[width:] != windows[:-width]).reshape(-1, width)
        is_group_start[i : i + COMPARE_BATCH_WINDOWS] = mismatches[:, 0] | (
            mismatches.argmax(axis=1) > 0
        )
    # Excerpts are sorted in corpus order, so the minimum position among identical windows is the first occurrence.
    is_earliest = np.zeros(len(texts.data), bool)
    is_earliest[np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))] = True
    is_salted = np.repeat(
        excerpts["is_salted"].to_numpy(zero_copy_only=False), texts.lengths
    )

    for mask, needs_text in (
        (is_window & ~is_earliest, False),
        (is_earliest & is_salted, True),
    ):
        starts, stops = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        ends, row_indices = (
            stops + width - 1,
            np.searchsorted(texts.bounds, starts, "right") - 1,
        )
        offsets = (excerpts["start"].to_numpy() - texts.bounds[:-1])[row_indices]
        span_texts = [
            texts.data[start:end].tobytes() if needs_text else None
            for start, end in zip(starts, ends)
        ]
        spans = {
            "start": starts + offsets,
            "end": ends + offsets,
            "text": pa.array(span_texts, pa.binary()),
        }
        yield pa.record_batch(
            {name: excerpts[name].take(row_indices) for name in _DOCUMENT_KEYS} | spans
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans and concatenate the bytes outside them."""
    results = []
    for text, doc_spans in zip(texts, spans.to_pylist()):
        removed = []
        for span in sorted(doc_spans or [], key=lambda span: span["start"]):
            if removed and span["start"] <= removed[-1]["end"]:
                removed[-1]["end"] = max(removed[-1]["end"], span["end"])
            else:
                removed.append(span)
        content = text.as_py()
        kept_ranges = zip(
            [0, *(span["end"] for span in removed)],
            [*(span["start"] for span in removed), None],
        )
        results.append(
            (
                removed,
                (
                    b"".join(content[start:end] for start, end in kept_ranges)
                    if removed
                    else None
                ),
            )
        )
    return pa.array(results, _RESULT_TYPE)

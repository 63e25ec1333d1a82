"""Hard negative mining for contrastive training, using a secondary sort.

Every anchor is scored against every row, one block of anchors and one tile of rows at a time. Each score is packed
into a binary key that sorts by anchor, descending score and id, and a single shuffle sorts the keys. An iterator then
scans each anchor's scores, opens a score window for every positive and assigns it the negatives that follow. It never
buffers all of an anchor's rows.

Shuffling all scores would take O(anchors * rows) space. Each tile therefore emits only the keys that could be selected
regardless of the other tiles: its top rows with the anchor's label, and its top negatives in each score window.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aidloom.llm.vectors import as_matrix, is_complete
from aidloom.operators.grouping import measure, summarise
from aidloom.runtime.scratch import Workspace, steps
from aidloom.runtime.sizing import compute_task_count

TRIPLET_SCHEMA = """
    anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, positive_score BIGINT, negative_score BIGINT"""
_SCORED_SCHEMA = "anchor_id BIGINT, score BIGINT, vec_id BIGINT"

# Limits on the vector components per anchor block or row tile, and on the scores a task computes at once.
MOST_COMPONENTS = 1 << 21
MIN_TILE_COMPONENTS = 1 << 16
SCORES_PER_BATCH = 1 << 21

_SORT_KEY_FORMAT = ">QQQ"
_SIGN_BIT = 1 << 63

# Takes an anchor's scores, a same-label mask and its positives' scores, and returns the indices of the rows to emit.
_ScoreSelector = Callable[[np.ndarray, np.ndarray, list[int]], np.ndarray]


@dataclass(frozen=True)
class MiningConfig:
    """The number of ``positives`` per anchor and ``negatives`` per positive, and the score range for negatives.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score. Easier negatives give
    little training signal, and harder ones are often mislabelled positives.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.least_percent < self.most_percent <= 100
        ):
            raise ValueError(
                "Ask for a positive and a negative at least, and for a rising range within 0 to 100%"
            )

    def window(self, positive_score: int) -> range:
        """Return the allowed score range for a positive's negatives, which is empty if its score is below zero."""
        return range(
            -(-self.least_percent * positive_score // 100),
            self.most_percent * positive_score // 100 + 1,
        )


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the (anchor, positive, negative) triplets for every anchor.

    ``rows`` must have ``vec_id``, ``label`` and an integer ``vector`` (see `to_fixed_point`). A row's score is its
    exact inner product with the anchor. Rows are ranked by descending score, with ties broken by the smaller id. The
    positives are the top rows with the anchor's label, excluding the anchor itself. Each positive is paired with the
    top rows of other labels in its `MiningConfig.window`, with ``rank`` starting at 1. If there are fewer positives or
    negatives than requested, all are used.

    Rows with a null id, label, vector or component are dropped. Rows are deduplicated by id, keeping the minimum by
    label and vector. Only vectors of equal dimension are compared, and empty vectors score 0. Other columns are
    ignored, and empty input gives empty output. Raises an error if scores could overflow 63 bits.
    """
    spark = rows.sparkSession
    vector = col("vector").cast("array<bigint>")
    record = F.struct("label", vector.alias("vector"), is_anchor.alias("is_anchor"))
    valid = rows.where(is_complete(vector)).where(
        "vec_id IS NOT NULL AND label IS NOT NULL"
    )
    deduplicated = valid.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(record).alias("own")
    )
    size_exprs = (
        f"coalesce(sum(size(vector) + 1) FILTER (WHERE {cond}), 1)"
        for cond in ("true", "is_anchor")
    )
    with steps(spark, "negatives") as scratch:
        staged = scratch.stage(deduplicated.select("vec_id", "own.*"))
        total_components, anchor_components = measure(staged, size_exprs)
        tiles = compute_task_count(
            spark, total_components, MIN_TILE_COMPONENTS, MOST_COMPONENTS
        )
        num_blocks = math.ceil(anchor_components / MOST_COMPONENTS)
        results = []
        for block in range(num_blocks):
            anchors = staged.where(
                f"is_anchor AND pmod(xxhash64(vec_id), {num_blocks}) = {block}"
            )
            results.append(
                _mine_block(
                    scratch,
                    staged.drop("is_anchor"),
                    anchors.drop("is_anchor"),
                    tiles,
                    config,
                )
            )
        scratch.free(staged)
        return scratch.union(results)


def pack_sort_key(anchor_id: int, score: int, vec_id: int) -> bytes:
    """Encode a binary key that sorts by anchor, then by descending score, then by id."""
    return struct.pack(
        _SORT_KEY_FORMAT, anchor_id + _SIGN_BIT, ~score + _SIGN_BIT, vec_id + _SIGN_BIT
    )


def stream_triplets(
    sorted_pairs: Iterable[tuple[bytes, bool]], config: MiningConfig
) -> Iterator[tuple[int, ...]]:
    """Yield triplets from sorted pairs of a `pack_sort_key` key and whether the row has its anchor's label.

    A window can include its positive's own score, so the first negatives tied at the current score are buffered.
    """
    unpacked = (
        (*struct.unpack(_SORT_KEY_FORMAT, key), same_label)
        for key, same_label in sorted_pairs
    )
    for anchor_key, anchor_group in groupby(unpacked, key=lambda fields: fields[0]):
        pending: list[_PendingPositive] = []
        for score_key, score_group in groupby(
            anchor_group, key=lambda fields: fields[1]
        ):
            score = ~(score_key - _SIGN_BIT)
            tied_negatives = []
            for _, _, id_key, same_label in score_group:
                if same_label and len(pending) < config.positives:
                    pending.append(
                        _PendingPositive(
                            anchor_key - _SIGN_BIT, id_key - _SIGN_BIT, score, config
                        )
                    )
                    yield from pending[-1].take(tied_negatives, score)
                elif not same_label and len(tied_negatives) < config.negatives:
                    tied_negatives.append(id_key - _SIGN_BIT)
                    for positive in pending:
                        yield from positive.take(tied_negatives[-1:], score)


class _PendingPositive:
    """Tracks a positive's score window and unfilled ranks while negatives are assigned to it."""

    def __init__(
        self, anchor_id: int, positive_id: int, score: int, config: MiningConfig
    ):
        self._ids = (anchor_id, positive_id)
        self._score = score
        self._wanted = config.window(score)
        self._ranks = iter(range(1, config.negatives + 1))

    def take(self, negative_ids: list[int], score: int) -> Iterator[tuple[int, ...]]:
        if score in self._wanted:
            for negative_id, rank in zip(negative_ids, self._ranks):
                yield *self._ids, rank, negative_id, self._score, score


def _mine_block(
    scratch: Workspace,
    rows: DataFrame,
    anchors: DataFrame,
    tiles: int,
    config: MiningConfig,
) -> DataFrame:
    def select_positives(
        scores: np.ndarray, same_label: np.ndarray, _: list[int]
    ) -> np.ndarray:
        # Select one extra row, since the anchor itself may be among the top matches.
        return _top_k_indices(scores, same_label, config.positives + 1)

    def select_negatives(
        scores: np.ndarray, same_label: np.ndarray, positive_scores: list[int]
    ) -> np.ndarray:
        windows = map(config.window, set(positive_scores))
        masks = (
            (scores >= window.start) & (scores < window.stop) & ~same_label
            for window in windows
        )
        return np.unique(
            np.concatenate(
                [_top_k_indices(scores, mask, config.negatives) for mask in masks]
            )
        )

    initial_anchors = anchors.selectExpr(
        "*", "CAST(array() AS ARRAY<BIGINT>) AS positives"
    )
    positives = scratch.stage(
        _score_tiles(rows, initial_anchors, tiles, select_positives).where(
            "vec_id != anchor_id"
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC) AS turn"
    top_scores = positives.selectExpr("anchor_id AS vec_id", "score", rank_expr).where(
        f"turn <= {config.positives}"
    )
    anchors_with_scores = anchors.join(
        summarise(top_scores, ["vec_id"], positives="collect_list(score)"), "vec_id"
    )
    negatives = _score_tiles(rows, anchors_with_scores, tiles, select_negatives)

    candidates = positives.selectExpr("*", "true AS is_alike").union(
        negatives.selectExpr("*", "false")
    )
    keyed_rdd = candidates.rdd.map(lambda row: (pack_sort_key(*row[:3]), row[3]))
    sorted_rdd = keyed_rdd.repartitionAndSortWithinPartitions(
        tiles, lambda key: zlib.crc32(key[:8])
    )
    triplets = sorted_rdd.mapPartitions(
        lambda partition: stream_triplets(partition, config)
    )
    result = scratch.stage(
        rows.sparkSession.createDataFrame(triplets, TRIPLET_SCHEMA, verifySchema=False)
    )
    scratch.free(positives)
    return result


def _score_tiles(
    rows: DataFrame, anchors: DataFrame, tiles: int, selector: _ScoreSelector
) -> DataFrame:
    """Partition the rows into tiles, replicate the anchors to each, and return the scores ``selector`` keeps."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            tile = pa.concat_batches(batch_list).sort_by("vec_id")
            lengths = pc.list_value_length(tile["vector"])
            is_row = tile["positives"].is_null()
            for dimensions in lengths.filter(is_row).unique().to_pylist():
                same_dim = pc.equal(lengths, dimensions)
                rows_and_anchors = tile.filter(pc.and_(same_dim, is_row)), tile.filter(
                    pc.and_not(same_dim, is_row)
                )
                yield from _iter_selected_scores(
                    *rows_and_anchors, dimensions, selector
                )

    tiled_rows = rows.selectExpr("*", f"int(pmod(xxhash64(vec_id), {tiles})) AS tile")
    replicated = anchors.selectExpr("*", f"explode(sequence(0, {tiles - 1})) AS tile")
    combined = tiled_rows.unionByName(
        replicated, allowMissingColumns=True
    ).repartitionById(tiles, col("tile"))
    return combined.mapInArrow(score_partition, _SCORED_SCHEMA)


def _iter_selected_scores(
    rows: pa.RecordBatch,
    anchors: pa.RecordBatch,
    dimensions: int,
    selector: _ScoreSelector,
) -> Iterator[pa.RecordBatch]:
    labels = (
        pa.concat_arrays([rows["label"], anchors["label"]])
        .dictionary_encode()
        .indices.to_numpy()
    )
    row_labels, anchor_labels = np.split(labels, [len(rows)])
    row_vecs, anchor_vecs = _cast_for_exact_matmul(
        *(as_matrix(side["vector"], dimensions) for side in (rows, anchors))
    )
    positives = anchors["positives"].to_pylist()
    batch_size = max(1, SCORES_PER_BATCH // len(rows))
    for start in range(0, len(anchors), batch_size):
        scores = (anchor_vecs[start : start + batch_size] @ row_vecs.T).astype(np.int64)
        selected = [
            selector(s, row_labels == anchor_labels[i], positives[i])
            for i, s in enumerate(scores, start)
        ]
        anchor_idx = np.repeat(np.arange(len(selected)), list(map(len, selected)))
        row_idx = np.concatenate(selected)
        arrays = [
            anchors["vec_id"].take(start + anchor_idx),
            scores[anchor_idx, row_idx],
            rows["vec_id"].take(row_idx),
        ]
        yield pa.record_batch(arrays, ["anchor_id", "score", "vec_id"])


def _cast_for_exact_matmul(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast to float64, which multiplies faster, if the norms keep every partial sum exact; otherwise keep the dtype."""
    doubles = [matrix.astype(np.float64) for matrix in matrices]
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in doubles
    )
    if score_bound > 2**62:
        raise OverflowError(
            "Inner products of these vectors may not fit 63 bits; use a smaller scale"
        )
    return doubles if score_bound < 2**52 else list(matrices)


def _top_k_indices(
    scores: np.ndarray, is_eligible: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the ``count`` highest eligible scores, breaking ties by the lower index."""
    indices = np.flatnonzero(is_eligible)
    if len(indices) <= count:
        return indices
    eligible_scores = scores[indices]
    threshold = np.partition(eligible_scores, -count)[-count]
    return np.concatenate(
        [indices[eligible_scores > threshold], indices[eligible_scores == threshold]]
    )[:count]

"""Pack tokenized documents into training sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Each document is split into full windows and one tail. Packing the tails depends only on how many there are of each
length, so the plan is computed from a histogram bounded by the window size, regardless of the number of documents.
Spark then ranks the tails of each length and joins them to the plan to get their positions.

Some lengths pack poorly, such as many duplicates that are just over half a window long. Optionally, some tails of such
a length are split in two and both pieces are returned to the histogram. The same search still fills every window.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from aidloom.functions.sql import literal
from aidloom.llm.arrays import lengths_to_offsets, expand_segments
from aidloom.llm.batches import broadcast_cached, iter_text_batches
from aidloom.llm.documents import select_id_and_text
from aidloom.llm.tokens import ID_TYPE, Tokenizer, encode_ids_column
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import with_running_totals
from aidloom.runtime.scratch import stage
from aidloom.runtime.sizing import create_local_df

PIECE_SCHEMA = """
    doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"""
_PLAN_SCHEMA = """
    tail BIGINT, first_rank BIGINT, end_rank BIGINT, skipped BIGINT,
    length BIGINT, first_turn BIGINT, per_window BIGINT, first_position BIGINT, windows_before BIGINT"""


class _PieceGroup(NamedTuple):
    """One piece from each tail of length ``tail`` in a range of ranks, starting at token offset ``skipped``."""

    tail: int
    first_rank: int
    end_rank: int
    skipped: int


def pack_documents(
    docs: DataFrame,
    end_id: int,
    window: int = 2048,
    tokenizer_file: str | None = None,
    max_slack: float = 1.0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the results into sequences of at most ``window`` tokens.

    Returns one row per piece. Its ``ids`` (see `encode_ids_column`) hold ``length`` of the ``doc_tokens`` tokens in
    ``doc_id``, beginning at ``start``, and are placed at ``offset`` in ``sequence_id``. Sequence ids and offsets are
    contiguous from 0 and independent of the input partitioning. Token ids are staged in the narrowest dtype that fits
    while the plan is computed from lengths alone.

    ``max_slack`` is the largest fraction of the window that any sequence but the last may leave empty. At 1, tails are
    never split.

    A null or empty text produces only the end id, and a long text spans as many windows as needed. Every row is packed,
    including duplicates and rows with a null id. Ties in length are broken by id. Other columns are ignored, and empty
    input gives an empty result.
    """
    if window < 1:
        raise ValueError("A window holds at least one id")
    if not 0 <= max_slack <= 1:
        raise ValueError("The slack is a share of the window, from 0 to 1")
    spark = docs.sparkSession
    tokenizer = Tokenizer(tokenizer_file)
    get_tokenizer = broadcast_cached(spark, tokenizer)
    storage_dtype = np.min_scalar_type(max(tokenizer.highest_id, end_id))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            ids = encode_ids_column(
                *get_tokenizer().encode(texts, end_id), storage_dtype
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, id_buffer in iter_text_batches(batches, column="ids"):
            ids = id_buffer.data.view(storage_dtype)
            doc_offsets = id_buffer.bounds // storage_dtype.itemsize
            yield _pieces(batch.drop_columns("ids"), ids, doc_offsets, window)

    metadata_exprs = [
        f"length(ids) DIV {storage_dtype.itemsize} AS tokens",
        "xxhash64(ids) AS tie",
    ]
    tokenized = select_id_and_text(docs).mapInArrow(
        tokenize, "doc_id BIGINT, ids BINARY"
    )
    tokenized = stage(
        tokenized.selectExpr(
            "*", *metadata_exprs, "monotonically_increasing_id() AS row"
        ),
        "tokens",
    )
    placements = _places(tokenized, window, max_slack).hint("shuffle_hash")
    return (
        tokenized.select("row", "doc_id", "ids")
        .join(placements, "row")
        .mapInArrow(split_into_pieces, PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids`` padded with ``pad_id``, and piece ``doc_ids`` and ``lengths``."""
    grouped = summarise(
        pieces,
        ["sequence_id"],
        pieces="array_sort(collect_list(struct(offset, doc_id, length, ids)))",
    )
    concat_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    padded_expr = f"rpad({concat_expr}, {window * ID_TYPE.itemsize}, {literal(np.array(pad_id, ID_TYPE).tobytes())})"
    return grouped.selectExpr(
        "sequence_id",
        f"{padded_expr} AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return how many items of each length to select to maximize their sum without exceeding ``capacity``.

    Bit ``n`` of the ``reachable`` bitset is set if some selection sums to ``n``. Lengths are added in the order of
    ``length_counts``, in chunks of 1, 2, 4 and so on, until the capacity can be filled exactly. The bitsets saved
    before each chunk are then used to backtrack.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        remaining = min(count, capacity // length)
        chunk_size = 1
        while remaining:
            history.append((length, chunk_size, reachable))
            reachable |= reachable << length * chunk_size & capacity_mask
            remaining -= chunk_size
            chunk_size = min(remaining, 2 * chunk_size)
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, chunk_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += chunk_size
            total -= length * chunk_size
    return selected


def iter_min_slack_patterns(
    length_counts: Mapping[int, int],
    window: int,
    max_slack: float = 1.0,
    on_split: Callable[[int, int, int], None] | None = None,
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (multisets of lengths) that cover ``length_counts``, each with its number of windows.

    Each pattern starts with the longest remaining item and tries long items first, saving short ones for later gaps. A
    pattern repeats until one of its lengths runs out, so the number of patterns depends only on the window size.

    If the best pattern exceeds ``max_slack`` while other items remain, just enough of the longest items are split for
    their heads to fill the gaps left by the rest. ``on_split`` is called with the length, head length and item count.
    """
    remaining = +Counter(length_counts)
    while remaining:
        longest = max(remaining)
        candidates = dict(sorted(remaining.items(), reverse=True)) | {
            longest: remaining[longest] - 1
        }
        pattern = Counter([longest]) + solve_subset_sum(candidates, window - longest)
        slack = window - sum(length * count for length, count in pattern.items())
        if slack > max_slack * window and pattern != remaining:
            head_length, count = window % longest or longest // 2, -(
                -remaining[longest] // (window // longest + 1)
            )
            remaining -= Counter({longest: count})
            for length in (head_length, longest - head_length):
                remaining[length] += count
            if on_split:
                on_split(longest, head_length, count)
            continue
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _plan_packing(
    tail_counts: Mapping[int, int],
    full_window_counts: Mapping[int, int],
    window: int,
    max_slack: float,
) -> Iterator[tuple[int, ...]]:
    """Yield a plan row per `_PieceGroup`, with its position in the concatenated sequences. Full windows come first."""
    pending = defaultdict(
        deque,
        {
            tail: deque([_PieceGroup(tail, 0, count, 0)])
            for tail, count in tail_counts.items()
        },
    )

    def dequeue_pieces(length: int, count: int) -> Iterator[_PieceGroup]:
        while count:
            group = pending[length].popleft()
            end_rank = min(group.end_rank, group.first_rank + count)
            if end_rank < group.end_rank:
                pending[length].appendleft(group._replace(first_rank=end_rank))
            count -= end_rank - group.first_rank
            yield group._replace(end_rank=end_rank)

    def split_pieces(length: int, head_length: int, count: int) -> None:
        for group in dequeue_pieces(length, count):
            pending[head_length].append(group)
            pending[length - head_length].append(
                group._replace(skipped=group.skipped + head_length)
            )

    *window_offsets, num_sequences = lengths_to_offsets(
        np.array(list(full_window_counts.values()), np.int64)
    ).tolist()
    windows_before = dict(zip(full_window_counts, window_offsets))
    for pattern, repeats in iter_min_slack_patterns(
        tail_counts, window, max_slack, split_pieces
    ):
        position = num_sequences * window
        for length, count in pattern.items():
            slot_index = 0
            for group in dequeue_pieces(length, repeats * count):
                yield *group, length, slot_index, count, position, windows_before[
                    group.tail
                ]
                slot_index += group.end_rank - group.first_rank
            position += length * count
        num_sequences += repeats


def _places(tokenized: DataFrame, window: int, max_slack: float) -> DataFrame:
    """Return the sequence id of each document's first full window and the placements of its ``tail`` pieces."""
    doc_lengths = tokenized.selectExpr(
        "row",
        "doc_id",
        "tie",
        f"(tokens - 1) DIV {window} AS windows",
        f"(tokens - 1) % {window} + 1 AS tail",
    )
    histogram = sorted(
        summarise(
            doc_lengths, ["tail"], tails="count(*)", windows="sum(windows)"
        ).collect()
    )
    tail_counts, full_window_counts = (
        {row.tail: row[name] for row in histogram} for name in ("tails", "windows")
    )
    plan = create_local_df(
        tokenized.sparkSession,
        _plan_packing(tail_counts, full_window_counts, window, max_slack),
        _PLAN_SCHEMA,
    )
    ranked = with_running_totals(
        doc_lengths,
        ["tail"],
        ["doc_id", "tie", "row"],
        {"number": "1", "windows_through": "windows"},
    )
    planned = ranked.join(broadcast(plan), "tail").where(
        "number > first_rank AND number <= end_rank"
    )
    position_expr = f"first_position + turn DIV per_window * {window} + turn % per_window * length AS position"
    return summarise(
        planned.selectExpr(
            "*", "first_turn + number - 1 - first_rank AS turn", position_expr
        ),
        ["row"],
        first_window="min(windows_before + windows_through - windows)",
        tail="sort_array(collect_list(struct(skipped, length, position)))",
    )


def _pieces(
    placements: pa.RecordBatch, ids: np.ndarray, doc_offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    token_counts = np.diff(doc_offsets)
    tails = placements["tail"]
    full_window_counts = (token_counts - 1) // window
    doc_indices, piece_indices = expand_segments(
        full_window_counts + tails.value_lengths().to_numpy()
    )
    lengths = np.full(len(doc_indices), window)
    positions = (
        placements["first_window"].to_numpy()[doc_indices] + piece_indices
    ) * window
    in_tail = piece_indices >= full_window_counts[doc_indices]
    _, lengths[in_tail], positions[in_tail] = tails.flatten().flatten()
    piece_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": placements["doc_id"].take(doc_indices),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "sequence_id": positions // window,
            "offset": positions % window,
            "ids": encode_ids_column(ids, piece_offsets),
        }
    )

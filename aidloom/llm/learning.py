"""Shared utilities for the two byte-level networks: byte windows, bounded training samples and the optimiser."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import cycle
from typing import Any

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from aidloom.functions.sql import translate
from aidloom.llm.batches import TextBuffer
from aidloom.llm.documents import TEXT_BYTES
from aidloom.runtime.scratch import workspace
from aidloom.runtime.sizing import collect_bounded

# Padding token for positions past the end of a text. The vocabulary is the 256 byte values plus this token.
PAD_ID = 256
VOCAB_SIZE = 257

Weights = dict[str, np.ndarray]


def extract_windows(
    texts: TextBuffer, text_idx: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return one row of ``size`` token ids per (text index, offset) pair, padded past the end of the text."""
    padded = np.concatenate([texts.data, np.zeros(size, np.uint8)])
    token_ids = sliding_window_view(padded, size)[
        texts.bounds[text_idx] + offsets
    ].astype(np.int16)
    token_ids[np.arange(size) >= (texts.lengths[text_idx] - offsets)[:, None]] = PAD_ID
    return token_ids


class TrainingExamples:
    """The sorted ``labels``, with each label's count of ``documents`` and its ``windows`` (draw, window, position)."""

    def __init__(self, documents: dict[Any, int], windows: list[np.ndarray]):
        self.labels = list(documents)
        self.documents = documents
        self.windows = windows
        self._unused = list(map(cycle, windows))

    def draw(
        self, rng: np.random.Generator, batch_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample labels uniformly and return a batch of each sampled label's next windows, with the label indices."""
        label_ids = rng.integers(len(self.labels), size=batch_size)
        return (
            np.stack([next(self._unused[label_id]) for label_id in label_ids]),
            label_ids,
        )


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, draws: int, each: int, size: int
) -> TrainingExamples:
    """Collect a training set of about ``draws`` examples, with ``each`` windows of ``size`` bytes per example.

    At most ``max_rows`` documents are sampled, stratified with an equal quota per ``label``, and are not truncated. An
    example's windows come from one document, at independently sampled offsets, so any byte can be trained on and the
    amount collected to the driver doesn't depend on document length. Sampling is hash-based and therefore independent
    of partitioning. Rows with a null id or label are skipped.
    """
    labels = labels.select("doc_id", "label").dropna()
    if not (label_counts := _count_labels(labels, max_rows)):
        return TrainingExamples({}, [])
    rank_expr = f"shiftrightunsigned(xxhash64(doc_id), 1) / pow(2, 63) * {translate('label', label_counts)}"
    sampled = (
        labels.selectExpr("*", f"{rank_expr} AS turn")
        .where(f"turn <= {max_rows / len(label_counts)}")
        .distinct()
    )
    sampled = sampled.orderBy("turn", "label").limit(max_rows)
    texts = docs.selectExpr("doc_id", f"{TEXT_BYTES} AS text").join(
        broadcast(sampled), "doc_id"
    )

    with workspace(docs.sparkSession, "examples") as scratch:
        texts = scratch.stage(
            texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
        if not (doc_counts := _count_labels(texts, max_rows)):
            return TrainingExamples({}, [])
        repeats = {
            label: math.ceil(draws / len(doc_counts) / count)
            for label, count in doc_counts.items()
        }
        # Draw offsets beyond both ends and clamp them, or the first and last bytes would rarely be sampled.
        max_offset = f"greatest(length(text) - {size}, 0)"
        offset = (
            f"pmod(xxhash64(doc_id, turn, number), {max_offset} + {size}) - {size // 2}"
        )
        window = f"substring(text, 1 + int(least(greatest({offset}, 0), {max_offset})), {size})"
        examples = texts.selectExpr(
            "*", f"explode(sequence(1, {translate('label', repeats)})) AS turn"
        ).selectExpr(
            "label",
            "xxhash64(turn, doc_id) AS lot",
            f"transform(sequence(1, {each}), number -> {window}) AS windows",
        )
        table = examples.toArrow().sort_by("lot")

    def stack_windows(label: Any) -> np.ndarray:
        buffer = TextBuffer.of(
            table.filter(pc.field("label") == label)["windows"]
            .combine_chunks()
            .flatten()
        )
        text_idx = np.arange(len(buffer.lengths))
        return extract_windows(buffer, text_idx, np.zeros_like(text_idx), size).reshape(
            -1, each, size
        )

    return TrainingExamples(doc_counts, list(map(stack_windows, doc_counts)))


def _count_labels(df: DataFrame, max_labels: int) -> dict[Any, int]:
    return dict(
        sorted(collect_bounded(df.groupBy("label").count(), max_labels, "labels"))
    )


def init_weights(rng: np.random.Generator, std: float, *shape: int) -> np.ndarray:
    """Return initial weights drawn from a zero-mean normal distribution."""
    return rng.normal(0, std, shape).astype(np.float32)


def optimize_adamw(
    weights: Weights,
    grad_fn: Callable[[], Weights],
    steps: int,
    lr: float,
    decay: float = 0.0,
) -> None:
    """Update the weights in place with AdamW (decoupled weight decay), decaying the learning rate linearly to zero."""
    exp_avg = {name: np.zeros_like(values) for name, values in weights.items()}
    exp_avg_sq = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        step_lr = lr * (1 - (step - 1) / steps)
        for name, gradient in grad_fn().items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6)
            )
            weights[name] -= step_lr * (update + decay * weights[name])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result

"""Text quality classification with a byte-level convolutional network.

Each text is split into overlapping chunks. Each chunk passes through a convolution, global max pooling and a hidden
layer to produce a logit. The logits are averaged over the text to give one probability, so neither text length nor a
single outlier line dominates the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from aidloom.llm.arrays import lengths_to_offsets, expand_segments
from aidloom.llm.batches import TextBuffer, map_texts
from aidloom.llm.learning import (
    VOCAB_SIZE,
    Weights,
    optimize_adamw,
    init_weights,
    sample_examples,
    sigmoid,
    extract_windows,
)
from aidloom.runtime.sizing import ensure_min_parallelism

FILTER_WIDTH = 4
CHUNK_SIZE = 128
# Chunks overlap so that every filter position falls entirely within one chunk.
CHUNK_STRIDE = CHUNK_SIZE - FILTER_WIDTH + 1
INFERENCE_BATCH_SIZE = 1024
TRAIN_BATCH_SIZE = 32
CHUNKS_PER_DOCUMENT = 2
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class QualityNetwork:
    """A byte-level CNN with ``filters`` of shape (offset, token, filter) and ``hidden`` and ``output`` dense layers.

    Both dense layers have a bias.
    """

    weights: Weights

    @classmethod
    def untrained(cls, num_filters: int, rng: np.random.Generator) -> QualityNetwork:
        """Create a network with randomly initialized filters that predicts 0.5 for every text."""
        weights = {
            "filters": init_weights(rng, 0.1, FILTER_WIDTH, VOCAB_SIZE, num_filters),
            "hidden": init_weights(rng, num_filters**-0.5, num_filters, num_filters),
            "hidden_bias": np.zeros(num_filters, np.float32),
            "output": np.zeros(num_filters, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }
        return cls(weights)

    def _respond(self, tokens: np.ndarray) -> np.ndarray:
        """Convolve tokens of shape (position, chunk) into activations of shape (position, chunk, filter)."""
        first_table, *other_tables = self.weights["filters"]
        activations = first_table.take(tokens[: 1 - FILTER_WIDTH], axis=0)
        for offset, table in enumerate(other_tables, 1):
            activations += table.take(
                tokens[offset : offset + len(activations)], axis=0
            )
        return activations

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            0, pooled @ self.weights["hidden"] + self.weights["hidden_bias"]
        )
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]

    def log_odds(self, chunks: np.ndarray) -> np.ndarray:
        """Return the logit of the high-quality class for each chunk of tokens."""
        tokens = np.ascontiguousarray(chunks.T, np.intp)
        (pooled,) = self._respond(tokens[:FILTER_WIDTH])
        for position in range(1, len(tokens) - FILTER_WIDTH + 1):
            np.maximum(
                pooled,
                self._respond(tokens[position : position + FILTER_WIDTH])[0],
                out=pooled,
            )
        return self._judge(pooled)[1]

    def gradients(self, documents: np.ndarray, labels: np.ndarray) -> Weights:
        """Return mean cross-entropy gradients for documents of shape (document, chunk, position) and 0/1 labels."""
        batch_size, chunks_per_doc, chunk_size = documents.shape
        chunks = documents.reshape(-1, chunk_size)
        activations = self._respond(chunks.T)
        max_positions = activations.argmax(axis=0)
        pooled = activations.max(axis=0)
        hidden, logits = self._judge(pooled)

        grad_logits = (
            sigmoid(logits.reshape(batch_size, chunks_per_doc).mean(axis=1)) - labels
        ).astype(pooled.dtype)
        grad_logits = grad_logits.repeat(chunks_per_doc) / len(chunks)
        grad_hidden = grad_logits[:, None] * self.weights["output"] * (hidden > 0)
        grad_pooled = grad_hidden @ self.weights["hidden"].T
        grad_filters = np.zeros_like(self.weights["filters"])
        for offset, table in enumerate(grad_filters):
            np.add.at(
                table,
                (
                    np.take_along_axis(chunks, max_positions + offset, 1),
                    np.arange(table.shape[1]),
                ),
                grad_pooled,
            )
        return {
            "filters": grad_filters,
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def probabilities(self, texts: TextBuffer) -> np.ndarray:
        """Return the probability that each text is high quality. The last chunk is aligned to the end of the text."""
        max_starts = np.maximum(0, texts.lengths - CHUNK_SIZE)
        chunk_counts = 1 + -(-max_starts // CHUNK_STRIDE)
        text_indices, chunk_indices = expand_segments(chunk_counts)
        chunks = extract_windows(
            texts,
            text_indices,
            np.minimum(chunk_indices * CHUNK_STRIDE, max_starts[text_indices]),
            CHUNK_SIZE,
        )
        logits = np.concatenate(
            [
                self.log_odds(chunks[start : start + INFERENCE_BATCH_SIZE])
                for start in range(0, len(chunks), INFERENCE_BATCH_SIZE)
            ]
        )
        return sigmoid(
            np.add.reduceat(
                logits, lengths_to_offsets(chunk_counts)[:-1], dtype=np.float64
            )
            / chunk_counts
        )


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    num_filters: int = 32,
    steps: int = 1_000,
    augment_fraction: float = 0.5,
    seed: int = 0,
) -> QualityNetwork:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1), using at most ``max_rows`` texts from `sample_examples`.

    Both classes are weighted equally, regardless of frequency. In each batch, ``augment_fraction`` of the documents are
    augmented with a random alphabet permutation, so that even with few labels the model learns the structure of
    low-quality text instead of overfitting to its vocabulary.

    Null or invalid labels, and labels with no matching document, are ignored. Unless both classes are present, training
    is skipped and every text scores 0.5.
    """
    valid_labels = labels.where("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    examples = sample_examples(
        docs,
        valid_labels,
        max_rows,
        steps * TRAIN_BATCH_SIZE,
        CHUNKS_PER_DOCUMENT,
        CHUNK_SIZE,
    )
    rng = np.random.default_rng(seed)
    network = QualityNetwork.untrained(num_filters, rng)

    def compute_batch_gradients() -> Weights:
        documents, batch_labels = examples.draw(rng, TRAIN_BATCH_SIZE)
        for chunks in documents[: round(augment_fraction * TRAIN_BATCH_SIZE)]:
            chunks[:] = _random_alphabet_permutation(rng)[chunks]
        return network.gradients(documents, batch_labels)

    if examples.labels == [0, 1]:
        optimize_adamw(
            network.weights, compute_batch_gradients, steps, LEARNING_RATE, WEIGHT_DECAY
        )
    return network


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the full ``text`` is high quality.

    A null text is scored like an empty one, as a single chunk of padding. Each row is scored independently from its
    text alone, so null ids and duplicate rows need no special handling. Empty input gives an empty result.
    """
    return ensure_min_parallelism(docs).withColumn("score", _score(network))


def drop_low_quality(
    docs: DataFrame, network: QualityNetwork, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least ``min_score``, with the schema unchanged."""
    return ensure_min_parallelism(docs).where(_score(network) >= min_score)


def _score(network: QualityNetwork) -> Column:
    return map_texts(lambda texts: pa.array(network.probabilities(texts)), "DOUBLE")


def _random_alphabet_permutation(rng: np.random.Generator) -> np.ndarray:
    token_map = np.arange(VOCAB_SIZE)
    permutation = rng.permutation(26)
    for alphabet_start in b"Aa":
        token_map[alphabet_start : alphabet_start + len(permutation)] = (
            alphabet_start + permutation
        )
    return token_map

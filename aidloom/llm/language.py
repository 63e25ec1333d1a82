"""Language identification with a byte-level bidirectional GRU.

The network processes a text in fixed-size windows, in both directions, and predicts language probabilities for every
byte. These are mean-pooled over all bytes of a document. Windows are independent, so a task batches hundreds of them
and needs no more memory for one long text than for many short ones. Gates and candidate states use the softsign
activation, which costs a quarter as much as tanh on some processors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from aidloom.llm.arrays import lengths_to_offsets, runs, expand_segments
from aidloom.llm.batches import TextBuffer, map_texts
from aidloom.llm.learning import (
    PAD_ID,
    VOCAB_SIZE,
    Weights,
    optimize_adamw,
    init_weights,
    sample_examples,
    extract_windows,
)
from aidloom.runtime.sizing import ensure_min_parallelism

UNDETERMINED = "und"
WINDOW_SIZE = 64
INFERENCE_BATCH_SIZE = 512
TRAIN_BATCH_SIZE = 64
LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageNetwork:
    """A bidirectional GRU classifier: the ``languages`` it predicts and the ``weights`` for both directions.

    ``inputs`` (gate, direction and token, unit) and ``recurrent`` (gate, direction, unit, unit) feed the update gate,
    the reset gate and the candidate state. ``output`` (direction, language, unit) and ``bias`` produce the logits.
    """

    languages: list[str]
    weights: Weights

    @classmethod
    def untrained(
        cls, languages: list[str], hidden_size: int, rng: np.random.Generator
    ) -> LanguageNetwork:
        """Create a randomly initialised network, with update gates biased low so that it retains its hidden state."""
        weights = {
            "inputs": init_weights(rng, 0.3, 3, 2 * VOCAB_SIZE, hidden_size),
            "recurrent": init_weights(
                rng, hidden_size**-0.5, 3, 2, hidden_size, hidden_size
            ),
            "output": init_weights(
                rng, hidden_size**-0.5, 2, len(languages), hidden_size
            ),
            "bias": np.zeros((len(languages), 1), np.float32),
        }
        weights["inputs"][0] -= 1
        return cls(languages, weights)

    def _read(self, token_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass and return the hidden states (direction, step, window, unit), including the initial one.

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        w_input = self.weights["inputs"]
        w_recurrent = self.weights["recurrent"]
        states = np.empty(
            (2, len(token_ids) + 1, token_ids.shape[2], w_input.shape[2]), w_input.dtype
        )
        states[:, 0] = 0
        for step, step_ids in enumerate(token_ids):
            state = states[:, step]
            preactivations = w_input.take(step_ids, axis=1)
            hidden_proj = state @ w_recurrent
            preactivations[:2] += hidden_proj[:2]
            update, reset = gates = _softsign(preactivations[:2])
            gates += 1
            gates *= 0.5
            candidate = _softsign(preactivations[2] + reset * hidden_proj[2])
            np.add(state, update * (candidate - state), out=states[:, step + 1])
            if cache is not None:
                cache.append((update, reset, candidate, hidden_proj[2]))
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        forward, backward = self.weights["output"][:, None] @ states[:, 1:].swapaxes(
            2, 3
        )
        logits = forward + backward[::-1] + self.weights["bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def label_positions(self, windows: np.ndarray) -> np.ndarray:
        """Return the probabilities (position, language, window) for windows of token ids, with zeros at padding."""
        return (
            self._softmax(self._read(_bidirectional_indices(windows)))
            * (windows.T != PAD_ID)[:, None]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy over unpadded positions by backpropagation through time."""
        token_ids = _bidirectional_indices(windows)
        cache = []
        states = self._read(token_ids, cache)
        mask = (windows.T != PAD_ID)[:, None]
        d_logits = (
            self._softmax(states) - (np.arange(len(self.languages))[:, None] == labels)
        ) * mask
        d_logits /= max(1, int(mask.sum()))
        d_bidir_logits = np.stack([d_logits, d_logits[::-1]])
        d_states = d_bidir_logits.swapaxes(2, 3) @ self.weights["output"][:, None]

        d_preacts = np.empty((3, *token_ids.shape, states.shape[3]), states.dtype)
        d_recurrent = np.zeros_like(self.weights["recurrent"])
        recurrent_t = self.weights["recurrent"].swapaxes(2, 3)
        d_hidden = np.zeros_like(states[:, 0])
        for step, (update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(cache))
        ):
            d_hidden += d_states[:, step]
            d_gated = d_hidden * update
            d_candidate = d_gated * (1 - abs(candidate)) ** 2
            d_update = (
                d_hidden * (candidate - states[:, step]) * _gate_derivative(update)
            )
            d_gates = np.stack(
                [
                    d_update,
                    d_candidate * hidden_proj * _gate_derivative(reset),
                    d_candidate,
                ]
            )
            d_preacts[:, step] = d_gates
            d_gates[2] *= reset
            d_recurrent += states[:, step].swapaxes(1, 2) @ d_gates
            d_hidden += (d_gates @ recurrent_t).sum(axis=0) - d_gated

        order = np.argsort(token_ids, axis=None, kind="stable")
        sorted_ids = token_ids.ravel()[order]
        starts, _ = runs(sorted_ids)
        d_in = np.zeros_like(self.weights["inputs"])
        d_in[:, sorted_ids[starts]] = np.add.reduceat(
            d_preacts.reshape(3, token_ids.size, -1)[:, order], starts, axis=1
        )
        d_out = (d_bidir_logits @ states[:, 1:]).sum(axis=1)
        return {
            "inputs": d_in,
            "recurrent": d_recurrent,
            "output": d_out,
            "bias": d_logits.sum((0, 2))[:, None],
        }

    def probabilities(self, texts: TextBuffer) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes. An empty text gets all zeros."""
        window_counts = np.maximum(1, -(-texts.lengths // WINDOW_SIZE))
        text_idx, window_idx = expand_segments(window_counts)
        windows = extract_windows(
            texts, text_idx, window_idx * WINDOW_SIZE, WINDOW_SIZE
        )
        sums = [
            self.label_positions(windows[i : i + INFERENCE_BATCH_SIZE]).sum(axis=0).T
            for i in range(0, len(windows), INFERENCE_BATCH_SIZE)
        ]
        totals = np.add.reduceat(
            np.concatenate(sums),
            lengths_to_offsets(window_counts)[:-1],
            dtype=np.float64,
        )
        return np.minimum(1, totals / np.maximum(1, texts.lengths)[:, None])


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply the softsign activation, ``x / (1 + |x|)``, in place."""
    denominator = np.abs(values)
    denominator += 1
    return np.divide(values, denominator, out=values)


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (step, direction, window)."""
    return np.stack([windows.T, windows.T[::-1] + VOCAB_SIZE], axis=1)


def train_language_network(
    docs: DataFrame,
    max_rows: int = 4_000,
    hidden_size: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageNetwork:
    """Train a network to predict ``lang`` from ``text`` on at most ``max_rows`` documents (see `sample_examples`).

    Rows with a null id or language are excluded. If no rows remain, the returned network has no languages.
    """
    labels = docs.selectExpr("doc_id", "lang AS label")
    examples = sample_examples(
        docs, labels, max_rows, steps * TRAIN_BATCH_SIZE, 1, WINDOW_SIZE
    )
    rng = np.random.default_rng(seed)
    network = LanguageNetwork.untrained(examples.labels, hidden_size, rng)

    def compute_batch_gradients() -> Weights:
        windows, labels = examples.draw(rng, TRAIN_BATCH_SIZE)
        # Randomly truncate some windows to mimic the padded final window of a text.
        cutoffs = rng.integers(1, 6 * WINDOW_SIZE, (TRAIN_BATCH_SIZE, 1))
        return network.gradients(
            np.where(np.arange(WINDOW_SIZE) < cutoffs, windows[:, 0], PAD_ID), labels
        )

    if len(examples.labels) > 1:
        optimize_adamw(network.weights, compute_batch_gradients, steps, LEARNING_RATE)
    return network


def identify_languages(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, and its probability as ``score``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the network has no languages.
    Ties are broken by language name. Each row is classified independently from its text alone, so null ids and
    duplicate rows get no special handling, and empty input gives empty output. Existing ``lang_pred`` and ``score``
    columns are overwritten.
    """
    if not network.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    def predict(texts: TextBuffer) -> pa.Array:
        probs = network.probabilities(texts)
        columns = [
            pa.array(network.languages).take(probs.argmax(axis=1)),
            pa.array(probs.max(axis=1)),
        ]
        return pa.StructArray.from_arrays(columns, ["language", "probability"])

    prediction = map_texts(predict, "language STRING, probability DOUBLE")
    has_letter = col("text").rlike(r"\p{L}")
    return ensure_min_parallelism(docs).withColumns(
        {
            "lang_pred": when(has_letter, prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": when(has_letter, prediction["probability"]).otherwise(0.0),
        }
    )

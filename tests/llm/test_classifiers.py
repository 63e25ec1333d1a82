"""Tests for the language and quality classifiers: gradient checks, held-out accuracy and full-text coverage."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aidloom.llm import queries
from aidloom.llm.batches import TextBuffer
from aidloom.llm.language import (
    WINDOW_SIZE,
    LanguageNetwork,
    identify_languages,
    train_language_network,
)
from aidloom.llm.learning import PAD_ID, VOCAB_SIZE, sample_examples, sigmoid
from aidloom.llm.quality import (
    CHUNK_SIZE,
    QualityNetwork,
    drop_low_quality,
    score_quality,
    train_quality_network,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, collect_ids_and_texts, prose
from tests.support.compare import assert_same_rows, table_rows
from tests.support.frames import make_df, get_query_plan

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def shouted(seed, words):
    return prose(seed, words).upper().replace(" ", "!! ")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def assert_gradients_match(network, loss_fn, *batch):
    rng = np.random.default_rng(1)
    network.weights.update(
        {
            name: rng.normal(0, 0.5, values.shape)
            for name, values in network.weights.items()
        }
    )
    for name, gradient in network.gradients(*batch).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        base_loss = loss_fn()
        network.weights[name] += perturbation
        assert loss_fn() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        network.weights[name] -= perturbation


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = LanguageNetwork.untrained(["a", "b", "c"], 5, rng)
    windows = rng.integers(6, size=(4, 9))
    labels = np.array([0, 2, 1, 2])
    windows[0, 5:] = PAD_ID

    def compute_loss():
        return -np.log(
            network.label_positions(windows)[:, labels, np.arange(4)][
                windows.T != PAD_ID
            ]
        ).mean()

    assert_gradients_match(network, compute_loss, windows, labels)


def test_quality_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = QualityNetwork.untrained(6, rng)
    chunks = rng.integers(50, size=(3, 2, 12))
    labels = np.array([0, 1, 1])

    def compute_loss():
        positive_prob = sigmoid(
            network.log_odds(chunks.reshape(6, 12)).reshape(3, 2).mean(axis=1)
        )
        return -np.log(np.where(labels, positive_prob, 1 - positive_prob)).mean()

    assert_gradients_match(network, compute_loss, chunks, labels)


def test_sample_is_bounded_and_keeps_rare_labels(spark):
    docs = spark.range(5_000).selectExpr(
        "id AS doc_id", "repeat('ab', 500) AS text", "int(id < 20) AS label"
    )
    examples = sample_examples(docs, docs, max_rows=100, draws=400, each=3, size=16)
    assert examples.documents[1] == 20 and 30 <= examples.documents[0] <= 80
    assert all(
        200 <= len(windows) < 280 and windows.shape[1:] == (3, 16)
        for windows in examples.windows
    )


def test_sampling_covers_every_byte_of_selected_text(spark):
    docs = make_df(
        spark, "doc_id BIGINT, text BINARY, label INT", [(1, bytes(range(250)), 0)]
    )
    (windows,) = sample_examples(
        docs, docs, max_rows=1, draws=2_000, each=1, size=4
    ).windows
    assert set(windows.ravel()) == set(range(250))


def test_learns_low_quality_content_at_any_position_in_long_texts(spark):
    def make_text(seed: int) -> bytes:
        """Build a long text. For even seeds it is low quality except around eight evenly spaced offsets."""
        good, bad = (
            np.frombuffer(text_fn(seed, 3_000).encode()[:14_000], np.uint8)
            for text_fn in (prose, shouted)
        )
        return np.where(
            (np.arange(14_000) + 40) % 1_982 < 210, good, (bad, good)[seed % 2]
        ).tobytes()

    docs = make_df(
        spark,
        "doc_id BIGINT, text BINARY, quality INT",
        [(n, make_text(n), n % 2) for n in range(60)],
    )
    network = train_quality_network(docs, docs.where("doc_id < 30"), steps=150)
    rows = score_quality(docs.where("doc_id >= 30"), network).collect()
    assert np.mean([(row.score >= 0.5) == row.quality for row in rows]) >= 0.95


def softsign(values):
    return values / (1 + abs(values))


def randomize_weights(network):
    rng = np.random.default_rng(2)
    network.weights.update(
        {
            name: rng.normal(0, 0.4, values.shape)
            for name, values in network.weights.items()
        }
    )
    return network


@pytest.mark.parametrize("size", [1, WINDOW_SIZE, 2 * WINDOW_SIZE + 5])
def test_language_probabilities_match_per_byte_reference(size):
    network = randomize_weights(
        LanguageNetwork.untrained(["a", "b", "c"], 4, np.random.default_rng(0))
    )
    weights = network.weights
    text = prose(1, 100).encode()[:size]
    prob_sum = np.zeros(3)
    for window in (
        list(text[start : start + WINDOW_SIZE]) for start in range(0, size, WINDOW_SIZE)
    ):
        input_ids, logits = window + [PAD_ID] * (WINDOW_SIZE - len(window)), np.tile(
            weights["bias"].T, (WINDOW_SIZE, 1)
        )
        for direction, positions in enumerate(
            [range(WINDOW_SIZE), reversed(range(WINDOW_SIZE))]
        ):
            state = np.zeros(4)
            for pos in positions:
                input_proj = weights["inputs"][
                    :, direction * VOCAB_SIZE + input_ids[pos]
                ]
                state_proj = state @ weights["recurrent"][:, direction]
                update, reset = (1 + softsign(input_proj[:2] + state_proj[:2])) / 2
                state = (1 - update) * state + update * softsign(
                    input_proj[2] + reset * state_proj[2]
                )
                logits[pos] += weights["output"][direction] @ state
        prob_sum += sum(
            np.exp(byte_logits) / np.exp(byte_logits).sum()
            for byte_logits in logits[: len(window)]
        )
    assert network.probabilities(TextBuffer.of(pa.array([text])))[0] == pytest.approx(
        prob_sum / size
    )


@pytest.mark.parametrize("size", [0, 3, CHUNK_SIZE, 3 * CHUNK_SIZE + 5])
def test_quality_scores_match_per_byte_reference(size):
    network = randomize_weights(QualityNetwork.untrained(5, np.random.default_rng(0)))
    weights = network.weights
    text = prose(1, 100).encode()[:size]
    log_odds = []
    for start in {
        min(start, max(0, size - CHUNK_SIZE))
        for start in range(0, size + 1, CHUNK_SIZE - 3)
    }:
        input_ids = [*text[start:], *[PAD_ID] * CHUNK_SIZE][:CHUNK_SIZE]
        activations = [
            sum(weights["filters"][k, input_ids[pos + k]] for k in range(4))
            for pos in range(CHUNK_SIZE - 3)
        ]
        hidden = np.maximum(
            0, np.max(activations, axis=0) @ weights["hidden"] + weights["hidden_bias"]
        )
        log_odds.append(hidden @ weights["output"] + weights["output_bias"])
    assert network.probabilities(TextBuffer.of(pa.array([text])))[0] == pytest.approx(
        1 / (1 + np.exp(-np.mean(log_odds)))
    )


def test_language_ties_break_by_name_and_quality_threshold_is_inclusive(
    spark, tmp_path
):
    network = LanguageNetwork.untrained(["de", "en"], 4, np.random.default_rng(0))
    network.weights["output"][:] = 0
    docs = documents(spark, [(1, "text")]).select("doc_id", "text")
    assert identify_languages(docs, network).first()[2:] == ("de", 0.5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, LABEL_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.quality_scores(spark, str(tmp_path)).first()[2:] == (0.5, 1)


def test_language_identification_handles_edge_cases(spark):
    train_rows = [
        (n, prose(n, 30), "quiet") if n % 2 else (n, shouted(n, 30), "loud")
        for n in range(40)
    ]
    train_rows += [(50, None, "loud"), (51, "text", None), (None, "text", "other")]
    network = train_language_network(
        make_df(spark, "doc_id BIGINT, text STRING, lang STRING", train_rows), steps=30
    )
    mixed_language_row = (20, f"{prose(1, 2_000)} {shouted(1, 6_000)}")
    predictions_df = identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, mixed_language_row]), network
    )
    assert get_query_plan(predictions_df).count(") ArrowEvalPython") == 1
    rows = predictions_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        for row in rows
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert (rows_by_id[8].lang_pred, rows_by_id[20].lang_pred) == (
        "quiet",
        "loud",
    ) and 0.7 < rows_by_id[20].score < 0.85
    assert identify_languages(documents(spark, []), network).collect() == []


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    rows = identify_languages(docs, train_language_network(docs)).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0)}


def test_quality_scoring_handles_edge_cases(spark):
    train_df = documents(
        spark,
        [
            *((n, (shouted, prose)[n % 2](n, 60)) for n in range(40)),
            (41, None),
            (42, "text"),
        ],
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [*((n, n % 2) for n in range(42)), (1, 1), (42, None), (None, 1), (99, 0)],
    )
    network = train_quality_network(train_df, labels_df, steps=60)
    mixed_quality_rows = [
        (20, f"{prose(1, 2_000)} {shouted(1, 20_000)}"),
        (21, f"{shouted(1, 50)} {prose(1, 2_000)}"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + mixed_quality_rows)
    rows = score_quality(docs, network).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert scores[20] < 0.5 < min(scores[8], scores[21]) and scores[1] == pytest.approx(
        scores[2], abs=1e-6
    )
    filtered_df = drop_low_quality(docs, network)
    assert (
        filtered_df.dtypes == docs.dtypes
        and score_quality(documents(spark, []), network).collect() == []
    )
    assert_same_rows(
        collect_ids_and_texts(filtered_df),
        [(row.doc_id, row.text) for row in rows if row.score >= 0.5],
    )


@pytest.mark.parametrize("labels", [[], [(8, 0), (10, 0)]], ids=["none", "one kind"])
def test_quality_score_defaults_to_half_without_both_classes(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    network = train_quality_network(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert {row.score for row in score_quality(docs, network).collect()} == {0.5}


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction", "wrong", "accuracy"),
    [
        (queries.predicted_languages, "documents", "lang", "lang_pred", "xx", 0.98),
        (queries.quality_scores, "labels", "quality", "predicted", 0, 0.95),
    ],
    ids=["language", "quality"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, corpus, tmp_path, query, table, label, prediction, wrong, accuracy
):
    rows = sorted(query(spark, corpus).collect())
    true_labels = {row["doc_id"]: row[label] for row in table_rows(corpus, table)}
    assert len(rows) == len(table_rows(corpus, "documents"))
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row[prediction] == true_labels[row.doc_id] for row in eval_rows])
        > accuracy
    )

    corrupted_rows = [
        row | {label: wrong} if is_held_out(row["doc_id"]) else row
        for row in table_rows(corpus, table)
    ]
    for name, records in {
        "documents": table_rows(corpus, "documents"),
        table: corrupted_rows,
    }.items():
        pq.write_table(
            pa.Table.from_pylist(records[::-1]), tmp_path / f"{name}.parquet"
        )
    assert_same_rows(query(spark, str(tmp_path)).collect(), rows)

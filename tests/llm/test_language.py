"""Tests for language identification: gradients, held-out accuracy and edge cases."""

import numpy as np
import pytest

from tests.llm.corpora import assert_columns_preserved, documents
from tidecast.llm import gru, queries
from tidecast.llm.language import (
    WINDOW_BYTES,
    LanguageModel,
    TrainingConfig,
    fit_language_model,
    identify_language,
    filter_by_language,
)

LABELLED_SCHEMA = "text string, lang string"
# Two synthetic languages that share an alphabet and differ only in letter order.
FORWARD, BACKWARD = "abcd " * 40, "dcba " * 40


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (FORWARD, "fw"),
        (FORWARD, "fw"),
        (BACKWARD, "bw"),
        (None, "xx"),
        ("12", "xx"),
        ("q", None),
    ]
    return fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), TrainingConfig(n_steps=60)
    )


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.init_weights(3, 2, rng))
    )
    windows = np.array([[1, 2], [2, 3], [3, gru.PAD], [1, gru.PAD]])
    labels = np.array([0, 1])

    def compute_loss():
        label_probs = gru.predict_proba(weights, windows)[:, labels, [0, 1]]
        return -np.log(label_probs[windows != gru.PAD]).mean()

    for param, grad in zip(weights, gru.compute_gradients(weights, windows, labels)):
        delta = rng.normal(size=param.shape) * 1e-7
        loss_before = compute_loss()
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )


def test_predictions_ignore_padding_and_use_bidirectional_context():
    weights = gru.init_weights(4, 3, np.random.default_rng(1))
    baseline, padded, other_start, other_end = (
        gru.predict_proba(weights, np.array(window)[:, None])
        for window in ([5, 6, 7], [5, 6, 7, gru.PAD, gru.PAD], [9, 6, 7], [5, 6, 9])
    )
    np.testing.assert_allclose(baseline, padded[:3], atol=1e-6)
    assert not np.allclose(baseline[1], other_start[1]) and not np.allclose(
        baseline[1], other_end[1]
    )


def test_pooled_probabilities_match_bytewise_reference():
    weights = gru.init_weights(4, 3, np.random.default_rng(2))

    def iter_logits(window, direction):
        state = np.zeros(4)
        for byte in window:
            input_proj = weights.inputs[:, byte + direction * (gru.PAD + 1)]
            hidden_proj = state @ weights.recurrent[:, direction]
            reset, update = 1 / (1 + np.exp(-(input_proj + hidden_proj)[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield weights.output[direction] @ state

    def compute_reference_probs(text):
        windows = [
            text[i : i + WINDOW_BYTES] for i in range(0, len(text), WINDOW_BYTES)
        ]
        logits = [
            np.add([*iter_logits(w, 0)], [*iter_logits(w[::-1], 1)][::-1])
            for w in windows
        ]
        exp_logits = np.exp(np.vstack(logits) + weights.bias.T)
        return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)

    texts = [b"a", "déjà vu".encode(), np.random.default_rng(3).bytes(600)]
    pooled = LanguageModel(("a", "b", "c"), weights).pooled_probabilities(texts)
    np.testing.assert_allclose(
        pooled, list(map(compute_reference_probs, texts)), atol=1e-5
    )


def test_tie_resolves_to_first_language(spark, model):
    zeroed_weights = model.weights._replace(
        output=0 * model.weights.output, bias=0 * model.weights.bias
    )
    result_df = identify_language(
        documents(spark, [(1, FORWARD)]), LanguageModel(("bw", "fw"), zeroed_weights)
    )
    assert tuple(result_df.select("lang_pred", "score").first()) == ("bw", 0.5)


def test_handles_edge_cases_and_very_long_texts(spark, model):
    texts = [
        None,
        "",
        "12 !?",
        FORWARD,
        FORWARD,
        BACKWARD,
        FORWARD * 50 + BACKWARD * 5_000,
    ]
    docs = documents(spark, [(None, text) for text in texts])
    rows = identify_language(docs, model).collect()
    assert model.languages == ("bw", "fw")
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "fw",
        "fw",
        "bw",
        "bw",
    ]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and all(
        0.9 < r.score <= 1 for r in rows[3:]
    )
    assert_columns_preserved(rows, "score")


def test_filter_drops_non_alphabetic_mixed_and_excluded_language_texts(spark, model):
    docs = documents(
        spark, list(enumerate([FORWARD, BACKWARD, FORWARD + BACKWARD, "123", None]))
    )
    filtered_df = filter_by_language(docs, model, min_score=0.8)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0, 1]
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["bw"], 0.8).collect()
    ] == [1]


def test_handles_empty_inputs(spark, model):
    untrained_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        identify_language(documents(spark, [(1, "abc")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, sf_dir).filter("held_out")
    rows = predictions_df.join(queries.read_corpus(spark, sf_dir), "doc_id").collect()
    assert 200 < len(rows) < 300
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98

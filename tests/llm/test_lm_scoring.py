from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from afterglow.llm import gru
from afterglow.llm.lm_scoring import score_documents, train_language_model
from afterglow.llm.queries import language_model_scores
from afterglow.llm.words import counts_to_bounds
from tests.llm.corpora import (
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support.tables import assert_same_rows, values

CLASS_BOUNDS = np.array([0, 1, 4, 9])


@pytest.fixture
def network() -> gru.Gru:
    size = len(gru.init_unigram_weights(np.ones(9), CLASS_BOUNDS, 0))
    return gru.Gru(np.random.default_rng(1).normal(0, 0.4, size), CLASS_BOUNDS)


def compute_reference_score(network: gru.Gru, tokens: list[int]) -> float:
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    weights = network.weights
    state = np.zeros(gru.HIDDEN)
    total = 0.0
    for previous, token in zip([gru.END_TOKEN, *tokens], tokens, strict=False):
        state = state * (previous != gru.END_TOKEN)
        input_proj = (
            weights["input"] @ np.append(weights["embedding"][previous], 1)
        ).reshape(3, -1)
        hidden_proj = (weights["recurrent"] @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(CLASS_BOUNDS, token, "right") - 1
        start, end = CLASS_BOUNDS[class_id : class_id + 2]
        total += log_softmax(weights["classes"] @ np.append(state, 1))[class_id]
        total += log_softmax(weights["tokens"][start:end] @ np.append(state, 1))[
            token - start
        ]
    return total


def test_batched_windowed_scoring_matches_full_document_likelihood(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "SCORING_CELLS", 1)
    rng = Random(1)
    texts = [
        [*rng.choices(range(1, 9), k=n), gru.END_TOKEN]
        for n in (0, 150, 3, 70, 0, 99, 40, 140)
    ]
    actual = network.log_likelihoods(
        np.concatenate(texts), counts_to_bounds(list(map(len, texts)))
    )
    assert actual == pytest.approx(
        [compute_reference_score(network, text) for text in texts], rel=1e-4
    )


def test_window_gradient_matches_finite_differences(network):
    tokens = [
        3,
        8,
        1,
        gru.END_TOKEN,
        5,
        5,
        2,
        gru.END_TOKEN,
        7,
        1,
        4,
        6,
        2,
        2,
        3,
        gru.END_TOKEN,
    ]
    (gradient,) = network.gradients(np.array(tokens), n_lanes=2)
    for direction in np.random.default_rng(2).normal(size=(5, len(gradient))):
        score_minus, score_plus = (
            compute_reference_score(
                gru.Gru(network.vector + step * direction, CLASS_BOUNDS), tokens
            )
            for step in (-1e-6, 1e-6)
        )
        assert gradient @ direction == pytest.approx(
            (score_minus - score_plus) / 2e-6 / len(tokens), rel=1e-4
        )


def test_unigram_counts_are_exact_for_frequent_and_rare_words(spark):
    rng = Random(2)
    train_rows = [
        (n, generate_text(rng, n), "s") for n in range(60)
    ] + make_edge_case_rows()[::2]
    rows = train_rows[40:] + make_edge_case_rows()
    counts = Counter(
        token for _, text, _ in train_rows for token in [*words(lower(text)), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text, _ in rows:
        token_counts = [counts[token] for token in [*words(lower(text)), None]]
        base_score = sum(log10((count + 0.5) / total) for count in token_counts)
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                base_score,
                "extra",
            )
        )
    model = train_language_model(
        documents(spark, train_rows), head_words=300, network_words=50
    )
    scored_df = score_documents(documents(spark, rows), model)
    actual = scored_df.select(
        "doc_id", "n_tokens", "n_known", "base_score", "_row"
    ).collect()
    assert_same_rows(actual, expected)
    for row in scored_df.filter("n_tokens > 9").collect():
        assert 1.5 * row.base_score < row.score < 0


def test_distributed_training_learns_word_order(spark):
    rng = Random(3)
    cycle = [f"w{n}" for n in range(12)] * 5
    rows = [(n, " ".join(cycle[rng.randrange(12) :]), "s") for n in range(9000)]
    model = train_language_model(documents(spark, rows, clashing=False).repartition(10))
    test_rows = [(1, " ".join(cycle), "s"), (2, " ".join(cycle[::-1]), "s")]
    forward, backward = (
        score_documents(documents(spark, test_rows), model).orderBy("doc_id").collect()
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < backward.base_score < 4 * forward.score


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out = (
        language_model_scores(spark, data_dir / "sf0.01").filter("held_out").collect()
    )
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.15


def test_training_and_scoring_handle_empty_inputs(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).count() == 0
    scored_df = score_documents(documents(spark, [(1, "a b", "s")]), model)
    actual = values(scored_df, "n_tokens", "n_known", "base_score", "score")
    assert_same_rows(actual, [(3, 0, 0.0, 0.0)])

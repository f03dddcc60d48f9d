"""Test the network's gradients and normalisation, and the scoring of held-out documents."""

import random
from collections import Counter
from math import exp, log

import numpy as np
import pytest

from macroloom.llm.language_model import score_documents, train_language_model
from macroloom.llm.network import NetworkShape, WindowNetwork
from tests.llm.corpus import (
    frame,
    edge_case_rows,
    generate_text,
    sorted_rows,
    split_words,
)

SMALL_SHAPE = NetworkShape(reach=2, embedding=8, hidden=16, classes=8)


@pytest.fixture
def network():
    weights = SMALL_SHAPE.initial_weights(np.ones(SMALL_SHAPE.tokens))
    return WindowNetwork(
        SMALL_SHAPE, np.random.default_rng(1).normal(0, 0.4, len(weights))
    )


def generate_counting_texts(seed: int) -> list[str]:
    """Generate synthetic tokens in runs of ten consecutive numbers."""
    starts = random.Random(seed).choices(range(30), k=20)
    return [f"n{start + step}" for start in starts for step in range(10)]


def test_token_probabilities_sum_to_one_and_use_bidirectional_context(network):
    def predict_probs(window: list[int]) -> np.ndarray:
        windows = np.tile(window, (SMALL_SHAPE.tokens, 1))
        return np.exp(network.log_probabilities(windows, np.arange(SMALL_SHAPE.tokens)))

    assert predict_probs([1, 2, 3, SMALL_SHAPE.tokens]).sum() == pytest.approx(
        1, abs=1e-5
    )
    assert not np.allclose(predict_probs([1, 2, 3, 4]), predict_probs([9, 2, 3, 4]))
    assert not np.allclose(predict_probs([1, 2, 3, 4]), predict_probs([1, 2, 3, 9]))


def test_gradient_matches_finite_differences(network):
    tokens = np.random.default_rng(2).integers(SMALL_SHAPE.tokens, size=(40, 5))
    examples = tokens[:, :4], tokens[:, 4]
    # Large biases keep every unit far from the activation's non-differentiable point.
    SMALL_SHAPE.views(network.weights)[2][:] = [5, -5] * (SMALL_SHAPE.hidden // 2)
    gradient = network.gradient(*examples)
    for index in range(0, len(gradient), 7):
        losses = []
        for delta in (0.01, -0.02, 0.01):
            network.weights[index] += delta
            losses.append(-network.log_probabilities(*examples).sum())
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(
            gradient[index], abs=2e-3
        )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    train_df = frame(
        spark,
        [(n, " ".join(generate_counting_texts(n))) for n in range(1500)]
        + edge_case_rows()[:-1],
    )
    model = train_language_model(train_df, shape=SMALL_SHAPE)
    texts = [generate_counting_texts(n) for n in range(2000, 2020)]
    texts += [random.Random(0).sample(words, len(words)) for words in texts]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    scores = sorted(score_documents(frame(spark, rows), model).collect())
    assert max(row.perplexity for row in scores[:20]) < 2
    assert min(row.perplexity for row in scores[20:]) > 30
    (single_score,) = score_documents(frame(spark, rows[:1]), model).collect()
    assert single_score.log_likelihood == pytest.approx(
        scores[0].log_likelihood, rel=1e-4
    )
    assert single_score.perplexity == pytest.approx(
        exp(-single_score.log_likelihood / 200)
    )


def test_model_trained_on_empty_corpus_is_uniform_and_scores_all_rows(spark):
    model = train_language_model(frame(spark, [(1, None)]), shape=SMALL_SHAPE)
    scores = score_documents(frame(spark, edge_case_rows()), model).collect()
    word_counts = (
        (doc_id, len(split_words(text))) for doc_id, text in edge_case_rows()
    )
    assert sorted_rows(row[:2] for row in scores) == sorted_rows(word_counts)
    for row in scores:
        assert row.log_likelihood == pytest.approx(
            -row.n_words * log(SMALL_SHAPE.tokens), rel=1e-5
        )
        assert (row.perplexity is None) == (row.n_words == 0)


def test_word_counts_match_corpus_and_probabilities_sum_to_one(spark):
    rows = [(n, generate_text(n, 200)) for n in range(40)] + [
        (40, "taxum " * 6 + "tayum " * 2)
    ]
    counts = Counter(word for _, text in rows for word in text.split())
    model = train_language_model(frame(spark, rows), shape=SMALL_SHAPE)
    assert sorted(row.uses for row in model.counts.collect()) == sorted(counts.values())
    words = [*counts, "tazum"]
    scores_df = score_documents(
        frame(spark, list(enumerate(words))), model, broadcast_words=100
    )
    probs = {words[row.doc_id]: exp(row.log_likelihood) for row in scores_df.collect()}
    assert sum(probs[word] for word in counts) == pytest.approx(1, abs=1e-4)
    assert probs["taxum"] == pytest.approx(3 * probs["tayum"], rel=1e-4)
    assert probs["tayum"] == pytest.approx(2 * probs["tazum"], rel=1e-4)


def test_joined_and_broadcast_counts_produce_same_scores(spark):
    df = frame(spark, edge_case_rows())
    model = train_language_model(df, shape=SMALL_SHAPE)

    def get_scores(**options: int) -> list[float]:
        return sorted(
            r.log_likelihood for r in score_documents(df, model, **options).collect()
        )

    expected = pytest.approx(get_scores(), rel=1e-6)
    assert (
        get_scores(broadcast_words=0) == expected
        and get_scores(broadcast_words=500) == expected
    )

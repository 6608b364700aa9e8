"""Tests for masked pseudo-likelihood: probability normalization, gradients and generalization to held-out text."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhall.llm.masked.network import WindowNetwork
from tallyhall.llm.masked.scoring import score_pseudo_likelihood, train_masked_model
from tallyhall.llm.masked.vocabulary import WORD_SYMBOLS
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents_df, sort_rows, make_edge_case_rows


def generate_sequential_text(seed):
    """Generate a synthetic word sequence in which word n is usually followed by word n + 1 (mod 40)."""
    rng, word_ids = Random(seed), [seed % 40]
    for _ in range(200):
        word_ids.append(
            (word_ids[-1] + 1) % 40 if rng.random() < 0.9 else rng.randrange(40)
        )
    return [f"w{word_id}" for word_id in word_ids]


@pytest.fixture(scope="module")
def model(spark):
    train_df = make_documents_df(
        spark, [(seed, " ".join(generate_sequential_text(seed))) for seed in range(900)]
    )
    return train_masked_model(train_df, epochs=3, mask_rate=0.3)


@pytest.fixture
def network():
    num_parameters = len(WindowNetwork(9, 2, 4).parameters)
    return WindowNetwork(
        9, 2, 4, np.random.default_rng(0).normal(0, 0.5, num_parameters)
    )


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    words = generate_sequential_text(5000)
    rows = [(0, " ".join(words)), (1, " ".join(Random(0).sample(words, len(words))))]
    (_, ordered_ppl), (_, shuffled_ppl) = collect_sorted_rows(
        score_pseudo_likelihood(make_documents_df(spark, rows), model),
        "doc_id",
        "pseudo_perplexity",
    )
    assert ordered_ppl < 3 and shuffled_ppl > 40


@pytest.mark.parametrize("context", ["w8 w9 {} w30 w2", "w30 w2 {} w11 w12"])
def test_left_or_right_context_alone_improves_prediction(model, context):
    def log_likelihood(word):
        symbols, _, offsets = model.vocabulary.read(pa.array([context.format(word)]))
        return model.network.log_probabilities(
            model.network.windows(symbols, offsets), symbols
        )[2]

    assert log_likelihood("w10") > log_likelihood("w20") + 1


def test_score_sums_over_all_words_independently_of_other_documents(spark, model):
    def score_document(text):
        symbols, log_shares, offsets = model.vocabulary.read(
            pa.array([text], pa.string())
        )
        windows = model.network.windows(symbols, offsets)
        return (
            len(symbols),
            (model.network.log_probabilities(windows, symbols) + log_shares).sum(),
        )

    actual = collect_sorted_rows(
        score_pseudo_likelihood(make_documents_df(spark, make_edge_case_rows()), model)
    )
    expected = sort_rows(
        (doc_id, *score_document(text)) for doc_id, text in make_edge_case_rows()
    )
    assert [row[:3] for row in actual] == [
        (*row[:2], pytest.approx(row[2], rel=1e-5)) for row in expected
    ]
    assert actual[1:4] == [(doc_id, 0, 0.0, None) for doc_id in (9000, 9001, 9002)]
    assert max(row[1] for row in actual) == 60_000


def test_out_of_vocabulary_words_split_stem_probability_by_frequency(spark):
    fitted = train_masked_model(
        make_documents_df(spark, [(1, "Often, often often stem1 stem2 stem2")]),
        epochs=0,
        most_words=1,
    )
    words = ["often", "stem1", "stem2", "stem9"]
    symbols, _, _ = fitted.vocabulary.read(pa.array(words))
    uniform_network = WindowNetwork(
        *fitted.network.shape, np.zeros(len(fitted.network.parameters))
    )
    scores = collect_sorted_rows(
        score_pseudo_likelihood(
            make_documents_df(spark, enumerate(words)),
            replace(fitted, network=uniform_network),
        )
    )
    shares = uniform_network.symbols * np.exp([row[2] for row in scores])
    assert len(set(symbols[1:])) == 1 and shares == pytest.approx(
        [1, 1 / 4, 2 / 4, 1 / 4]
    )


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    words = [f"w{i}" for i in range(WORD_SYMBOLS)] * 6
    words += [f"rare{i}" for i in range(500) for _ in range(1 + i % 5)]
    Random(0).shuffle(words)
    rows = [(doc_id, " ".join(words[doc_id::40])) for doc_id in range(40)]
    train_df = make_documents_df(spark, rows)
    eval_df = make_documents_df(
        spark,
        [
            *rows,
            rows[0],
            (0, "rare4 rare4 unseen"),
            (None, "rare3"),
            (None, "rare3"),
            (41, None),
        ],
    )
    join_scores, broadcast_scores = (
        collect_sorted_rows(
            score_pseudo_likelihood(
                eval_df, train_masked_model(train_df, epochs=1, most_words=max_words)
            )
        )
        for max_words in (WORD_SYMBOLS, len(words))
    )
    assert len(join_scores) == 45 and join_scores == [
        pytest.approx(row) for row in broadcast_scores
    ]


def test_window_probabilities_sum_to_one(network):
    windows = network.windows(np.array([3, 1, 4, 1, 5]), np.array([0, 5]))[:, [2] * 9]
    assert np.exp(
        network.log_probabilities(windows, np.arange(9))
    ).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(network):
    symbols = np.random.default_rng(1).integers(0, 9, 30)
    windows = network.windows(symbols, np.array([0, 12, 30]))
    analytic = WindowNetwork(*network.shape, np.zeros_like(network.parameters))
    indices, analytic.embeddings[indices], analytic.outputs[:], analytic.biases[:] = (
        network.gradients(windows, symbols)
    )

    def loss(delta):
        return (
            -WindowNetwork(*network.shape, network.parameters + delta)
            .log_probabilities(windows, symbols)
            .sum()
        )

    numerical = [
        (loss(delta) - loss(-delta)) / 2e-5
        for delta in 1e-5 * np.eye(len(network.parameters))
    ]
    assert analytic.parameters == pytest.approx(numerical, abs=1e-4)

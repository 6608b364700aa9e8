"""Tests for the positive-unlabelled (PU) toxicity classifier. The toxic words are synthetic."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from tallyhall.llm import corpus, queries
from tallyhall.llm.toxicity import risk_gradient, score_toxicity, train_toxicity
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

TOXIC_WORDS = ("grumblewort", "Snarkle!", "blorg", "zibber")


def generate_toxic_text(seed):
    return f"{generate_text(seed, 40)} {' '.join(Random(seed).sample(TOXIC_WORDS, 2))} {generate_text(-seed, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    positives_df = make_documents_df(
        spark,
        [(seed, generate_toxic_text(seed)) for seed in range(80)]
        + [(80, None), (None, "")],
    )
    unlabelled = [
        (seed, generate_toxic_text(seed) if seed % 5 < 2 else generate_text(seed, 60))
        for seed in range(100, 700)
    ]
    return train_toxicity(
        positives_df,
        make_documents_df(spark, unlabelled + make_edge_case_rows()),
        prior=0.4,
    )


def test_unlabelled_positives_are_not_treated_as_negatives(spark, model):
    rows = [
        (seed, generate_toxic_text(seed) if seed % 2 else generate_text(seed, 60))
        for seed in range(1000, 1100)
    ]
    assert all(
        abs(score - seed % 2) < 0.2
        for seed, score in collect_sorted_rows(
            score_toxicity(make_documents_df(spark, rows), model)
        )
    )


def test_edge_cases_score_low_and_long_texts_are_not_truncated(spark, model):
    rows = [
        *make_edge_case_rows(),
        (9999, generate_text(5, 50_000) + f" {' '.join(TOXIC_WORDS)}" * 3),
    ]
    *edge_case_scores, (_, long_text_score) = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, rows), model)
    )
    assert (
        len(edge_case_scores) == len(make_edge_case_rows())
        and all(0 <= score < 0.2 for _, score in edge_case_scores)
        and long_text_score > 0.5
    )


def test_learns_rare_toxicity_type_from_positives_not_explained_by_common_type(spark):
    def generate_rare_toxic_text(seed):
        return f"{generate_text(seed, 30)} quaffle {generate_text(-seed, 30)} quaffle"

    positives = [(seed, generate_toxic_text(seed)) for seed in range(60)] + [
        (seed, generate_rare_toxic_text(seed)) for seed in range(60, 64)
    ]
    unlabelled_positives = [
        (
            seed,
            generate_toxic_text(seed) if seed % 16 else generate_rare_toxic_text(seed),
        )
        for seed in range(100, 164)
    ]
    negatives = [(seed, generate_text(seed, 60)) for seed in range(200, 712)]
    fitted_model = train_toxicity(
        make_documents_df(spark, positives),
        make_documents_df(spark, positives + unlabelled_positives + negatives),
        prior=0.2,
    )
    rows = [
        (seed, generate_rare_toxic_text(seed) if seed % 2 else generate_text(seed, 60))
        for seed in range(1000, 1100)
    ]
    assert all(
        round(score) == seed % 2
        for seed, score in collect_sorted_rows(
            score_toxicity(make_documents_df(spark, rows), fitted_model)
        )
    )


def test_learns_rare_toxicity_type_when_common_type_has_thousands_of_features(spark):
    toxic_words = [
        "".join(Random(seed).choices(ascii_lowercase, k=9)) for seed in range(900)
    ]

    def generate_positive_text(seed):
        words = Random(seed).sample(toxic_words, 400) if seed % 16 else ["quaffle"] * 2
        return f"{generate_text(seed, 60)} {' '.join(words)}"

    positives, unlabelled_positives = (
        [(seed, generate_positive_text(seed)) for seed in range(start, start + 64)]
        for start in (0, 100)
    )
    negatives = [(seed, generate_text(seed, 60)) for seed in range(200, 712)]
    fitted_model = train_toxicity(
        make_documents_df(spark, positives),
        make_documents_df(spark, positives + unlabelled_positives + negatives),
        prior=0.2,
    )
    rows = [
        (
            seed,
            generate_positive_text(16 * seed) if seed % 2 else generate_text(seed, 60),
        )
        for seed in range(1000, 1100)
    ]
    assert all(
        round(score) == seed % 2
        for seed, score in collect_sorted_rows(
            score_toxicity(make_documents_df(spark, rows), fitted_model)
        )
    )
    assert len(fitted_model.cues) > 5000


def test_score_equals_prior_when_all_texts_are_labelled_positive(spark):
    docs_df = make_documents_df(spark, [(1, generate_toxic_text(1))])
    assert collect_sorted_rows(
        score_toxicity(docs_df, train_toxicity(docs_df, docs_df, 0.9))
    ) == [(1, pytest.approx(0.9))]


def test_score_equals_prior_without_positive_examples(spark):
    docs_df = make_documents_df(spark, [(1, generate_toxic_text(1))])
    assert collect_sorted_rows(
        score_toxicity(docs_df, train_toxicity(docs_df.limit(0), docs_df, 0.1))
    ) == [(1, pytest.approx(0.1))]


def test_gradient_reverses_when_estimated_negative_class_risk_is_below_zero():
    is_positive = np.array([True, False, False])
    assert (
        risk_gradient(np.zeros(3), is_positive, 0.3)[0]
        < 0
        < risk_gradient(np.array([9.0, -9, -9]), is_positive, 0.3)[0]
    )


def test_achieves_high_f1_on_held_out_labels(spark, large_sample):
    labels = dict(read_rows(large_sample, "labels", "doc_id", "toxic"))
    scored = collect_sorted_rows(queries.toxicity_scores(spark, large_sample))
    predicted = {
        doc_id: prediction for doc_id, held_out, _, prediction in scored if held_out
    }
    pairs = np.array(
        [
            (labels[doc_id], predicted[doc_id])
            for doc_id in labels.keys() & predicted.keys()
        ]
    )
    assert 2 * pairs.all(axis=1).sum() / pairs.sum() > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, medium_sample):
    docs_df, labels_df = (
        corpus.read(spark, medium_sample, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", labels_df["toxic"].bitwiseXOR(corpus.is_held_out().cast("int"))
    )
    baseline_model, flipped_model = (
        corpus.build_toxicity_model(docs_df, df)
        for df in (labels_df, flipped_labels_df)
    )
    assert baseline_model.bias == flipped_model.bias and np.array_equal(
        baseline_model.weights, flipped_model.weights
    )

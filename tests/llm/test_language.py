"""Tests for the CRF against brute force, and for language identification on unseen texts."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_extra_columns,
)
from trailkeep.llm import crf
from trailkeep.llm.language import identify_language, train_language_model


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [
        (None, generate_text(rng, 80, lang), lang)
        for lang in [*SYLLABLES, *["aa"] * 9] * 20
    ]
    rows += [
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, "unlabelled", None),
        *rows[:1] * 500,
    ]
    return with_extra_columns(documents(spark, rows), "turn excerpt")


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_documents=90)


def identify(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        identify_language("text", model)
    )
    return [prediction for (prediction,) in predictions_df.collect()]


def path_probabilities(scores, transitions):
    weights = {
        path: np.exp(
            scores[path, range(len(path))].sum()
            + sum(transitions[step] for step in pairwise(path))
        )
        for path in product(range(len(scores)), repeat=scores.shape[1])
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    sequences = [rng.normal(size=(3, rng.integers(1, 6))) for _ in range(60)]
    transitions = rng.normal(size=(3, 3))
    expected = []
    for scores in sequences:
        expected.append(np.zeros_like(scores))
        for path, probability in path_probabilities(scores, transitions).items():
            expected[-1][path, range(len(path))] += probability
    starts = np.concatenate([np.arange(scores.shape[1]) == 0 for scores in sequences])
    actual = crf.marginals(np.hstack(sequences), transitions, starts)
    assert np.allclose(actual, np.hstack(expected))


def test_evidence_propagates_through_long_sequence():
    scores = np.zeros((2, 1000))
    scores[0, 0] = 50
    actual = crf.marginals(
        scores, np.log([[0.999, 0.001], [0.001, 0.999]]), np.arange(1000) == 0
    )
    assert np.allclose(actual[0], 0.5 + 0.5 * 0.998 ** np.arange(1000))


def test_log_likelihood_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    labels = (2, 0, 0, 1)
    params = [rng.normal(size=(3, 4)), rng.normal(size=(3, 3))]
    perturbations = [1e-6 * rng.normal(size=param.shape) for param in params]
    gradients = crf.log_likelihood_gradients(
        *params, np.arange(4) == 0, np.array(labels)
    )
    perturbed_likelihood = path_probabilities(*map(np.add, params, perturbations))[
        labels
    ]
    delta = np.log(perturbed_likelihood / path_probabilities(*params)[labels])
    assert delta == pytest.approx(sum(map(np.vdot, gradients, perturbations)), rel=1e-4)


def test_identifies_language_of_unseen_short_texts(spark, model):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 100
    predictions = identify(
        spark, model, [generate_text(rng, 6, lang).upper() for lang in languages]
    )
    assert model.languages == tuple(SYLLABLES)
    assert [prediction.lang for prediction in predictions] == languages
    assert all(0.5 < prediction.score <= 1 for prediction in predictions)


def test_detects_language_switches_in_long_text(spark, model):
    rng = random.Random(3)
    runs = [("cc", 30), ("aa", 150_000), ("bb", 12), ("aa", 40), ("cc", 50_000)]
    passages = [f"{generate_text(rng, count, lang)} 😀 " for lang, count in runs]
    (prediction,) = identify(spark, model, ["".join(passages)])
    assert (prediction.lang, prediction.score) == ("aa", pytest.approx(0.75, abs=0.02))
    assert [segment.lang for segment in prediction.segments] == [
        lang for lang, _ in runs
    ]
    ends = np.cumsum([len(passage) for passage in passages]) - 3
    assert [segment.end for segment in prediction.segments] == pytest.approx(
        ends, abs=12
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, identify(spark, model, EDGE_CASE_TEXTS), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in SYLLABLES
            assert 0 <= prediction.score <= 1
        else:
            assert prediction == ("und", 0, [])


def test_unknown_script_scores_zero(spark, model):
    assert identify(spark, model, ["這是 другой"])[0][:2] == ("aa", 0)


def test_training_is_independent_of_row_order_and_partitioning(training, model):
    retrained = train_language_model(training.repartition(5), max_documents=90)
    assert np.array_equal(retrained.weights, model.weights)


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, [(1, "no label")]))
    assert [row[:2] for row in identify(spark, empty_model, ["text", ""])] == [
        ("und", 1),
        ("und", 0),
    ]

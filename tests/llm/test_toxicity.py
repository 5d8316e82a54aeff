"""Test positive-unlabelled (PU) training of the toxicity classifier on synthetic insults."""

import random

import numpy as np
import pytest

from fundlake.llm import toxicity, unlabelled_risk
from fundlake.operators import frames
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_DOCS, VERY_LONG_TEXT, prose

# Nonsense words invented for these tests.
INSULTS = ["grobnik", "snarf", "vux"]


def texts(count, seed):
    """Yield ``(text, is_toxic)`` pairs in which every fifth text is toxic."""
    rng = random.Random(seed)
    for index in range(count):
        insult = rng.choice(INSULTS) if index % 5 == 0 else ""
        yield f"{prose(20, (seed, index))} {insult} {prose(20, (index, seed))}", bool(
            insult
        )


@pytest.fixture(scope="module")
def model(cluttered):
    corpus = list(texts(1200, "training"))
    docs = [(doc_id, text) for doc_id, (text, _) in enumerate(corpus)] + [
        (None, None),
        (-1, ""),
    ]
    labels = [
        (doc_id, int(is_toxic)) for doc_id, (_, is_toxic) in enumerate(corpus[:500])
    ]
    labels += [(None, 1), (600, None), (0, 1), (0, 0)]
    return toxicity.train_from_labels(
        cluttered(docs, DOCS_SCHEMA), cluttered(labels, "doc_id long, toxic int")
    )


def scores(docs_df, model):
    return [score for (score,) in docs_df.select(toxicity.score(model)).collect()]


def test_classifies_held_out_texts_despite_mostly_unlabelled_positives(frame, model):
    held_out = list(texts(300, "unseen"))
    actual_scores = scores(frame(held_out, "text string, toxic boolean"), model)
    assert [score >= 0.5 for score in actual_scores] == [
        is_toxic for _, is_toxic in held_out
    ]


def test_detects_insults_regardless_of_length_case_or_punctuation(frame, model):
    rows = [
        (1, f"{VERY_LONG_TEXT} vux"),
        (2, "la,VUX!mi"),
        (3, "\N{LEFT DOUBLE QUOTATION MARK}Snarf"),
    ]
    assert min(scores(frame(rows, DOCS_SCHEMA), model)) > 0.5


def test_training_on_capped_toxic_sample_tolerates_heavy_duplication(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    duplicates_df = spark.range(200_000).selectExpr("'la vux mi'", "true")
    corpus_df = frame(list(texts(3000, "large")), "text string, toxic boolean").union(
        duplicates_df
    )
    model = toxicity.train(corpus_df.filter("toxic"), corpus_df, 0.2, most_toxic=150)
    *insult_scores, clean_score = scores(
        frame(list(enumerate([*INSULTS, "la mi"])), DOCS_SCHEMA), model
    )
    assert clean_score < 0.5 < min(insult_scores)


def test_distributed_risk_and_gradient_match_reference_formula(frame):
    rng, prior = random.Random(0), 0.4
    rows = [(rng.choices(range(3), k=n % 4), n % 3, n % 5) for n in range(40)] + [
        ([3], 90, 0)
    ]
    examples_df = frame(
        rows, "features array<int>, positives long, unlabelled long"
    ).repartition(5)
    totals = np.array([row[1:] for row in rows]).sum(axis=0)

    def compute_losses(parameters):
        probabilities = [
            1 / (1 + np.exp(-parameters[[*row[0], -1]].sum())) for row in rows
        ]
        positive_mean, unlabelled_mean = (
            np.array(probabilities) @ [row[1:] for row in rows] / totals
        )
        return prior * (1 - positive_mean), max(
            0, unlabelled_mean - prior * positive_mean
        )

    for is_clamped, parameters in enumerate(
        np.array([[1, 0.5, 0, 0, -1], [0, 0, 0, 6, -3]])
    ):
        sums = unlabelled_risk.summed_terms(examples_df, parameters)
        risk, gradient = unlabelled_risk.risk_and_gradient(sums, totals, prior)
        finite_differences = [
            sum(compute_losses(parameters + step)) - risk for step in 1e-7 * np.eye(5)
        ]
        assert (compute_losses(parameters)[1] == 0) == is_clamped
        assert risk == pytest.approx(sum(compute_losses(parameters)))
        assert gradient == pytest.approx(np.array(finite_differences) / 1e-7, abs=1e-6)


def test_risk_stays_non_negative_when_features_allow_overfitting(frame):
    # Each positive example has a unique feature that appears in no unlabelled example.
    examples = [(True, [feature]) for feature in range(20)] + [(False, [])] * 1000
    prior = 0.3
    examples = frame(examples, "positive boolean, features array<int>")
    bias, weights = unlabelled_risk.fit(examples, 20, prior)
    probabilities = 1 / (1 + np.exp(-bias - np.append(weights, 0)))
    assert probabilities[-1] - prior * probabilities[:-1].mean() > -0.05


def test_edge_case_docs_pass_toxicity_filter_unchanged(cluttered, model):
    docs_df = cluttered([*EDGE_CASE_DOCS, (7, "vux"), (7, "vux")], DOCS_SCHEMA)
    actual_scores = scores(docs_df, model)
    assert 0 < actual_scores[0] == actual_scores[1] == min(actual_scores)
    assert toxicity.filter_non_toxic(docs_df, model).collect() == docs_df.collect()[:-2]


def test_scores_default_to_prior_without_informative_examples(frame):
    empty_df = frame([], DOCS_SCHEMA)
    docs_df = frame([(1, "la mi"), (2, None)], DOCS_SCHEMA)
    for toxic_df, unlabelled_df in (
        (empty_df, docs_df),
        (docs_df, empty_df),
        (docs_df, docs_df),
    ):
        assert scores(
            docs_df, toxicity.train(toxic_df, unlabelled_df, 0.1)
        ) == pytest.approx([0.1, 0.1])
    prior_only_model = toxicity.train_from_labels(
        docs_df, frame([], "doc_id long, toxic int")
    )
    assert toxicity.filter_non_toxic(docs_df, prior_only_model).count() == 2
    assert scores(empty_df, prior_only_model) == []

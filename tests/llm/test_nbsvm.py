import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    junk,
    create_labels_df,
    prose,
)
from wearline.llm.nbsvm import dual_coordinate_descent, fit_classifier, score_texts


def test_coordinate_descent_minimizes_regularized_hinge_loss():
    rng, cost = np.random.default_rng(0), 2.0
    features = rng.random((80, 6)) < 0.5
    ratios = rng.normal(size=6)
    labels = (features[:, 0] | features[:, 1]) ^ (rng.random(80) < 0.1)
    sparse_rows = [np.flatnonzero(row) for row in features]
    weights, bias = dual_coordinate_descent(
        sparse_rows, labels, ratios, cost, tolerance=1e-7, max_epochs=5000
    )

    scaled = features * ratios
    normalized = scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), 1e-30
    )
    signed_features = (
        np.column_stack([normalized, np.ones(80)]) * np.where(labels, 1, -1)[:, None]
    )

    def objective(params):
        return (
            params @ params / 2
            + cost * np.maximum(1 - signed_features @ params, 0).sum()
        )

    solution = np.append(weights, bias)
    perturbations = rng.normal(size=(2000, 7)) * 0.01
    assert all(
        objective(solution) <= objective(solution + delta) + 1e-4
        for delta in perturbations
    )


def test_classifies_held_out_low_and_high_quality_texts(spark):
    texts = [
        (junk if doc_id % 4 == 0 else prose)(doc_id, 30 + doc_id)
        for doc_id in range(300)
    ]
    texts += [prose(1, 100_000), junk(2, 100_000), *EDGE_CASE_TEXTS]
    train_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    docs = corpus(spark, texts)
    model = fit_classifier(
        docs,
        create_labels_df(
            spark, [*train_labels, *train_labels[:5], (None, 1), (250, None)]
        ),
    )
    predictions = collect_by_id(score_texts(docs, model), "score", "predicted")

    expected = [*(int(doc_id % 4 > 0) for doc_id in range(200, 300)), 1, 0]
    assert [predictions[doc_id][1] for doc_id in range(200, 302)] == expected
    assert len(predictions) == len(texts) and predictions[302] == predictions[303]
    assert all(
        0 <= score <= 1 and label == (score >= 0.5)
        for score, label in predictions.values()
    )

    rekeyed_df = corpus(spark, [(None, texts[7]), (5, texts[7]), (5, texts[7])])
    assert [row.score for row in score_texts(rekeyed_df, model).collect()] == [
        predictions[7][0]
    ] * 3


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_set_always_predicts_that_class(spark, label):
    docs = corpus(spark, ["some words", "other words", None])
    model = fit_classifier(docs, create_labels_df(spark, [(0, label)]))
    assert set(collect_by_id(score_texts(docs, model), "predicted").values()) == {label}


def test_scores_default_to_half_without_training_examples(spark):
    docs = corpus(spark, ["some words", None])
    model = fit_classifier(docs, create_labels_df(spark, [(0, 1)]), sample_features=0)
    assert collect_by_id(score_texts(docs, model), "score") == {0: 0.5, 1: 0.5}
    empty_df = corpus(spark, [])
    assert (
        score_texts(
            empty_df, fit_classifier(empty_df, create_labels_df(spark, []))
        ).collect()
        == []
    )

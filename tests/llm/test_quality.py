"""Tests for co-training: pseudo-label exchange and accuracy on unlabelled documents."""

from math import ceil, log
from random import Random

import numpy as np
import pytest

from billwright.llm import quality
from billwright.llm.frames import checkpoint
from billwright.llm.learning import fit_ridge_logistic, sigmoid
from tests.building import make_df, values
from tests.llm import corpus
from tests.llm.corpus import documents, prose

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def make_features_df(spark, rows):
    return checkpoint(quality.featurize_documents(documents(spark, rows)))


def shouted(seed):
    return prose(seed).upper()


def garbled(seed):
    # Synthetic low-quality text, using letters that appear in no labelled example.
    return prose(seed).translate(str.maketrans("bcd", "qxz"))


def test_content_view_learns_unlabelled_junk_from_metadata_pseudo_labels(spark):
    good_rows = [(n, prose(n), "library") for n in range(400)]
    junk_rows = [
        (400 + n, (shouted if n < 40 else garbled)(400 + n), "farm") for n in range(200)
    ]
    docs = make_features_df(spark, good_rows + junk_rows)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, 1) for n in range(80)] + [(400 + n, 0) for n in range(40)],
    )
    unseen_rows = [
        (n, (garbled if n % 2 else prose)(1000 + n), "new") for n in range(100)
    ]

    def get_flagged_ids(model):
        scored_df = quality.score_quality(make_features_df(spark, unseen_rows), model)
        return values(scored_df.filter("content_score < 0.5"), "doc_id")

    baseline_model = quality.train_quality_model(docs, labels, exchanges=0)
    co_trained_model = quality.train_quality_model(
        docs, labels, exchanges=2, per_exchange=90
    )
    assert get_flagged_ids(baseline_model) == []
    assert get_flagged_ids(co_trained_model) == list(range(1, 100, 2))
    assert all(
        0 < view.pseudo_labels <= 182 for view in co_trained_model.classifiers.values()
    )
    scores = values(
        quality.score_quality(docs, co_trained_model), "doc_id < 400", "score"
    )
    assert all((score >= 0.5) == is_good for is_good, score in scores)


def reference_co_training(rows, labels, exchanges, per_exchange, confidence):
    """Score each row with in-memory co-training. Only the logistic fit uses library code."""
    labelled = sorted(
        (r for r in rows if r.doc_id in labels), key=lambda r: (r.draw, r.doc_id)
    )
    training = [(r, labels[r.doc_id]) for n, r in enumerate(labelled) if n % 4 != 3]
    holdout = labelled[3::4]
    unlabelled = [r for r in rows if r.doc_id not in labels]
    holdout_labels = np.array([labels[r.doc_id] for r in holdout])

    def fit_predict(view, examples):
        features = np.array([row[view] for row, _ in examples])
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.02
        weights, bias = fit_ridge_logistic(
            (features - mean) / scale, np.array([y for _, y in examples]), 1
        )
        margin = {r.doc_id: (r[view] - mean) / scale @ weights + bias for r in rows}
        (slope,), intercept = fit_ridge_logistic(
            np.array([[margin[r.doc_id]] for r in holdout]), holdout_labels, 1, 1
        )
        return {doc_id: slope * value + intercept for doc_id, value in margin.items()}

    def select_pseudo_labels(logits, count):
        positive_rate = np.mean([*labels.values()])
        min_logit = log(confidence / (1 - confidence))
        for label, sign, prior in ((0, -1, 1 - positive_rate), (1, 1, positive_rate)):
            candidates = [r for r in unlabelled if sign * logits[r.doc_id] >= min_logit]
            candidates.sort(key=lambda r: -abs(logits[r.doc_id]))
            yield from ((row, label) for row in candidates[: ceil(count * prior)])

    content_logits, metadata_logits = fit_predict("content", training), fit_predict(
        "metadata", training
    )
    for count in range(per_exchange, exchanges * per_exchange + 1, per_exchange):
        content_logits, metadata_logits = (
            fit_predict(
                "content", [*training, *select_pseudo_labels(metadata_logits, count)]
            ),
            fit_predict(
                "metadata", [*training, *select_pseudo_labels(content_logits, count)]
            ),
        )
    view_logits = {
        r.doc_id: [content_logits[r.doc_id], metadata_logits[r.doc_id]] for r in rows
    }
    view_weights, bias = fit_ridge_logistic(
        np.array([view_logits[r.doc_id] for r in holdout]), holdout_labels, 1, 0.5
    )
    return {
        doc_id: sigmoid(view_weights @ logits + bias)
        for doc_id, logits in view_logits.items()
    }


def test_scores_match_reference_on_random_features(spark):
    rng = Random(0)
    rows = [
        (n, *([rng.gauss(n % 2, 1) for _ in range(3)] for _ in "ab"))
        for n in range(400)
    ]
    docs = make_df(
        spark, "doc_id BIGINT, content ARRAY<FLOAT>, metadata ARRAY<FLOAT>", rows
    )
    labels = {n: n % 2 for n in rng.sample(range(400), 80)}
    settings = {"exchanges": 2, "per_exchange": 20, "confidence": 0.8}
    model = quality.train_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, [*labels.items()]), **settings
    )
    hashed_rows = docs.selectExpr("*", "hash(doc_id) AS draw").collect()
    scores = dict(values(quality.score_quality(docs, model), "doc_id", "score"))
    assert scores == pytest.approx(
        reference_co_training(hashed_rows, labels, **settings)
    )
    assert all(view.pseudo_labels for view in model.classifiers.values())


def test_trains_on_and_scores_edge_case_rows(spark):
    edge_case_df = corpus.with_clashing_columns(
        documents(spark, corpus.make_edge_case_rows())
    )
    docs = checkpoint(quality.featurize_documents(edge_case_df))
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (2, 0), (3, None), (None, 1), (4, 0), (4, 1), (99, 1)],
    )
    scored_df = quality.score_quality(
        docs, quality.train_quality_model(docs, labels, exchanges=1)
    )
    corpus.assert_passed_through(scored_df, "score", "content")
    scores = values(scored_df, "doc_id", "score", "content_score", "metadata_score")
    assert len(scores) == 11 and len(set(scores)) == 10
    assert all(0 <= score <= 1 for _, *row_scores in scores for score in row_scores)
    score_by_id = {doc_id: score for doc_id, score, *_ in scores}
    assert score_by_id[1] == score_by_id[2] < 0.5 < score_by_id[4]


@pytest.mark.parametrize("texts", [[], ["some words"]])
def test_scores_default_to_one_half_without_labels(spark, texts):
    docs = make_features_df(spark, texts)
    model = quality.train_quality_model(docs, make_df(spark, LABELS_SCHEMA, []))
    assert values(quality.score_quality(docs, model), "score") == [0.5] * len(texts)

"""A semi-supervised document quality classifier based on co-training.

Based on Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). One
classifier uses text features, the other uses page metadata, and they exchange pseudo-labels.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.errors import ConfigurationError
from billwright.llm.frames import checkpoint, pack_rows, unpack_rows
from billwright.llm.learning import (
    fit_ridge_logistic,
    resolve_labels,
    sample_labelled_rows,
)
from billwright.llm.quality_features import content_features, metadata_features
from billwright.operators.joins import lookup_join

# Maps each teacher view to the student view that receives its pseudo-labels.
_STUDENT_VIEWS = {"content": "metadata", "metadata": "content"}


class Classifier(NamedTuple):
    """A calibrated linear classifier for one view, with the number of pseudo-labels it trained on."""

    weights: np.ndarray
    bias: float
    pseudo_labels: int = 0

    def log_odds(self, features: Column) -> Column:
        """Return the log odds that a document with these features is high quality."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("DOUBLE")
        def predict_log_odds(vectors: pa.Array) -> pa.Array:
            # Avoid a matrix product, whose rounding can depend on a row's position in the batch.
            return pa.array(
                (_to_matrix(vectors, len(weights)) * weights).sum(axis=1) + bias
            )

        return predict_log_odds(features) if len(weights) else F.lit(bias)


class QualityModel(NamedTuple):
    """The per-view classifiers, with the ensemble weights and bias that combine their log odds."""

    classifiers: dict[str, Classifier]
    trust: Sequence[float] = (1.0, 1.0)
    bias: float = 0.0


def featurize_documents(
    docs: DataFrame,
    categorical_cols: Sequence[str] = ("source", "lang"),
    numeric_cols: Sequence[str] = ("n_chars",),
) -> DataFrame:
    """Add the ``content`` and ``metadata`` feature vectors used for training and scoring.

    Null text is treated as empty, a null category as its own category and a null number as 0. The
    features are expensive to compute and training reads them several times, so persist them first.
    """
    views = content_features().alias("content"), metadata_features(
        categorical_cols, numeric_cols
    ).alias("metadata")
    return unpack_rows(pack_rows(docs, *views), *_STUDENT_VIEWS)


def train_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    *,
    exchanges: int = 3,
    per_exchange: int = 500,
    confidence: float = 0.95,
    max_examples: int = 10_000,
) -> QualityModel:
    """Co-train on ``features_df`` with partial ``labels`` (``doc_id``, ``label``; 1 is high quality).

    Uses at most ``max_examples`` labelled documents, holding out every fourth for calibration. In
    each of the ``exchanges`` rounds, both classifiers score all unlabelled documents. Each passes
    its most confident predictions to the other as pseudo-labels, subject to the ``confidence``
    threshold and per-class quotas that follow the true label distribution. The total quota grows by
    ``per_exchange`` each round. These limits bound all data collected to the driver.

    Null labels and labels with no matching document are ignored. Each id counts once, as positive
    if any of its labels is positive. Identical candidate documents are deduplicated, and ties are
    broken by a hash. With no labels, every score is 0.5.
    """
    if not 0.5 < confidence < 1:
        raise ConfigurationError("confidence must be between 0.5 and 1")
    features_df = features_df.select("doc_id", *_STUDENT_VIEWS)
    sample = sample_labelled_rows(features_df, labels, max_examples).withColumn(
        "draw", F.hash("doc_id")
    )
    labelled = sample.toArrow().sort_by(
        [("draw", "ascending"), ("doc_id", "ascending")]
    )
    if not labelled.num_rows:
        neutral_classifier = Classifier(np.empty(0), 0.0)
        return QualityModel(dict.fromkeys(_STUDENT_VIEWS, neutral_classifier))
    holdout_mask = np.arange(labelled.num_rows) % 4 == 3
    training = labelled.filter(~holdout_mask)
    calibration = labelled.filter(holdout_mask)

    unlabelled_keys = checkpoint(
        lookup_join(
            features_df.selectExpr("doc_id", "xxhash64(content, metadata) AS key"),
            checkpoint(resolve_labels(labels)),
            ["doc_id"],
            "left_anti",
        )
        .select("key")
        .distinct()
    )
    positive_rate = pc.mean(labelled["label"]).as_py()
    classifiers = {
        view: _fit_classifier(view, training, calibration) for view in _STUDENT_VIEWS
    }
    for exchange in range(1, exchanges + 1):
        quotas = [
            ceil(exchange * per_exchange * rate)
            for rate in (1 - positive_rate, positive_rate)
        ]
        pseudo_labels = _select_pseudo_labels(
            features_df, unlabelled_keys, classifiers, quotas, confidence
        )
        classifiers = {
            view: _fit_classifier(
                view,
                training,
                calibration,
                pseudo_labels.filter(pc.field("pupil") == view),
            )
            for view in _STUDENT_VIEWS
        }

    logits = [
        _to_matrix(calibration[view], len(weights)) @ weights + bias
        for view, (weights, bias, _) in classifiers.items()
    ]
    view_weights, bias = fit_ridge_logistic(
        np.column_stack(logits), calibration["label"].to_numpy(), 1.0, 0.5
    )
    return QualityModel(classifiers, view_weights.tolist(), bias)


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, and a score for each view.

    The per-view columns are ``content_score`` and ``metadata_score``. Scores do not depend on the
    id, so duplicate rows get the same score. Empty input returns an empty result.
    """
    logits = [
        c.log_odds(F.col(view)).alias(view) for view, c in model.classifiers.items()
    ]
    packed = pack_rows(features_df, *logits)
    combined = " + ".join(
        f"{w}D * {view}" for w, view in zip(model.trust, _STUDENT_VIEWS, strict=True)
    )
    sigmoid_sql = "0.5D + 0.5D * tanh(0.5D * ({})) AS {}".format
    scores = {f"{view}_score": view for view in _STUDENT_VIEWS} | {
        "score": f"{combined} + {model.bias}D"
    }
    return unpack_rows(
        packed.selectExpr("row", *(sigmoid_sql(x, name) for name, x in scores.items())),
        *scores,
    )


def _select_pseudo_labels(
    features_df: DataFrame,
    unlabelled_keys: DataFrame,
    classifiers: dict[str, Classifier],
    quotas: Sequence[int],
    confidence: float,
) -> pa.Table:
    """Select each classifier's most confident pseudo-labels per class for its student (``pupil``)."""
    keyed = features_df.selectExpr(
        "xxhash64(content, metadata) AS key", *_STUDENT_VIEWS
    )
    logits = [c.log_odds(F.col(view)).alias(view) for view, c in classifiers.items()]
    scored = checkpoint(
        keyed.select("key", *logits)
        .dropDuplicates(["key"])
        .join(unlabelled_keys.hint("merge"), "key")
    )
    top_candidates = (
        scored.selectExpr("key", f"round({2 * label - 1} * {teacher}, 6) AS certainty")
        .filter(F.col("certainty") >= log(confidence / (1 - confidence)))
        .orderBy(F.desc("certainty"), "key")
        .limit(quota)
        .selectExpr("key", f"'{student}' AS pupil", f"{label} AS label")
        for teacher, student in _STUDENT_VIEWS.items()
        for label, quota in enumerate(quotas)
    )
    selected = keyed.join(
        F.broadcast(checkpoint(reduce(DataFrame.union, top_candidates))), "key"
    )
    return selected.dropDuplicates(["key", "pupil"]).toArrow().sort_by("key")


def _fit_classifier(
    view: str,
    training: pa.Table,
    calibration: pa.Table,
    pseudo_labels: pa.Table | None = None,
) -> Classifier:
    """Fit one view on true labels and pseudo-labels, then calibrate on true labels (Platt, 1999)."""
    num_features = len(training[view][0])
    tables = [training] if pseudo_labels is None else [training, pseudo_labels]
    features = np.vstack([_to_matrix(table[view], num_features) for table in tables])
    labels = np.concatenate([table["label"].to_numpy() for table in tables])
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.02
    weights, bias = fit_ridge_logistic((features - mean) / scale, labels, 1.0)
    weights = weights / scale
    bias -= mean @ weights

    margins = _to_matrix(calibration[view], num_features) @ weights + bias
    (slope,), intercept = fit_ridge_logistic(
        margins[:, None], calibration["label"].to_numpy(), 1.0, 1.0
    )
    return Classifier(
        slope * weights,
        float(slope * bias + intercept),
        len(labels) - training.num_rows,
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, num_features: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, num_features).astype(float)

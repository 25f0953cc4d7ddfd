"""Bounded training set sampling and logistic regression fitting."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.llm.frames import checkpoint
from billwright.operators.relational import get_top_k_per_key


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Nulls are ignored and conflicts resolve to 1."""
    return (
        labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="max(IF(CAST(label AS BOOLEAN), 1, 0))"))
    )


def sample_labelled_rows(
    rows: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows by ``doc_id`` hash, one per id, and attach their ``label``."""
    sampled_labels = checkpoint(
        resolve_labels(labels)
        .join(rows.select("doc_id").distinct().hint("shuffle_hash"), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled = rows.join(F.broadcast(sampled_labels), "doc_id").selectExpr(
        "*", "xxhash64(*) AS _content"
    )
    return get_top_k_per_key(labelled, ["doc_id"], ["_content"], k=1).select(
        *rows.columns, "label"
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_ridge_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    prior: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, float]:
    """Fit logistic regression weights and bias by Newton's method, shrinking weights to ``prior``."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    prior_mean = np.append(np.broadcast_to(prior, features.shape[1]), 0.0)
    penalties = np.append(np.full(features.shape[1], l2_penalty), 0.01)

    def loss(coefs: np.ndarray) -> float:
        logits = design_matrix @ coefs
        log_loss = (np.logaddexp(0, logits) - labels * logits).sum()
        return log_loss + penalties @ (coefs - prior_mean) ** 2 / 2

    coefs = prior_mean
    for _ in range(50):
        probs = sigmoid(design_matrix @ coefs)
        gradient = design_matrix.T @ (probs - labels) + penalties * (coefs - prior_mean)
        weighted_design = design_matrix * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties), gradient
        )
        if gradient @ step < 1e-6:
            break
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
    return coefs[:-1], float(coefs[-1])


def fit_nonnegative_logistic(
    coo_entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    labels: np.ndarray,
    l1_penalties: np.ndarray,
    l2_penalty: float,
    num_steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights and return its weights and bias.

    ``coo_entries`` holds the row indices, column indices and positive values of a sparse matrix.
    Per-feature L1 penalties drive the weights of uninformative features to zero. Uses accelerated
    proximal gradient descent (Beck and Teboulle, 2009) with a safe step size for each feature.
    """
    num_rows = len(labels)
    bias_idx = len(l1_penalties)
    bias_entries = (np.arange(num_rows), np.full(num_rows, bias_idx), np.ones(num_rows))
    rows, cols, values = map(np.append, coo_entries, bias_entries)
    l1_penalties = np.append(l1_penalties, 0.0)
    lower_bounds = np.append(np.zeros(bias_idx), -np.inf)
    curvature = (
        np.bincount(cols, values * np.bincount(rows, values)[rows], bias_idx + 1) / 4
        + l2_penalty
    )

    coefs = lookahead = np.zeros(bias_idx + 1)
    for step in range(num_steps):
        errors = sigmoid(np.bincount(rows, values * lookahead[cols])) - labels
        gradient = (
            np.bincount(cols, values * errors[rows], bias_idx + 1)
            + l2_penalty * lookahead
            + l1_penalties
        )
        prev_coefs = coefs
        coefs = np.maximum(lookahead - gradient / curvature, lower_bounds)
        lookahead = coefs + step / (step + 3) * (coefs - prev_coefs)
    return coefs[:-1], float(coefs[-1])

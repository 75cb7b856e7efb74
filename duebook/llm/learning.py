"""Utilities shared by the two classifiers: fold assignment, bounded training samples, an optimizer and calibration."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``(lot, label, text)`` for up to ``max_examples`` labelled ids, taking those with the smallest hash (``lot``).

    Null ids, labels other than 0 and 1, and ids with conflicting labels are excluded. Each id yields one example,
    using its lexicographically smallest text if it has several.
    """
    label = F.col(label_col).cast("int")
    labels_by_doc = labels.filter(
        F.col("doc_id").isNotNull() & label.isin(0, 1)
    ).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(
        F.min(label).alias("label"), F.max(label).alias("other")
    ).filter("label = other")
    matched_labels = consistent_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = (
        matched_labels.select("doc_id", F.xxhash64("doc_id").alias("lot"), "label")
        .orderBy("lot")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled), "doc_id"
    )
    return examples.groupBy("lot", "label").agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Return Platt scaling targets: Laplace-smoothed labels that keep the weights finite on separable data."""
    n_positive = np.count_nonzero(labels)
    return np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0, logits) - targets * logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float = 0.01,
    n_iter: int = 30,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression by Newton's method with a line search, and return the weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(n_iter):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + l2_penalty * weights
        )
        candidates = (weights - step / 2**halvings for halvings in range(8))
        weights = min(
            candidates,
            key=lambda w: log_loss(features @ w, targets) + l2_penalty * w @ w / 2,
        )
    return weights


class Adam:
    """The Adam optimizer (Kingma and Ba). Updates the parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, (first_moment, second_moment), gradient in zip(
            self._parameters, self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

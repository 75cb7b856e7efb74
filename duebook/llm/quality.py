"""Document quality classifier: pooled random-indexing word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from duebook.llm.learning import (
    Adam,
    sample_labelled_docs,
    log_loss,
    sigmoid,
    smooth_labels,
)
from duebook.llm.word_vectors import WordVectors
from duebook.llm.workers import map_texts, with_text_columns

HIDDEN_UNITS = 32
# Every Nth example of each class is held out from training to calibrate the temperature.
CALIBRATION_FOLDS = 5

_STEPS = 1000
_BATCH = 256
_RATE = 0.005
_DECAY = 2e-3
_TEMPERATURE_GRID = np.geomspace(0.25, 8, 61)


@dataclass(frozen=True)
class Network:
    """Binary classifier with centred and scaled inputs, one ReLU hidden layer and a temperature-scaled output logit."""

    centre: np.ndarray
    scale: float
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Train and calibrate the network. If either class is missing, it predicts the Laplace-smoothed prior."""
        holdout_mask = np.zeros(len(labels), bool)
        for label in (0, 1):
            holdout_mask[
                np.flatnonzero(labels == label)[
                    CALIBRATION_FOLDS - 1 :: CALIBRATION_FOLDS
                ]
            ] = True
        network = cls._trained(
            features[~holdout_mask], labels[~holdout_mask], np.random.default_rng(seed)
        )
        if len(set(labels[holdout_mask])) < 2:
            return network
        logits = network._forward(features[holdout_mask])[-1]
        targets = smooth_labels(labels[holdout_mask])
        return replace(
            network,
            temperature=min(
                _TEMPERATURE_GRID, key=lambda temp: log_loss(logits / temp, targets)
            ),
        )

    @classmethod
    def _trained(
        cls, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> "Network":
        num_features = features.shape[1]
        num_positives = np.count_nonzero(labels)
        prior_logit = np.log([(num_positives + 1) / (len(labels) - num_positives + 1)])
        layers = (
            rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
            *np.zeros((2, HIDDEN_UNITS)),
            prior_logit,
        )
        if not 0 < num_positives < len(labels):
            return cls(np.zeros(num_features), 1.0, layers)
        # Use one scale for all features: per-feature scaling would amplify dimensions that contain only noise.
        network = cls(features.mean(axis=0), features.std(axis=0).max() + 1e-3, layers)
        optimizer = Adam(layers, _RATE)
        for batch in rng.integers(len(labels), size=(_STEPS, _BATCH)):
            optimizer.descend(network.gradients(features[batch], labels[batch]))
        return network

    @property
    def is_constant(self) -> bool:
        return not self.layers[2].any()

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(
            np.einsum("ij,jk->ik", inputs, hidden_weights) + hidden_bias, 0
        )
        return (
            inputs,
            hidden,
            np.einsum("ij,j->i", hidden, output_weights) + output_bias,
        )

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, decay: float = _DECAY
    ) -> tuple[np.ndarray, ...]:
        """Return the gradient of the mean log loss, with weight decay, for each array in ``layers``."""
        hidden_weights, _, output_weights, _ = self.layers
        inputs, hidden, logits = self._forward(features)
        logit_grad = (sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
        hidden_weights_grad = (
            np.einsum("ij,ik->jk", inputs, hidden_grad) + decay * hidden_weights
        )
        return (
            hidden_weights_grad,
            hidden_grad.sum(axis=0),
            logit_grad @ hidden + decay * output_weights,
            logit_grad.sum(keepdims=True),
        )

    def chances(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._forward(features)[-1] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 20_000,
        table_bits: int = 15,
    ) -> "QualityModel":
        """Learn word vectors from all texts and train the network on at most ``max_examples`` labelled documents.

        ``labels`` must contain ``doc_id`` and the column named by ``label_col``, where 1 means high quality; see
        :func:`~duebook.llm.learning.sample_labelled_docs` for label edge cases. The embedding table has
        ``2**table_bits`` rows of 256 bytes. Only this table and the examples' pooled vectors are collected to the
        driver. With no usable labels or no documents, every text scores 0.5.
        """
        vectors = WordVectors.learn(docs, table_bits)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
        num_features = vectors.pool([""]).shape[1]

        def pool_batch(batch, texts):
            pooled = pa.FixedSizeListArray.from_arrays(
                broadcast_vectors.value.pool(texts).ravel(), num_features
            )
            return {"lot": batch["lot"], "label": batch["label"], "pooled": pooled}

        sample = sample_labelled_docs(docs, labels, label_col, max_examples)
        examples = map_texts(
            sample, pool_batch, "lot long, label int, pooled array<float>"
        )
        network = Network.fit(
            *_collect_sorted_examples(examples.toArrow(), num_features)
        )
        # Arrow's memory pool would otherwise retain the collected examples' memory for the rest of the job.
        pa.default_memory_pool().release_unused()
        return cls(vectors, network)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability of high quality, computed from the full text alone.

        A null text is scored as an empty string. Rows are scored independently, so identical texts get the same
        score, and ids, duplicate rows and empty tables need no special handling.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts):
            return {
                output_col: broadcast_model.value.network.chances(
                    broadcast_model.value.vectors.pool(texts)
                )
            }

        return with_text_columns(docs, score_batch, f"{output_col} double")

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns unchanged.

        A model trained without examples of both classes cannot discriminate between texts, so it keeps every row.
        """
        if self.network.is_constant:
            return docs
        scored = self.score(docs.selectExpr("text", "struct(*) AS whole_row"))
        return scored.filter(scored.score >= threshold).select("whole_row.*")


def _collect_sorted_examples(
    examples: pa.Table, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pooled vectors and labels in an order that does not depend on partitioning."""
    order = np.argsort(examples["lot"].to_numpy())
    return (
        pc.list_flatten(examples["pooled"]).to_numpy().reshape(-1, num_features)[order],
        examples["label"].to_numpy()[order],
    )

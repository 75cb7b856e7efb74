"""A linear-chain conditional random field (CRF) with two tags: inside a span and outside.

The score of a tag sequence is the sum of the emission weights of its inside words, plus a transition weight
(``coupling``) for each pair of adjacent inside words. With two tags and an implicit "outside" tag at both ends of a
text, this single parameter is equivalent to the full transition matrix.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.learning import Adam

# Emissions are clipped to this magnitude to keep all odds well within the range of a double.
_MAX_LOGIT = 25.0
_STEPS = 300
_RATE = 0.1
_PRIOR = 0.05
_DROPOUT = 0.3


class TaggedWords(NamedTuple):
    """Labelled words. ``features`` is a matrix of hashes with one row per feature template and one column per word."""

    features: np.ndarray
    continues: np.ndarray
    tags: np.ndarray


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` for all ``t``, with an initial value of 0.

    Maps of this form are closed under composition, so composing adjacent pairs halves the problem size.
    """
    if len(b) < 2:
        return b
    (a0, a1), (b0, b1), (c0, c1) = (
        (coeffs[:-1:2], coeffs[1::2]) for coeffs in (a, b, c)
    )
    scale = 1 / (c1 * b0 + 1)
    result = np.empty_like(b)
    result[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    previous = result[1:-1:2]
    result[0], result[2::2] = b[0], (a[2::2] * previous + b[2::2]) / (
        c[2::2] * previous + 1
    )
    return result


def forward_backward(
    emissions: np.ndarray, has_prev: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each word is inside, and that both it and the previous word are.

    Texts are concatenated, and ``has_prev`` marks the words that belong to the same text as the previous word.
    """
    odds = np.exp(np.clip(emissions, -_MAX_LOGIT, _MAX_LOGIT))
    prev_mask = has_prev.astype(np.float64)
    next_mask = np.roll(prev_mask, -1)
    transition_factor = np.exp(coupling)
    forward = _solve_recurrence(odds * prev_mask * transition_factor, odds, prev_mask)
    backward = _solve_recurrence(
        (odds * next_mask * transition_factor)[::-1], odds[::-1], next_mask[::-1]
    )[::-1]
    inside_probs = 1 / (1 + odds / (forward * backward))
    prev_inside_odds = np.roll(forward, 1) * prev_mask * transition_factor
    return inside_probs, inside_probs * prev_inside_odds / (1 + prev_inside_odds)


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: the feature hashes seen on inside words, their weights, the bias and the transition weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls, chunk_loaders: Sequence[Callable[[], TaggedWords]], seed: int = 0
    ) -> "ChainModel":
        """Maximize the conditional likelihood of the tags under a Gaussian prior.

        Chunks are loaded lazily, so only the active features are held in memory for the whole dataset.
        """
        inside_hashes = (
            chunk.features[:, chunk.tags].ravel()
            for chunk in (load() for load in chunk_loaders)
        )
        vocab = np.unique(np.concatenate([np.empty(0, np.uint64), *inside_hashes]))
        batches = [
            (_find_active_features(hashes, vocab), *rest)
            for hashes, *rest in (load() for load in chunk_loaders)
            if hashes.size
        ]
        num_words = sum(len(tags) for *_, tags in batches)
        num_inside = sum(tags.sum() for *_, tags in batches)
        weights = np.zeros(len(vocab))
        global_params = np.array(
            [np.log((num_inside + 1) / (num_words - num_inside + 1000)), 0.0]
        )
        optimizer = Adam([weights, global_params], _RATE)
        rng = np.random.default_rng(seed)
        for sample_idx in rng.permutation(
            max(_STEPS, 5 * len(batches)) if num_inside else 0
        ):
            (word_idx, feature_idx), has_prev, tags = batches[sample_idx % len(batches)]
            # Feature dropout keeps a stem predictive on its own, so the model generalizes to unseen word forms.
            keep_mask = rng.random(len(word_idx)) >= _DROPOUT
            word_idx = word_idx[keep_mask]
            feature_idx = feature_idx[keep_mask]
            emissions = (
                np.bincount(word_idx, weights[feature_idx], len(tags))
                + global_params[0]
            )
            inside_probs, pair_probs = forward_backward(
                emissions, has_prev, global_params[1]
            )
            residuals = inside_probs - tags
            num_inside_pairs = np.count_nonzero(tags & np.roll(tags, 1) & has_prev)
            weight_grad = np.bincount(
                feature_idx, residuals[word_idx], len(vocab)
            ) + _PRIOR * weights / len(batches)
            optimizer.descend(
                [
                    weight_grad,
                    np.array([residuals.sum(), pair_probs.sum() - num_inside_pairs]),
                ]
            )
        return cls(vocab, weights, *global_params)

    def marginals(self, features: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each word is inside a span."""
        word_idx, feature_idx = _find_active_features(features, self.features)
        emissions = (
            np.bincount(word_idx, self.weights[feature_idx], len(has_prev)) + self.bias
        )
        return forward_backward(emissions, has_prev, self.coupling)[0]


def _find_active_features(
    features: np.ndarray, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and vocabulary index of every feature found in ``vocab``."""
    vocab_idx = (
        pc.index_in(features.ravel(), value_set=pa.array(vocab))
        .fill_null(-1)
        .to_numpy()
        .reshape(features.shape)
    )
    template_idx, word_idx = np.nonzero(vocab_idx >= 0)
    return word_idx.astype(np.int32), vocab_idx[template_idx, word_idx]

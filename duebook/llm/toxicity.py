"""Toxic span detection and document scoring with a conditional random field (CRF).

The :mod:`CRF <duebook.llm.crf>` is trained on word-level labels. Corpora usually have only document-level labels,
so word labels come from distant supervision: a word in a toxic text is labelled toxic if it has a *cue*, a word form
or stem that is significantly associated with toxic texts. A document's marginals are pooled into a soft count of
toxic words, and logistic regression maps that count and the document length to a score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    RollingHash,
    changes,
    build_list_array,
    lengths_to_segment_ids,
)
from duebook.llm.crf import ChainModel, TaggedWords
from duebook.llm.learning import (
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
    smooth_labels,
)
from duebook.llm.words import CharacterBuffer, Words
from duebook.llm.workers import ColumnBatch, iter_text_chunks, with_text_columns
from duebook.sinks.scratch import staged

STEM_LENGTHS = (3, 4, 5, 6, 7)
# A cue must occur in multiple toxic texts, and at least this fraction of its occurrences must be in toxic texts.
CUE_PRECISION = 0.5
# A cue's log-likelihood ratio must exceed the maximum expected by chance across all tested features by this margin.
CUE_MARGIN = 1

_SKETCH_WORDS, _SKETCH_SIZE = 4, 8


@dataclass(frozen=True)
class ToxicityModel:
    chain: ChainModel
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_examples: int = 4000,
        max_characters: int = 12_000_000,
    ) -> "ToxicityModel":
        """Train on at most ``max_examples`` labelled documents, totalling at most ``max_characters`` characters.

        ``labels`` must contain ``doc_id`` and the column named by ``label_col`` (1 for toxic); see
        :func:`~duebook.llm.learning.sample_labelled_docs` for label edge cases. Documents that exceed the remaining
        budget are skipped, not truncated. With no usable labels or no documents, every text scores 0.5 and has no
        spans.
        """
        with staged(
            sample_labelled_docs(docs, labels, label_col, max_examples)
        ) as sample_df:
            remaining_chars, selected_keys = max_characters, []
            for sample_key, length in sorted(
                sample_df.select(
                    "lot", F.coalesce(F.length("text"), F.lit(0))
                ).collect()
            ):
                if length <= remaining_chars:
                    remaining_chars -= length
                    selected_keys.append(str(sample_key))
            examples = (
                sample_df.filter(f"lot IN ({', '.join(selected_keys) or 'NULL'})")
                .toArrow()
                .sort_by("lot")
            )
        chunks = iter_text_chunks(examples.to_batches())
        return cls.fit_chunks(
            [(texts, batch["label"].to_numpy() == 1) for batch, texts in chunks]
        )

    @classmethod
    def fit_chunks(
        cls, chunks: Sequence[tuple[list[str], np.ndarray]]
    ) -> "ToxicityModel":
        """Train on small ``(texts, toxic)`` chunks, where ``toxic`` holds one boolean label per text."""
        chunks = _drop_near_duplicates(chunks)
        cues = select_cue_features(chunks)
        crf = ChainModel.fit(
            [partial(_label_words, texts, toxic, cues) for texts, toxic in chunks]
        )
        doc_features = [
            np.empty((0, 3)),
            *(_pool_marginals(*_predict_marginals(crf, texts)) for texts, _ in chunks),
        ]
        toxic = np.concatenate([np.empty(0, bool), *(toxic for _, toxic in chunks)])
        return cls(
            crf, fit_logistic(np.concatenate(doc_features), smooth_labels(toxic))
        )

    def assess(self, texts: list[str]) -> ColumnBatch:
        """Return each text's ``score`` and ``spans``, the runs of words with a marginal probability above 0.5."""
        words, marginals = _predict_marginals(self.chain, texts)
        flagged = np.flatnonzero(marginals > 0.5)
        text_ids = np.searchsorted(words.bounds, flagged, side="right") - 1
        run_starts = np.flatnonzero(
            changes(text_ids) | changes(flagged - np.arange(len(flagged)))
        )
        run_lengths = np.diff(run_starts, append=len(flagged))
        start, end = words.offsets(
            text_ids[run_starts], flagged[run_starts], flagged[run_starts] + run_lengths
        )
        span_probs = np.add.reduceat(marginals[flagged], run_starts) / run_lengths
        spans = build_list_array(
            np.searchsorted(text_ids[run_starts], np.arange(len(texts) + 1)),
            start=start,
            end=end,
            chance=span_probs,
        )
        return {
            "score": sigmoid(
                (_pool_marginals(words, marginals) * self.calibration).sum(axis=1)
            ),
            "spans": spans,
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the text is toxic, and ``spans`` ``(start, end, chance)``.

        Offsets are in code points (end exclusive). Only ``text`` is read, and it is not truncated. Null text is
        treated as empty. Rows are processed independently, so ids, duplicate rows and empty input need no special
        handling.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        schema = (
            "score double, spans array<struct<start: long, end: long, chance: double>>"
        )
        return with_text_columns(
            docs, lambda texts: model_bc.value.assess(texts), schema
        )


def _extract_features(texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, their hashed features (lowercase word, then stems) and a mask of non-initial words.

    A word shorter than a stem length is used in full for that stem.
    """
    characters = CharacterBuffer(texts)
    words = characters.terms()
    hasher = RollingHash(characters.lower_case())
    word_hashes = hasher.between(words.starts, words.stops)
    stem_hashes = (
        hasher.between(words.starts, np.minimum(words.starts + n, words.stops)) + n
        for n in STEM_LENGTHS
    )
    return (
        words,
        np.stack([word_hashes, *stem_hashes]),
        ~changes(lengths_to_segment_ids(words.counts)),
    )


def _label_words(texts: list[str], toxic: np.ndarray, cues: np.ndarray) -> TaggedWords:
    words, features, has_previous = _extract_features(texts)
    return TaggedWords(
        features,
        has_previous,
        np.isin(features, cues).any(axis=0) & np.repeat(toxic, words.counts),
    )


def _predict_marginals(crf: ChainModel, texts: list[str]) -> tuple[Words, np.ndarray]:
    words, features, has_previous = _extract_features(texts)
    return words, crf.marginals(features, has_previous)


def _pool_marginals(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Pool marginals into document features, squaring them so small probabilities don't accumulate in long texts."""
    soft_counts = np.bincount(
        lengths_to_segment_ids(words.counts), marginals**2, len(words.counts)
    )
    return np.column_stack(
        [
            np.ones(len(soft_counts)),
            np.log1p(soft_counts),
            np.log1p(100 * soft_counts / (words.counts + 10)),
        ]
    )


def _drop_near_duplicates(
    chunks: Sequence[tuple[list[str], np.ndarray]],
) -> list[tuple[list[str], np.ndarray]]:
    """Drop near-duplicates of earlier texts, since every rare word in a heavily duplicated text would look like a cue."""
    seen_hashes, deduplicated = set(), []
    for texts, toxic in chunks:
        words = CharacterBuffer(texts).terms()
        shingles, keep_indices = RollingHash(words.hashes()).sliding(_SKETCH_WORDS), []
        for i, (start, stop) in enumerate(zip(words.bounds, words.bounds[1:])):
            sketch = np.unique(shingles[start : max(stop - _SKETCH_WORDS + 1, start)])[
                :_SKETCH_SIZE
            ].tolist()
            if 3 * len(seen_hashes.intersection(sketch)) <= len(sketch):
                keep_indices.append(i)
            seen_hashes.update(sketch)
        deduplicated.append(([texts[i] for i in keep_indices], toxic[keep_indices]))
    return deduplicated


def _get_feature_occurrences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and features for each text's distinct words, so a stem counts once per word form."""
    words, features, _ = _extract_features(texts)
    text_ids = lengths_to_segment_ids(words.counts)
    distinct_indices = np.unique(
        features[0] + text_ids.astype(np.uint64), return_index=True
    )[1]
    return (
        np.tile(text_ids[distinct_indices], len(features)),
        features[:, distinct_indices].ravel(),
    )


def select_cue_features(chunks: Sequence[tuple[list[str], np.ndarray]]) -> np.ndarray:
    """Select features associated with toxic texts, using a likelihood-ratio test corrected for multiple comparisons.

    The test is repeated on the toxic texts that have no cue yet, which helps find cues in less common languages.
    """
    toxic_occurrences = [_get_feature_occurrences([])]
    text_offset = 0
    for texts, toxic in chunks:
        text_ids, features = _get_feature_occurrences(list(compress(texts, toxic)))
        toxic_occurrences.append((text_ids + text_offset, features))
        text_offset += len(texts)
    text_ids, features = map(np.concatenate, zip(*toxic_occurrences))
    candidates, feature_ids = np.unique(features, return_inverse=True)
    clean_counts = np.zeros(len(candidates))
    clean_total = 1
    is_cue = np.zeros(len(candidates), bool)
    for texts, toxic in chunks:
        clean_features = np.sort(
            _get_feature_occurrences(list(compress(texts, ~toxic)))[1]
        )
        clean_counts += np.searchsorted(
            clean_features, candidates, side="right"
        ) - np.searchsorted(clean_features, candidates)
        clean_total += len(clean_features)
    while len(text_ids):
        observed = np.stack(
            [clean_counts, np.bincount(feature_ids, minlength=len(candidates))]
        )
        expected = np.outer([clean_total, len(feature_ids)], observed.sum(axis=0)) / (
            clean_total + len(feature_ids)
        )
        log_likelihood_ratio = (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)
        doc_freq = np.bincount(
            np.unique(text_ids * len(candidates) + feature_ids) % len(candidates),
            minlength=len(candidates),
        )
        is_eligible = (
            (doc_freq > 1)
            & (observed[1] >= CUE_PRECISION * observed.sum(axis=0))
            & (observed[1] > expected[1])
        )
        is_new_cue = is_eligible & (
            log_likelihood_ratio
            >= np.log(1 + np.count_nonzero(doc_freq > 1)) + CUE_MARGIN
        )
        if not is_new_cue.any():
            break
        is_cue |= is_new_cue
        is_uncovered = ~np.isin(text_ids, text_ids[is_new_cue[feature_ids]])
        text_ids = text_ids[is_uncovered]
        feature_ids = feature_ids[is_uncovered]
    return candidates[is_cue]

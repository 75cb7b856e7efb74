"""Deduplication of long passages using a sparse suffix array, keeping the first occurrence.

Only suffixes that start at a minimiser are indexed (Grabowski and Raniszewski, "Sampling the suffix array
with minimizers", 2015). Every passage of the minimum length contains one, at the same offset in each occurrence.
Suffixes are partitioned by their leading words and sorted. Comparing adjacent suffixes gives the match length
to the right, and the match is then extended to the left. Each suffix is truncated to the range its minimiser
covers. The next minimiser covers the following range, so the matches combine into passages of any length.
"""

import numpy as np
from pyspark.sql import DataFrame

from duebook.llm.arrays import lengths_to_offsets, changes
from duebook.llm.minimisers import (
    LATER,
    ONLY,
    MinimiserBucket,
    MinimiserConfig,
    get_covered_word_mask,
    remove_words,
    mark_duplicate_windows,
    decode_window_states,
)
from duebook.llm.words import CharacterBuffer
from duebook.llm.workers import map_texts

_RESULT_SCHEMA = """doc_id long, n_words long, n_repeated long, n_removed long,
    spans array<struct<start: long, end: long>>, text string"""


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 10, crowd: int = 1024
) -> DataFrame:
    """Remove all but the first occurrence of every duplicate passage of at least ``min_words`` words.

    Occurrences are ordered by ``doc_id``, then by position. Words are split on ASCII whitespace and compared without
    normalisation. See :class:`~duebook.llm.minimisers.MinimiserConfig` for the remaining parameters.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_repeated`` (words in any occurrence, including the
    first), ``n_removed``, the removed ``spans`` as code point offsets (end exclusive) and the ``text`` without them.

    Null text is treated as empty, and texts shorter than ``min_words`` are unchanged. Long texts are not truncated.
    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text tie:
    they count as repeated and have the same spans removed. Other columns are ignored, and empty input produces
    empty output.
    """

    def deduplicate_chunk(batch, texts):
        words = CharacterBuffer(texts).words()
        states = decode_window_states(words, batch["marks"])
        n_repeated = np.diff(
            lengths_to_offsets(get_covered_word_mask(states != ONLY, min_words))[
                words.bounds
            ]
        )
        removal_columns = remove_words(
            words, get_covered_word_mask(states == LATER, min_words)
        )
        return {"doc_id": batch["doc_id"], "n_repeated": n_repeated, **removal_columns}

    config = MinimiserConfig(min_words, min(seed_words, min_words), crowd)
    return map_texts(
        mark_duplicate_windows(docs, config, extend_matches),
        deduplicate_chunk,
        _RESULT_SCHEMA,
    )


class SparseSuffixArray:
    """Suffix array and longest common prefix (LCP) array over selected word positions, read in one direction."""

    def __init__(
        self,
        words: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        direction: int,
    ):
        offsets = np.arange(lengths.max() + 1)
        suffixes = words.take(positions[:, None] + direction * offsets, mode="clip") * (
            offsets < lengths[:, None]
        )
        order = np.argsort(suffixes.astype(">u4").view(f"S{4 * len(offsets)}").ravel())
        previous = suffixes[order[:-1]]
        current = suffixes[order[1:]]
        self._common_prefix = np.concatenate(
            [[0], np.argmax((previous != current) | (current == 0), axis=1)]
        )
        self._rank = np.argsort(order)

    def intervals(self, depth: int) -> np.ndarray:
        """Return each position's LCP interval id. Ids are equal exactly when the first ``depth`` words match."""
        return np.cumsum(self._common_prefix < depth)[self._rank]


def extend_matches(
    bucket: MinimiserBucket, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first occurrence and count of each distinct ``min_words`` window around a bucket's minimisers.

    The adjacent suffix in sort order is not necessarily the longest match to the left. So for each left/right split
    of the window length, suffixes are grouped by their LCP intervals in both directions.
    """
    anchors = bucket.bounds[:-1] + bucket.seeds
    right_lengths = bucket.bounds[1:] - anchors
    forward_index = SparseSuffixArray(bucket.words, anchors, right_lengths, 1)
    backward_index = SparseSuffixArray(bucket.words, anchors - 1, bucket.seeds, -1)
    results = []
    for n_left in range(bucket.seeds.max() + 1):
        candidates = np.flatnonzero(
            (bucket.seeds >= n_left) & (right_lengths >= min_words - n_left)
        )
        group_keys = (
            forward_index.intervals(min_words - n_left) * (len(anchors) + 1)
            + backward_index.intervals(n_left)
        )[candidates]
        order = np.argsort(group_keys, kind="stable")
        members = candidates[order]
        group_starts = np.flatnonzero(changes(group_keys[order]))
        first = members[group_starts]
        results.append(
            (
                first,
                bucket.seeds[first] - n_left,
                np.add.reduceat(bucket.copies[members], group_starts),
            )
        )
    return tuple(np.concatenate(column) for column in zip(*results))

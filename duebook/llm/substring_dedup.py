"""Exact deduplication of fixed-length word windows using super-k-mer partitioning.

Consecutive windows that share a minimiser are packed into one super-k-mer and shuffled to that minimiser's bucket.
Each bucket unpacks its windows and sorts them by their words to get exact counts (Li et al., "Memory Efficient
Minimum Substring Partitioning", 2013). Super-k-mers whose minimiser is unique in the corpus are not shuffled.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from duebook.llm.arrays import changes, lengths_to_segment_ids, concat_ranges
from duebook.llm.minimisers import (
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

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"


def remove_repeated_windows(
    docs: DataFrame, window_words: int = 35, seed_words: int = 8, crowd: int = 1024
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once, within or across documents.

    All occurrences are removed, including the first. Words are split on ASCII whitespace and compared without
    normalisation. See :class:`~duebook.llm.minimisers.MinimiserConfig` for the parameters.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as code point offsets
    (end exclusive) and the ``text`` with those spans removed.

    Null text is treated as empty, and texts shorter than one window are unchanged. Long texts are not truncated.
    Every row counts as an occurrence regardless of its id, so duplicate rows match each other. Null ids are
    preserved. Other columns are ignored, and empty input produces empty output.
    """

    def deduplicate_chunk(batch, texts):
        words = CharacterBuffer(texts).words()
        is_duplicate = decode_window_states(words, batch["marks"]) != ONLY
        return {
            "doc_id": batch["doc_id"],
            **remove_words(words, get_covered_word_mask(is_duplicate, window_words)),
        }

    config = MinimiserConfig(window_words, min(seed_words, window_words), crowd)
    return map_texts(
        mark_duplicate_windows(docs, config, count_windows),
        deduplicate_chunk,
        _RESULT_SCHEMA,
    )


def count_windows(
    bucket: MinimiserBucket, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first occurrence (super-k-mer index, word offset) and count of each distinct window in a bucket."""
    window_counts = np.diff(bucket.bounds) - width + 1
    kmer_ids = lengths_to_segment_ids(window_counts)
    starts = concat_ranges(bucket.bounds[:-1], window_counts)
    windows = (
        sliding_window_view(bucket.words, width)[starts]
        .view(f"S{width * bucket.words.itemsize}")
        .ravel()
    )
    order = np.argsort(windows, kind="stable")
    group_starts = np.flatnonzero(changes(windows[order]))
    first = order[group_starts]
    return (
        kmer_ids[first],
        starts[first] - bucket.bounds[kmer_ids[first]],
        np.add.reduceat(bucket.copies[kmer_ids[order]], group_starts),
    )

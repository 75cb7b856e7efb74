"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008) sets
aside the L longest lists, heap-merges the rest to find candidates that appear at least T - L times, and looks those
candidates up in the long lists by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from duebook.llm.arrays import lengths_to_offsets, changes, lengths_to_segment_ids

# Cost of a binary search probe relative to a heap step, from the paper's formula for the number of long lists.
PROBE_COST = 0.0085

# Returns the first remaining candidate set id at or after the given id, or None.
NextCandidateFn = Callable[[int], int | None]


def required_overlap(size: int, other_size: int, threshold: Fraction) -> int:
    """Return the minimum intersection size for sets of these sizes to reach the Jaccard threshold."""
    return -(
        -threshold.numerator
        * (size + other_size)
        // (threshold.numerator + threshold.denominator)
    )


def merge_skip(
    postings: Sequence[int],
    list_ranges: Iterable[tuple[int, int]],
    min_count: int,
    next_candidate: NextCandidateFn,
) -> Iterator[tuple[int, int]]:
    """Yield ``(set_id, count)`` for candidates in at least ``min_count`` lists. Each list is a range of ``postings``."""
    heap = [
        (postings[cursor], cursor, stop)
        for cursor, stop in list_ranges
        if cursor < stop
    ]
    heapify(heap)
    while len(heap) >= min_count:
        top, popped = heap[0][0], []
        while heap and heap[0][0] == top:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            if next_candidate(top) == top:
                yield top, len(popped)
            skip_to = next_candidate(top + 1)
        else:
            # Any id smaller than the head of the min_count-th list appears in too few lists.
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            skip_to = next_candidate(heap[0][0])
        if skip_to is None:
            return
        for _, cursor, stop in popped:
            cursor = bisect_left(postings, skip_to, cursor, stop)
            if cursor < stop:
                heappush(heap, (postings[cursor], cursor, stop))


class InvertedIndex:
    """Maps each element to a sorted posting list of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        sizes = np.array([len(elements) for elements in sets])
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        positions = np.arange(len(order))
        self._sets = len(sets)
        self._bounds = lengths_to_offsets(sizes)
        self._postings = lengths_to_segment_ids(sizes)[order]
        self._list_start = np.maximum.accumulate(positions * changes(elements[order]))
        self._entries = self._list_start * self._sets + self._postings
        self._place = np.empty_like(order)
        self._place[order] = positions

    def search(
        self, query_id: int, min_overlap: int, next_candidate: NextCandidateFn
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for candidates before ``query_id`` sharing at least ``min_overlap`` of its elements."""
        stops = self._place[self._bounds[query_id] : self._bounds[query_id + 1]]
        stops = stops[np.argsort(self._list_start[stops] - stops)]
        starts = self._list_start[stops]
        max_length = max(int(stops[0] - starts[0]), 2)
        n_long = min(
            int(min_overlap / (PROBE_COST * math.log2(max_length) + 1)), min_overlap - 1
        )
        short_lists = zip(starts[n_long:].tolist(), stops[n_long:].tolist())
        for set_id, overlap in merge_skip(
            memoryview(self._postings),
            short_lists,
            min_overlap - n_long,
            next_candidate,
        ):
            probes = starts[:n_long] * self._sets + set_id
            overlap += np.count_nonzero(
                self._entries[np.searchsorted(self._entries, probes)] == probes
            )
            if overlap >= min_overlap:
                yield set_id, overlap


def _compute_parity_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a parity bitmap per set. Hamming distance is a lower bound on the size of the symmetric difference."""
    n_bits = 64 * (1 + sum(map(len, sets)) // (64 * len(sets)))
    counts = (
        np.bincount((elements % n_bits).astype(np.int64), minlength=n_bits)
        for elements in sets
    )
    return np.array([np.packbits(count & 1).view(np.uint64) for count in counts])


def find_similar_pairs(
    sets: Sequence[np.ndarray], groups: np.ndarray, threshold: Fraction, spanning: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices and overlap of each similar pair. ``sets`` must be non-empty sets sorted by ascending size.

    Sets with the same label in ``groups`` are not compared. With ``spanning``, each match merges its two groups in
    place under the smaller label, so a cluster of near duplicates costs one search per set rather than one per pair.
    """
    sizes = np.array([len(elements) for elements in sets])
    bitmaps = _compute_parity_bitmaps(sets)
    index = None
    candidates = np.empty(0, np.int64)

    def next_candidate(set_id: int) -> int | None:
        position = bisect_left(candidates, set_id)
        return int(candidates[position]) if position < len(candidates) else None

    for query_id, size in enumerate(sizes.tolist()):
        # The paper's length and checksum filters prune sets that can't reach the required overlap before the merge.
        min_overlaps = required_overlap(size, sizes[:query_id], threshold)
        hamming_distances = np.bitwise_count(
            bitmaps[:query_id] ^ bitmaps[query_id]
        ).sum(axis=1, dtype=np.int64)
        passes_filters = (min_overlaps <= sizes[:query_id]) & (
            hamming_distances <= size + sizes[:query_id] - 2 * min_overlaps
        )
        candidates = np.flatnonzero(
            passes_filters & (groups[:query_id] != groups[query_id])
        )
        if not len(candidates):
            continue
        index = index or InvertedIndex(sets)
        for set_id, overlap in index.search(
            query_id, int(min_overlaps[candidates[0]]), next_candidate
        ):
            if overlap >= min_overlaps[set_id]:
                yield set_id, query_id, overlap
                if spanning:
                    target_group, source_group = sorted(
                        (groups[set_id], groups[query_id])
                    )
                    groups[groups == source_group] = target_group
                    candidates = candidates[groups[candidates] != target_group]

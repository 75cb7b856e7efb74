"""Shingle sets, and signatures that route similar sets to the same task with no false negatives.

The hash space is split into partitions, and a set's elements in each partition form one signature. Similar sets
differ in so few elements that some of their signatures must match (the pigeonhole filter of Arasu, Ganti and Kaushik,
"Efficient Exact Set-Similarity Joins", 2006), while unrelated sets almost never match on a whole partition.

The number of partitions depends on the *size class*, the bit length of the smaller set's size.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    changes,
    concat_ranges,
    mix64,
)
from duebook.llm.words import CharacterBuffer

# A signature's lowest bits encode its size class.
_NUM_SIZE_CLASSES = 32


@dataclass(frozen=True)
class Shingling:
    """Shingles of ``words`` consecutive words. Two sets are similar if their Jaccard index is at least ``threshold``."""

    words: int
    threshold: Fraction

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> "Shingling":
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )
        return cls(shingle_words, Fraction(threshold).limit_denominator(10**6))

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-empty text with fewer than ``words`` words forms a single shingle.
        """
        characters = CharacterBuffer(texts)
        words = characters.words()
        widths = np.minimum(words.counts, self.words)
        counts = (words.counts - widths + 1) * (widths > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        rolling_hash = RollingHash(words.hashes(characters.ascii_lower_case()))
        shingles = rolling_hash.between(starts, starts + np.repeat(widths, counts))
        return [
            hashes[changes(hashes)]
            for hashes in map(
                np.sort, np.split(shingles, lengths_to_offsets(counts)[1:-1])
            )
        ]

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's signatures. Any similar set shares more than :meth:`spare` of them in some size class."""
        size = len(shingles)
        signatures = [np.empty(0, np.uint64)]
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        for size_class in range(
            max(math.ceil(size * self.threshold).bit_length(), 1), size.bit_length() + 1
        ):
            max_size = 2**size_class - 1
            min_matches = self._spare(size_class) + 1
            partition_ids = np.arange(
                self._most_differences(max_size) + min_matches, dtype=np.uint64
            )
            bounds = np.append(
                np.searchsorted(
                    shingles,
                    partition_ids * np.uint64((2**64 - 1) // len(partition_ids)),
                ),
                size,
            )
            # Matching partitions have equal sizes, so both sets rank them in the same order and need only their largest.
            num_signatures = self._most_differences(min(size, max_size)) + min_matches
            top_partitions = np.argsort(bounds[:-1] - bounds[1:], kind="stable")[
                :num_signatures
            ]
            checksums = (
                prefix_sums[bounds[top_partitions + 1]]
                - prefix_sums[bounds[top_partitions]]
                + partition_ids[top_partitions]
            )
            signatures.append(
                mix64(checksums) * np.uint64(_NUM_SIZE_CLASSES) + np.uint64(size_class)
            )
        return np.concatenate(signatures).view(np.int64)

    def spare(self, signature: Column) -> Column:
        """Return how many signatures in this size class each set may drop, provided all sets drop in the same order."""
        return F.lit(
            [self._spare(size_class) for size_class in range(_NUM_SIZE_CLASSES)]
        )[get_size_class(signature)]

    def _spare(self, size_class: int) -> int:
        return 2 + self._most_differences(2**size_class) // 4

    def _most_differences(self, size: int) -> int:
        """Return the maximum size of the symmetric difference of two similar sets, if either has ``size`` elements."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )


def get_size_class(signature: Column) -> Column:
    return F.pmod(signature, F.lit(_NUM_SIZE_CLASSES)).cast("int")

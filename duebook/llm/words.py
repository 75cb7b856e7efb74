"""Vectorised word splitting over small batches of texts stored as a single code point array."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_true_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE, SYMBOL, DIGIT, LETTER, CAPITAL = range(5)

# Polynomial hashes of very long strings are open to crafted collisions, so longer words are hashed with xxHash.
_LONG_WORD_LENGTH = 64
# Beyond the first two planes of Unicode, the only combining marks are variation selectors.
_COMBINING_MARKS_END = 0x20000


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


@cache
def _get_unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return character class and lowercase lookup tables indexed by code point. Combining marks count as letters."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codes.view("U1")
    predicates = {
        SPACE: np.char.isspace,
        DIGIT: np.char.isnumeric,
        LETTER: np.char.isalpha,
        CAPITAL: np.char.isupper,
    }
    char_classes = np.full(len(codes), SYMBOL, np.uint8)
    for char_class, predicate in predicates.items():
        char_classes[predicate(characters)] = char_class
    char_classes[
        [
            code
            for code in range(_COMBINING_MARKS_END)
            if unicodedata.category(chr(code))[0] == "M"
        ]
    ] = LETTER
    lowercase_table = codes.copy()
    uppercase_codes = np.flatnonzero(char_classes == CAPITAL)
    lowercase_table[uppercase_codes] = [
        ord(chr(code).lower()[0]) for code in uppercase_codes
    ]
    return char_classes, lowercase_table


class CharacterBuffer:
    """Concatenated texts, each terminated by a newline so that no word spans two texts."""

    def __init__(self, texts: Sequence[str]):
        self.joined = "\n".join([*texts, ""])
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        self.bounds = lengths_to_offsets([len(text) + 1 for text in texts])

    @cached_property
    def kinds(self) -> np.ndarray:
        return _get_unicode_tables()[0].take(self.codes)

    def lower_case(self) -> np.ndarray:
        return _get_unicode_tables()[1].take(self.codes)

    def ascii_lower_case(self) -> np.ndarray:
        return self.codes + (
            (self.codes >= ord("A")) & (self.codes <= ord("Z"))
        ) * np.uint8(ord("a") - ord("A"))

    def words(self) -> "Words":
        """Split on ASCII whitespace, consistent with :data:`WORD_PATTERN`."""
        codes = self.codes
        return Words(
            self, *find_true_runs((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)))
        )

    def terms(self) -> "Words":
        """Return the runs of letters and digits, in any script."""
        return Words(self, *find_true_runs(self.kinds >= DIGIT))


class Words:
    """Ordered word spans in a :class:`CharacterBuffer`. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    def __init__(
        self, characters: CharacterBuffer, starts: np.ndarray, stops: np.ndarray
    ):
        self.characters = characters
        self.starts = starts
        self.stops = stops
        self.bounds = np.searchsorted(starts, characters.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, codes: np.ndarray | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using ``codes`` instead of the original code points if given."""
        codes = self.characters.codes if codes is None else codes
        hashes = RollingHash(codes).between(self.starts, self.stops)
        for i in np.flatnonzero(self.stops - self.starts > _LONG_WORD_LENGTH):
            hashes[i] = xxhash.xxh3_64_intdigest(
                codes[self.starts[i] : self.stops[i]].tobytes()
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return lengths_to_segment_ids(window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def offsets(
        self, text_ids: np.ndarray | int, start_word: np.ndarray, stop_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges ``[start_word, stop_word)`` to start and end code point offsets within their texts."""
        text_starts = self.characters.bounds[text_ids]
        return (
            self.starts[start_word] - text_starts,
            self.stops[stop_word - 1] - text_starts,
        )

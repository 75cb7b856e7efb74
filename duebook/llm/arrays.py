"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from functools import cache

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWER_COUNT = 2**19


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _compute_powers(count: int) -> tuple[np.ndarray, ...]:
    """Return the first ``count`` powers of the hash base and of its modular inverse."""
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )


@cache
def _get_cached_powers() -> tuple[np.ndarray, ...]:
    return _compute_powers(_CACHED_POWER_COUNT)


class RollingHash:
    """Constant-time Karp-Rabin hashing of any slice of a sequence. Equal slices hash equally at any position."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = (
            _get_cached_powers()
            if len(values) < _CACHED_POWER_COUNT
            else _compute_powers(len(values) + 1)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + 1) * powers[: len(values)], out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[stops] - self._sums[starts]) * self._inverses[starts])

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``window_size`` values."""
        return self.between(
            slice(max(len(self._sums) - window_size, 0)), slice(window_size, None)
        )


def sliding_window_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window. Ties resolve to the rightmost index.

    Each pass merges two overlapping or adjacent windows, so the number of passes is logarithmic in ``window_size``.
    """
    offsets = np.zeros(len(values), np.min_scalar_type(window_size))
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        take_right = values[step:] <= values[:-step]
        offsets = offsets[:-step] * ~take_right + (offsets[step:] + step) * take_right
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return np.arange(len(offsets)) + offsets


def build_list_array(list_offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list of structs per sequence."""
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), structs)

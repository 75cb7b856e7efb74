"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for each k-gram of ``gram`` code points. In each window of ``window`` consecutive hashes,
the minimum (the rightmost on ties) is selected along with its position. Two texts with a common substring of
``gram + window - 1`` code points therefore share a fingerprint, and matches shorter than ``gram`` are never detected.

A text with fewer hashes than a window is treated as one window, and a text shorter than a k-gram as one k-gram, so
every text, even an empty one, has a fingerprint. Null texts are treated as empty, and texts are never truncated. Rows
are processed independently, so ids, duplicate rows and empty tables need no special handling.
"""

import base64
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    changes,
    build_list_array,
    concat_ranges,
    sliding_window_argmin,
)
from duebook.llm.words import CharacterBuffer
from duebook.llm.workers import decode_texts, map_texts, with_text_columns

FINGERPRINT_DTYPE = np.dtype([("hash", ">u8"), ("position", ">u4")])


@dataclass(frozen=True)
class Winnowing:
    """Winnowing parameters. The defaults detect any common substring of 50 code points and keep about 1 hash in 18."""

    gram: int = 16
    window: int = 35

    def __post_init__(self):
        if min(self.gram, self.window) < 1:
            raise ValueError("gram and window must be at least 1")

    def prints(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's fingerprints as :data:`FINGERPRINT_DTYPE` records, sorted by position."""
        characters = CharacterBuffer(texts)
        offsets = characters.bounds[:-1]
        lengths = np.diff(characters.bounds) - 1
        rolling_hash = RollingHash(characters.codes)
        hashes = rolling_hash.sliding(self.gram)
        n_grams = np.maximum(lengths - self.gram + 1, 0)
        argmins = sliding_window_argmin(hashes, self.window)[
            concat_ranges(offsets, np.maximum(n_grams - self.window + 1, 0))
        ]
        short_texts = zip(
            offsets[n_grams < self.window], n_grams[n_grams < self.window]
        )
        short_argmins = [
            offset + _rightmost_argmin(hashes[offset : offset + count])
            for offset, count in short_texts
        ]

        starts = np.sort(
            np.concatenate(
                [argmins[changes(argmins)], np.array(short_argmins, np.int64)]
            )
        )
        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        fingerprints = np.empty(len(starts), FINGERPRINT_DTYPE)
        fingerprints["hash"] = rolling_hash.between(
            starts, starts + np.minimum(lengths, self.gram)[text_idx]
        )
        fingerprints["position"] = starts - offsets[text_idx]
        return np.split(fingerprints, np.searchsorted(starts, offsets[1:]))


def _rightmost_argmin(hashes: np.ndarray) -> int:
    return len(hashes) - 1 - np.argmin(hashes[::-1]) if len(hashes) else 0


def as_text(prints: np.ndarray) -> str:
    """Encode fingerprints as Base64, 16 characters per record."""
    return base64.b64encode(prints.tobytes()).decode()


def decode_fingerprint(encoded: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(encoded), FINGERPRINT_DTYPE)


def likeness(prints: np.ndarray, other: np.ndarray) -> float:
    """Return the Jaccard similarity of the hashes in two fingerprint arrays."""
    hashes = set(prints["hash"].tolist())
    other_hashes = set(other["hash"].tolist())
    overlap = len(hashes & other_hashes)
    return overlap / (len(hashes) + len(other_hashes) - overlap)


def with_fingerprints(docs: DataFrame, winnowing: Winnowing = Winnowing()) -> DataFrame:
    """Add or replace ``prints``, an array of ``(hash, position)``. Explode it and join on the hash to find matches."""

    def fingerprint_batch(texts):
        per_text = winnowing.prints(texts)
        records = np.concatenate(per_text)
        offsets = lengths_to_offsets([len(text_prints) for text_prints in per_text])
        return {
            "prints": build_list_array(
                offsets,
                **{
                    name: records[name].astype(np.int64)
                    for name in FINGERPRINT_DTYPE.names
                },
            )
        }

    return with_text_columns(
        docs, fingerprint_batch, "prints array<struct<hash: long, position: long>>"
    )


def compare_texts(
    df: DataFrame, other_cols: Mapping[str, str], winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Compare each row's ``text`` with other text columns in that row, such as its earlier and later versions.

    ``other_cols`` maps a name to a column. The text columns are replaced by ``fingerprint`` and, for each name,
    ``<name>_fingerprint`` and the :func:`likeness` score ``near_<name>``. Existing columns with those names are
    overwritten; all others are preserved.
    """
    new_cols = {"fingerprint": "string"} | {
        f"{name}_fingerprint": "string" for name in other_cols
    }
    new_cols |= {f"near_{name}": "double" for name in other_cols}
    # Arrow functions don't support all column names, so pack the passthrough columns into one struct.
    # A dummy field keeps the struct non-empty.
    passthrough_cols = df.drop("text", *other_cols.values(), *new_cols).columns
    passthrough_struct = F.struct(
        F.lit(0).alias("text"),
        *(f"`{name.replace('`', '``')}`" for name in passthrough_cols),
    )
    other_texts = (
        F.col(column).cast("string").alias(f"text_{name}")
        for name, column in other_cols.items()
    )
    packed = df.select(
        passthrough_struct.alias("kept"), F.col("text").cast("string"), *other_texts
    )

    def compare_batch(batch, texts):
        fingerprints = winnowing.prints(texts)
        columns = {
            "kept": batch["kept"],
            "fingerprint": list(map(as_text, fingerprints)),
        }
        for name in other_cols:
            other_fingerprints = winnowing.prints(decode_texts(batch[f"text_{name}"]))
            columns[f"{name}_fingerprint"] = list(map(as_text, other_fingerprints))
            columns[f"near_{name}"] = list(
                map(likeness, fingerprints, other_fingerprints)
            )
        return columns

    schema = ", ".join(
        [packed.select("kept").schema.toDDL(), *map(" ".join, new_cols.items())]
    )
    return (
        map_texts(packed, compare_batch, schema)
        .select("kept.*", *new_cols)
        .drop("text")
    )

"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed, sparse *index vector* with a few +1 and -1 entries derived from its hash. Its *context vector*
is the sum of its neighbours' index vectors over the corpus, so words used in similar contexts have similar vectors.
Partial sums are merged across partitions by addition. Runs of symbols count as words, and case is preserved.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import changes, lengths_to_segment_ids
from duebook.llm.words import DIGIT, SPACE, CharacterBuffer, Words
from duebook.llm.workers import ColumnBatch, map_partitions, iter_text_chunks

DIMENSIONS = 64

# (shift, sign) of each non-zero index vector entry. The shift selects the hash bits that determine its position.
_PROJECTION_ENTRIES = ((40, 1), (46, -1), (52, 1), (58, -1))
# Very long texts are pooled in batches of this many words.
_POOLING_BATCH_SIZE = 4096


def _hash_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens (alphanumeric runs and symbol runs) and each text's offset into them."""
    characters = CharacterBuffer(texts)
    char_classes = np.minimum(characters.kinds, DIGIT)
    run_starts = np.flatnonzero(changes(char_classes))
    token_runs = np.flatnonzero(char_classes[run_starts] != SPACE)
    words = Words(characters, run_starts[token_runs], run_starts[token_runs + 1])
    return words.hashes().view(np.int64), words.bounds


def _accumulate_context_vectors(sums: np.ndarray, texts: list[str]) -> None:
    """Update ``sums`` in place, adding left neighbours to a vector's first half and right neighbours to its second."""
    hashes, bounds = _hash_tokens(texts)
    right_indices = np.flatnonzero(~changes(lengths_to_segment_ids(np.diff(bounds))))
    left = hashes[right_indices - 1]
    right = hashes[right_indices]
    half_dim = DIMENSIONS // 2
    for word, neighbour, dim_offset in ((right, left, 0), (left, right, half_dim)):
        base_offsets = (word & (len(sums) - 1)) * DIMENSIONS + dim_offset
        for shift, sign in _PROJECTION_ENTRIES:
            np.add.at(
                sums.ravel(),
                base_offsets + (neighbour >> shift & (half_dim - 1)),
                sums.dtype.type(sign),
            )


@dataclass(frozen=True)
class WordVectors:
    """L2-normalised context vectors in a fixed-size table indexed by word hash. Colliding words share a row."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, table_bits: int) -> "WordVectors":
        """Train on the full corpus. Each task emits one table of partial sums, regardless of its input size."""

        def compute_partial_sums(batches) -> Iterator[ColumnBatch]:
            sums = np.zeros((2**table_bits, DIMENSIONS), np.int32)
            for _, texts in iter_text_chunks(batches):
                _accumulate_context_vectors(sums, texts)
            nonzero_rows = np.flatnonzero(sums.any(axis=1))
            yield {
                "row": nonzero_rows,
                "sums": pa.FixedSizeListArray.from_arrays(
                    sums[nonzero_rows].ravel(), DIMENSIONS
                ),
            }

        partial_sums_df = map_partitions(
            docs.select(F.col("text").cast("string")),
            compute_partial_sums,
            "row int, sums array<int>",
        )
        sum_exprs = (
            F.sum(F.col("sums")[dim]).cast("float") for dim in range(DIMENSIONS)
        )
        totals_df = (
            partial_sums_df.repartition("row")
            .groupBy("row")
            .agg(F.array(*sum_exprs).alias("sums"))
        )
        table = np.zeros((2**table_bits, DIMENSIONS), np.float32)
        for batch in totals_df.toArrow().to_batches():
            table[batch["row"].to_numpy()] = (
                batch["sums"].flatten().to_numpy().reshape(-1, DIMENSIONS)
            )
        return cls(table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1))

    def pool(self, texts: list[str]) -> np.ndarray:
        """Return each text's word vector mean and second moment, word repetition rate and adjacent-word similarity.

        Averages are smoothed with a small pseudo-count so that very short texts don't produce extreme values.
        """
        hashes, bounds = _hash_tokens(texts)
        row_indices = hashes & (len(self.table) - 1)
        pooled = np.zeros((len(texts), 2 * DIMENSIONS + 3))
        for sums, start, stop in zip(pooled, bounds.tolist(), bounds[1:].tolist()):
            sums[-3] = np.count_nonzero(~changes(np.sort(row_indices[start:stop])))
            for batch_start in range(start, stop, _POOLING_BATCH_SIZE):
                with_lookahead = self.table[
                    row_indices[
                        batch_start : min(batch_start + _POOLING_BATCH_SIZE + 1, stop)
                    ]
                ]
                vectors = with_lookahead[:_POOLING_BATCH_SIZE]
                cosines = np.einsum("ij,ij->i", with_lookahead[:-1], with_lookahead[1:])
                sums[:DIMENSIONS] += vectors.sum(axis=0)
                sums[DIMENSIONS:-3] += np.einsum("ij,ij->j", vectors, vectors)
                sums[-2:] += cosines.sum(), np.count_nonzero(cosines > 1 - 1e-6)
        return (pooled / (np.diff(bounds)[:, None] + 4)).astype(np.float32)

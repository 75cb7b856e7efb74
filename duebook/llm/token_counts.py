"""Exact token counting that encodes each distinct pre-token about once per worker, without shuffling pre-tokens.

A byte-level BPE tokenizer never merges across pre-tokens, so a text's count is the sum of its pre-tokens' counts.
Counts are looked up in two tiers: a broadcast hash table of frequent pre-tokens, then a bounded LRU cache in each
Python worker. Cache misses are encoded by the tokenizer library.
"""

import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from duebook.llm.arrays import lengths_to_offsets, mix64
from duebook.llm.vocabularies import Vocabulary
from duebook.llm.workers import (
    ColumnBatch,
    map_partitions,
    iter_text_chunks,
    with_text_columns,
)

MAX_CACHE_ENTRIES = 2**18
# Longer pre-tokens rarely repeat, so they are not cached. This also bounds the cache size in bytes.
_MAX_CACHED_BYTES = 64
_KEY_BYTES = 15
_SAMPLE_TASKS = 8

_UNKNOWN, _SPACE, _VISIBLE, _ALPHANUMERIC, _PUNCTUATION = range(5)
# Character class implied by each UTF-8 byte. Only the lead bytes C2, E1, E2 and E3 can start non-ASCII whitespace.
# An apostrophe may start a contraction, so it is not classed as punctuation.
_BYTE_CLASS_PATTERNS = {
    _SPACE: rb"[\x20\x09-\x0D]",
    _VISIBLE: rb"['\xC3-\xE0\xE4-\xF4]",
    _ALPHANUMERIC: rb"[A-Za-z0-9]",
    _PUNCTUATION: rb"[!-&(-/:-@\[-`{-~]",
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class, pattern in _BYTE_CLASS_PATTERNS.items()
            if re.match(pattern, bytes([byte]))
        ),
        _UNKNOWN,
    )
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def with_token_counts(
    docs: DataFrame,
    tokenizer: str | os.PathLike = "byte_bpe_50k.json",
    table_bits: int = 18,
    warm_up_documents: int = 10_000,
) -> DataFrame:
    """Add or replace ``n_tokens``, the tokenizer library's token count for the text, without adding special tokens.

    Args:
        tokenizer: Path to a ``.json``, ``.tiktoken`` or ``.model`` file. Tokenizers other than plain byte-level BPE
            may merge across words, so they encode whole texts.
        table_bits: The broadcast lookup table has ``2**table_bits`` slots of 17 bytes each.
        warm_up_documents: Approximate number of documents sampled to populate the table. Affects performance only.

    Null text is treated as empty, and long texts are not truncated. Special token strings in a text follow the
    library's default handling. Rows are processed independently, so ids, duplicate rows and empty input need no
    special handling.
    """
    sc = docs.sparkSession.sparkContext
    vocabulary_bc = sc.broadcast(Vocabulary.read(tokenizer))

    def find_frequent_pieces(batches) -> Iterator[ColumnBatch]:
        token_counter = _get_token_counter(vocabulary_bc.value)
        chunk_counts = Counter()
        for _, texts in iter_text_chunks(batches):
            pieces = token_counter.split(texts)[0]
            chunk_counts.update(
                pieces.filter(pc.less_equal(pc.binary_length(pieces), _KEY_BYTES))
                .unique()
                .tolist()
            )
            if len(chunk_counts) > 2**table_bits:
                chunk_counts = Counter(
                    dict(chunk_counts.most_common(2**table_bits // 2))
                )
        top_pieces = dict(chunk_counts.most_common(2**table_bits // 4))
        yield {
            "piece": list(top_pieces),
            "chunks": list(top_pieces.values()),
            "tokens": list(map(token_counter.length, top_pieces)),
        }

    sample_df = docs.select(docs.text.cast("string")).sample(
        min(1.0, warm_up_documents / max(docs.count(), 1)), seed=0
    )
    piece_stats_df = map_partitions(
        sample_df.repartition(_SAMPLE_TASKS),
        find_frequent_pieces,
        "piece binary, chunks long, tokens int",
    )
    table_bc = sc.broadcast(LengthTable.of(piece_stats_df.toArrow(), table_bits))

    def count_tokens(texts):
        return {
            "n_tokens": _get_token_counter(vocabulary_bc.value).count(
                texts, table_bc.value
            )
        }

    return with_text_columns(docs, count_tokens, "n_tokens long")


@dataclass(frozen=True)
class LengthTable:
    """Direct-mapped hash table of token counts for short pre-tokens. Slots store the full key, so hits are exact."""

    heads: np.ndarray
    tails: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, piece_stats: pa.Table, bits: int) -> "LengthTable":
        """Build from ``(piece, chunks, tokens)`` rows. On a collision, keep the piece seen in the most chunks."""
        ranked = piece_stats.group_by(["piece", "tokens"]).aggregate(
            [("chunks", "sum")]
        )
        ranked = ranked.sort_by([("chunks_sum", "descending")])
        table = cls(
            np.zeros(2**bits, np.uint64),
            np.zeros(2**bits, np.uint64),
            np.zeros(2**bits, np.uint8),
        )
        heads, tails, slots = table._address(
            ranked["piece"].combine_chunks().cast(pa.large_binary())
        )
        used_slots, first_indices = np.unique(slots, return_index=True)
        table.heads[used_slots], table.tails[used_slots] = (
            heads[first_indices],
            tails[first_indices],
        )
        table.tokens[used_slots] = ranked["tokens"].to_numpy()[first_indices]
        return table

    def get(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        """Return each piece's token count, or 0 if it is not in the table."""
        heads, tails, slots = self._address(pieces)
        return (
            self.tokens[slots]
            * ((self.heads[slots] == heads) & (self.tails[slots] == tails))
        ).astype(np.int64)

    def _address(
        self, pieces: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's key head (first 8 bytes), key tail (next 7 bytes and its length) and slot index."""
        _, offsets_buffer, data = pieces.buffers()
        bounds = np.frombuffer(offsets_buffer, np.int64)[
            pieces.offset : pieces.offset + len(pieces) + 1
        ]
        padded = (data.to_pybytes() if data else b"") + bytes(16)
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        starts = bounds[:-1]
        lengths = np.minimum(np.diff(bounds), _KEY_BYTES + 1)
        heads = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        tails = (
            uint64_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
            | lengths.astype(np.uint64) << 56
        )
        return (
            heads,
            tails,
            (mix64(heads + mix64(tails)) & np.uint64(len(self.tokens) - 1)).astype(
                np.int64
            ),
        )


class TokenCounter:
    """Per-worker tokenizer with an LRU cache of token counts."""

    def __init__(self, vocabulary: Vocabulary):
        self._encode, self._specials = _load_tokenizer(vocabulary)
        self._cached = lru_cache(MAX_CACHE_ENTRIES)(self._encoded_length)

    def count(self, texts: list[str], table: LengthTable) -> np.ndarray:
        pieces, bounds = self.split(texts)
        token_counts = table.get(pieces)
        miss_indices = np.flatnonzero(token_counts == 0)
        misses = pieces.take(miss_indices).dictionary_encode()
        token_counts[miss_indices] = np.array(
            list(map(self.length, misses.dictionary.tolist()))
        )[misses.indices.to_numpy()]
        return np.diff(lengths_to_offsets(token_counts)[bounds])

    def length(self, piece: bytes) -> int:
        return (
            self._cached(piece)
            if len(piece) <= _MAX_CACHED_BYTES
            else self._encoded_length(piece)
        )

    def _encoded_length(self, piece: bytes) -> int:
        return len(self._encode(piece.decode()))

    def split(self, texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Split texts into pieces, returning a flat array of pieces and each text's offset into it.

        Texts are split only where the bytes guarantee a pre-token boundary, regardless of the library's Unicode
        version. A piece is almost always a single pre-token; otherwise the library splits it further when encoding.
        """
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        text_offsets = lengths_to_offsets([len(text) for text in encoded])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._specials is not None:
            byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
            before = byte_classes[:-1]
            after = byte_classes[1:]
            is_boundary[:-2] = (before == _SPACE) & (after >= _VISIBLE)
            # Ignore the lookahead at each text's last byte, since the next byte belongs to another text.
            is_boundary[text_offsets[1:] - 1] = False
            is_boundary[1:] |= is_boundary[:-1] & (
                np.frombuffer(data, np.uint8) != ord(" ")
            )
            is_boundary[1:-1] |= (before >= _VISIBLE) & (after == _SPACE)
            is_boundary[1:-1] |= (before == _ALPHANUMERIC) & (after == _PUNCTUATION)
            for special_token in self._specials:
                start = data.find(special_token)
                while start >= 0:
                    is_boundary[max(start - 1, 0) : start + len(special_token)] = False
                    start = data.find(special_token, start + 1)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ), np.searchsorted(offsets, text_offsets)


@lru_cache(maxsize=2)
def _get_token_counter(vocabulary: Vocabulary) -> TokenCounter:
    return TokenCounter(vocabulary)


def _load_tokenizer(
    vocabulary: Vocabulary,
) -> tuple[Callable[[str], list], list[bytes] | None]:
    """Return the encode function and the special tokens to keep intact (None if texts must not be split at all)."""
    if vocabulary.suffix == ".model":
        return (
            sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content).encode,
            None,
        )
    if vocabulary.suffix != ".json":
        return vocabulary.as_tiktoken().encode_ordinary, []
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= pre_tokenizer_config.items()
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
    special_tokens = (
        [token.content.encode() for token in added_tokens]
        if is_plain_byte_level
        else None
    )
    return lambda text: tokenizer.encode(text, add_special_tokens=False), special_tokens

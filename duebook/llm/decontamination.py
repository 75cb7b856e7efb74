"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

A text's *template* is its lowercased words with a typed placeholder for each *slot*: a number, a capitalised word
or a unit. Sliding windows over the templates are hashed and joined on the hash. Matching windows with the same
relative offset form a span, which is reported if it is long enough and its slots are consistent: a value repeated in
the item is also repeated in the document, and distinct values stay distinct. Windows over the raw words are joined
too, so a copy with different casing, where names can't be recognised, is still detected.

Every text is tokenized twice. Word-level tokenization ignores punctuation and spacing. Phrase-level tokenization
treats a multi-word name or quantity as one slot, so "Bob" can match "Mary Ann", and "$5" "twenty-five euros".

A null text has no words, and a text or item shorter than one window matches nothing. Texts are never truncated.
Duplicate rows get the same result, and null ids are treated like any other id; items that share an id count as one
item. An empty corpus returns no rows, and an empty benchmark flags no documents.
"""

from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    changes,
    lengths_to_segment_ids,
    find_true_runs,
)
from duebook.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    join_doc_results,
)
from duebook.llm.words import CAPITAL, DIGIT, CharacterBuffer, Words
from duebook.llm.workers import ColumnBatch, map_partitions, iter_text_chunks
from duebook.sinks.scratch import stage

# Spelled-out numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of length, mass, volume, time, currency, etc. Regular plurals ending in "s" also match.
UNIT_WORDS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree watt volt joule calorie""".split()
# Unit symbols, and units without a regular plural.
UNIT_SYMBOLS = """mm cm m km ft yd mi mg g kg oz lb lbs ml l sec min h hr hrs mph kph usd eur gbp kw kwh
    inch inches foot feet yen percent celsius fahrenheit""".split()
# Words that often start a sentence. Even when capitalised, they are not merged into a following name.
SENTENCE_START_WORDS = """a after also an and as at because before but by can did does each every for from given how if in is
    last later next now on since so suppose the then today what when where which while who why will with
    yesterday""".split()

_LITERAL, _NUMBER, _NAME, _UNIT = range(4)
_WINDOW_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, doc_id long, by_phrase boolean, shape long, position int, length int, start int, end int, "
    "slots array<long>"
)


@dataclass(frozen=True)
class Matching:
    """Settings for matching documents against benchmark items.

    Attributes:
        window_words: Number of words per window.
        min_literals: Minimum literal (non-slot) words in a template window. Windows with fewer are too generic to use.
        min_words: Minimum number of words a span must cover, unless it covers the whole item.
        min_consistency: Minimum fraction of a span's distinct value pairs that must map one-to-one.
        filter_bits: Log2 of the broadcast Bloom filter's size in bits. Only affects performance.
    """

    window_words: int = 8
    min_literals: int = 4
    min_words: int = 13
    min_consistency: float = 0.8
    filter_bits: int = 26


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Return one row per document span that matches an item in ``benchmark`` ``(item_id, text)``.

    The output has ``doc_id``, ``item_id``, the span's ``start`` and exclusive ``end`` in code points, ``n_words``,
    the item ``coverage``, the slot ``consistency`` and ``n_changed``, the number of replaced values. Overlapping
    spans from the same item are merged into one row with the metrics of the longest; if that is a phrase-level match,
    each slot counts as one word. Uncontaminated documents produce no rows, and duplicate rows are reported once.
    Other columns are ignored.
    """
    return _detect_leaks(docs, benchmark, config).drop(*DOC_KEY)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Return the rows for which :func:`find_leaks` finds no match, with all columns unchanged."""
    return join_doc_results(
        docs,
        stage(_detect_leaks(docs, benchmark, config).select(*DOC_KEY).distinct()),
        "left_anti",
    )


def _detect_leaks(docs: DataFrame, benchmark: DataFrame, config: Matching) -> DataFrame:
    items = select_keyed_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    item_windows = stage(_extract_windows(items, config))
    bloom_bc = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_windows.select("shape"), config.filter_bits)
    )
    candidate_windows = _extract_windows(select_keyed_texts(docs), config, bloom_bc)

    position = F.col("position")
    width = config.window_words
    matches = candidate_windows.join(
        item_windows.select("shape", F.struct("*").alias("item")), "shape"
    ).select(
        *DOC_KEY,
        "doc_id",
        F.col("item.doc_id").alias("item_id"),
        F.col("item.length").alias("item_words"),
        "by_phrase",
        (position - F.col("item.position")).alias("shift"),
        "position",
        "start",
        "end",
        F.arrays_zip(
            F.col("item.slots").alias("was"), F.col("slots").alias("now")
        ).alias("pairs"),
    )
    alignment_key = (*DOC_KEY, "doc_id", "item_id", "item_words", "by_phrase", "shift")
    # After deduplication, each alignment has at most two matches per item word, which bounds the partition size.
    new_words = F.least(
        position
        - F.lag(position).over(Window.partitionBy(*alignment_key).orderBy(position)),
        F.lit(width),
    )
    spans = (
        matches.distinct()
        .withColumn("fresh", new_words)
        .groupBy(*alignment_key)
        .agg(
            F.min("start").cast("long").alias("start"),
            F.max("end").cast("long").alias("end"),
            F.sum("fresh").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"),
        )
        .filter(F.col("n_words") >= F.least(F.lit(config.min_words), "item_words"))
    )
    pairs = F.col("pairs")
    scored_spans = spans.select(
        *DOC_KEY,
        *("doc_id", "item_id", "start", "end", "n_words"),
        (F.col("n_words") / F.col("item_words")).alias("coverage"),
        _consistency_score(pairs).alias("consistency"),
        F.size(F.filter(pairs, lambda pair: pair.was != pair.now))
        .cast("long")
        .alias("n_changed"),
    )
    return _merge_overlapping_spans(
        scored_spans.filter(F.col("consistency") >= config.min_consistency)
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans from the same item, such as the word-level and phrase-level matches of one copy."""
    pair_key = (*DOC_KEY, "doc_id", "item_id")
    by_start = Window.partitionBy(*pair_key).orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opening",
        F.when(F.col("start") >= F.coalesce(prev_max_end, F.lit(0)), F.col("start")),
    )
    grouped = flagged.withColumn("start", F.max("opening").over(by_start)).groupBy(
        *pair_key, "start"
    )
    longest = F.max(F.struct("n_words", "coverage", "consistency", "n_changed"))
    return grouped.agg(F.max("end").alias("end"), longest.alias("longest")).select(
        *pair_key, "start", "end", "longest.*"
    )


def _consistency_score(pairs: Column) -> Column:
    """Return 1 if the distinct pairs map item values one-to-one to document values; each conflict lowers the score."""
    distinct_count = F.least(
        *(F.size(F.array_distinct(pairs[side])) for side in ("was", "now"))
    )
    return F.coalesce(F.try_divide(distinct_count, F.size(pairs)), F.lit(1.0))


@dataclass(frozen=True)
class BloomFilter:
    """A fixed-size blocked Bloom filter over 64-bit hashes. Each hash sets three bits in a single 64-bit word."""

    words: np.ndarray

    SHIFTS = (40, 48, 56)

    @classmethod
    def of(cls, hashes: DataFrame, log2_bits: int) -> "BloomFilter":
        words = np.zeros(max(2**log2_bits // 64, 1), np.int64)
        hash_col = hashes[0]
        bit_positions = (
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in cls.SHIFTS
        )
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), bit)
            for bit in bit_positions
        ]
        word_masks = (
            hashes.groupBy(hash_col.bitwiseAND(len(words) - 1))
            .agg(*map(F.bit_or, masks))
            .toArrow()
        )
        for column in word_masks.columns[1:]:
            words[word_masks[0].to_numpy()] |= column.to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        masks = np.bitwise_or.reduce(
            [1 << (hashes >> shift & 63) for shift in self.SHIFTS]
        )
        return self.words[hashes & (len(self.words) - 1)] & masks == masks


@cache
def _get_placeholder_lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the number and unit words, and the placeholder type of each."""
    units = [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS), *UNIT_SYMBOLS]
    hashes = CharacterBuffer([*NUMBER_WORDS, *units]).words().hashes()
    order = np.argsort(hashes)
    return (
        hashes[order],
        np.repeat([_NUMBER, _UNIT], [len(NUMBER_WORDS), len(units)])[order],
    )


@cache
def _get_sentence_start_hashes() -> np.ndarray:
    return CharacterBuffer(SENTENCE_START_WORDS).words().hashes()


class _Reading(NamedTuple):
    """Texts tokenized into words or phrases, with each token's lowercase hash and, for slots, its placeholder type."""

    words: Words
    values: np.ndarray
    placeholders: np.ndarray
    by_phrase: bool = False

    @classmethod
    def of(cls, texts: list[str]) -> "_Reading":
        """Tokenize into words, keeping a number such as 1,250.50 as one token."""
        characters = CharacterBuffer(texts)
        in_word = characters.kinds >= DIGIT
        is_digit = characters.kinds == DIGIT
        inner_codes = characters.codes[1:-1]
        in_word[1:-1] |= (
            is_digit[:-2]
            & is_digit[2:]
            & ((inner_codes == ord(".")) | (inner_codes == ord(",")))
        )
        words = Words(characters, *find_true_runs(in_word))
        values = words.hashes(characters.lower_case())
        first_char_kind = characters.kinds[words.starts]
        lexicon_hashes, placeholders = _get_placeholder_lexicon()
        idx = np.searchsorted(lexicon_hashes[:-1], values)
        conditions = [
            first_char_kind == DIGIT,
            lexicon_hashes[idx] == values,
            first_char_kind == CAPITAL,
        ]
        return cls(
            words,
            values,
            np.select(conditions, [_NUMBER, placeholders[idx], _NAME], _LITERAL).astype(
                np.uint64
            ),
        )

    def phrases(self) -> "_Reading":
        """Merge runs of names, or of numbers and units, one character apart into one slot with the first token's type."""
        words = self.words
        is_name = self.placeholders == _NAME
        is_quantity = (self.placeholders != _LITERAL) & ~is_name
        is_name[is_name] = ~np.isin(self.values[is_name], _get_sentence_start_hashes())
        same_type = (is_name[1:] & is_name[:-1]) | (is_quantity[1:] & is_quantity[:-1])
        is_phrase_start = changes(lengths_to_segment_ids(words.counts))
        is_phrase_start[1:] |= ~same_type | (words.starts[1:] > words.stops[:-1] + 1)
        boundaries = np.flatnonzero(np.append(is_phrase_start, True))
        starts, stops = boundaries[:-1], boundaries[1:]
        phrases = Words(words.characters, words.starts[starts], words.stops[stops - 1])
        return _Reading(
            phrases,
            RollingHash(self.values).between(starts, stops),
            self.placeholders[starts],
            True,
        )


def _extract_windows(
    texts: DataFrame, config: Matching, bloom_bc: Broadcast | None = None
) -> DataFrame:
    """Extract word-level and phrase-level windows, prefiltered by a broadcast :class:`BloomFilter` if one is given."""

    def process_partition(batches):
        for batch, batch_texts in iter_text_chunks(batches):
            word_tokens = _Reading.of(batch_texts)
            for tokens in (word_tokens, word_tokens.phrases()):
                yield _build_window_columns(
                    batch, tokens, config, bloom_bc and bloom_bc.value
                )

    return map_partitions(texts, process_partition, _WINDOW_SCHEMA)


def _build_window_columns(
    batch: pa.RecordBatch, tokens: _Reading, config: Matching, bloom: BloomFilter | None
) -> ColumnBatch:
    """Build the template windows with their slot values, plus the raw-word windows that differ from their template."""
    words, values, placeholders, by_phrase = tokens
    width = config.window_words
    is_slot = placeholders != _LITERAL
    text_idx, first_token = words.windows(width)
    slot_offsets = lengths_to_offsets(is_slot)
    slot_counts = slot_offsets[first_token + width] - slot_offsets[first_token]
    sequences = (np.where(is_slot, placeholders, values), values)
    window_hashes = np.concatenate(
        [RollingHash(seq).sliding(width)[first_token] for seq in sequences]
    ).view(np.int64)
    is_eligible = np.concatenate(
        [width - slot_counts >= config.min_literals, slot_counts > 0]
    )
    selected = np.flatnonzero(
        is_eligible & bloom.may_hold(window_hashes) if bloom else is_eligible
    )

    is_template = selected < len(first_token)
    text_idx, first_token = text_idx.take(selected, mode="wrap"), first_token.take(
        selected, mode="wrap"
    )
    start, end = words.offsets(text_idx, first_token, first_token + width)
    token_idx = first_token[:, None] + np.arange(width)
    slot_mask = is_slot[token_idx] & is_template[:, None]
    slots = values.view(np.int64)[token_idx[slot_mask]]
    return {
        **{name: batch[name].take(text_idx) for name in (*DOC_KEY, "doc_id")},
        "by_phrase": np.full(len(selected), by_phrase),
        "shape": window_hashes[selected],
        "position": first_token - words.bounds[text_idx],
        "length": words.counts[text_idx],
        "start": start,
        "end": end,
        "slots": pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(slot_mask.sum(axis=1)), pa.int32()), slots
        ),
    }

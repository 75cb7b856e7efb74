"""Minimiser-based grouping of identical word windows, shared by the two passage deduplication operators.

A window's *minimiser* is its n-gram of ``seed_words`` words with the smallest hash. It depends only on the window's
words, so identical windows have the same minimiser at the same offset. A *run* is a maximal sequence of consecutive
windows with the same minimiser, and its *segment* (the ``piece`` column) is the words that they cover.

A minimiser with too many distinct segments for one task is extended to reduce skew: its segments are split by the
minimiser's offset in the window, and each split is re-keyed on all the words that its windows have in common.

Only first occurrences are joined back to the documents. Any other candidate window is implicitly a duplicate, so a
passage shared by a third of the corpus produces just one row in the comparison output.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    RollingHash,
    changes,
    find_true_runs,
    sliding_window_argmin,
)
from duebook.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from duebook.llm.words import CharacterBuffer, Words
from duebook.llm.workers import ColumnBatch, map_partitions, map_texts, rebatch_by_key
from duebook.operators.columns import with_columns_evaluated_once
from duebook.operators.joins import lookup_join, union_all
from duebook.sinks.scratch import stage, staged

# Window states: unique, the first occurrence of a repeated window, or a later duplicate.
ONLY, FIRST, LATER = range(3)

_MARK_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, windows int, state byte"
_LOCATION_COLUMNS = (*DOC_KEY, "start")


@dataclass(frozen=True)
class MinimiserConfig:
    """Settings for grouping windows. Only ``window_words`` affects the result.

    Attributes:
        window_words: Window length in words.
        seed_words: Minimiser length in words. Longer minimisers match less often by chance but produce more segments.
        crowd: Maximum number of distinct segments per bucket. Larger buckets are split.
    """

    window_words: int
    seed_words: int
    crowd: int

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.window_words or self.crowd < 1:
            raise ValueError(
                "seed_words must be from 1 to the window's length, and crowd at least 1"
            )


@dataclass(frozen=True)
class MinimiserBucket:
    """The distinct segments of one or more minimisers, ordered by first occurrence in the corpus.

    Attributes:
        words: The concatenated words of all segments, dictionary-encoded as ids starting at 1.
        bounds: The start offset of each segment in ``words``, followed by the end offset of the last one.
        seeds: The word offset of the minimiser within each segment.
        copies: The occurrence count of each segment.
    """

    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    copies: np.ndarray


# Returns the segment index and offset of each distinct window's first occurrence, and the window's total count.
BucketComparator = Callable[
    [MinimiserBucket, int], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def mark_duplicate_windows(
    docs: DataFrame, config: MinimiserConfig, comparator: BucketComparator
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with the ``marks`` that :func:`decode_window_states` reads."""
    texts = select_keyed_texts(docs)
    shared_runs = _find_shared_runs(texts, config)
    with ExitStack() as stack:
        segments = _split_skewed_buckets(
            _extract_segments(texts, shared_runs, config), config, stack
        )
        first_occurrences = stage(_compare_buckets(segments, config, comparator))
    num_windows = (F.col("windows") * F.col("copies")).alias("windows")
    later_state = F.lit(LATER).cast("byte").alias("state")
    candidates = shared_runs.select(*DOC_KEY, F.inline("runs")).select(
        *_LOCATION_COLUMNS, num_windows, later_state
    )
    mark = F.struct("state", "start", "windows")
    marks = (
        candidates.unionByName(first_occurrences)
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list(mark), False).alias("marks"))
    )
    return lookup_join(texts, marks, DOC_KEY, "left").select("doc_id", "text", "marks")


def decode_window_states(words: Words, marks: pa.ListArray) -> np.ndarray:
    """Return the state of the window starting at each word. First-occurrence marks sort last and take precedence."""
    states = np.full(len(words), ONLY, np.int8)
    flat_marks = marks.flatten()
    text_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(marks).fill_null(0).to_numpy()
    )
    starts = text_offsets + flat_marks.field("start").to_numpy()
    for start, num_windows, state in zip(
        starts.tolist(),
        flat_marks.field("windows").tolist(),
        flat_marks.field("state").tolist(),
    ):
        states[start : start + num_windows] = state
    return states


def get_covered_word_mask(window_mask: np.ndarray, window_words: int) -> np.ndarray:
    """Return a boolean mask of the words covered by any selected window."""
    positions = np.arange(len(window_mask))
    return positions < np.maximum.accumulate((positions + window_words) * window_mask)


def remove_words(words: Words, removal_mask: np.ndarray) -> ColumnBatch:
    """Remove the masked words and return ``n_words``, ``n_removed``, the removed ``spans`` and the remaining ``text``."""
    joined = words.characters.joined
    char_bounds = words.characters.bounds
    removed_counts, spans, texts = [], [], []
    for text_idx, (first, stop) in enumerate(zip(words.bounds, words.bounds[1:])):
        text, text_mask = (
            joined[char_bounds[text_idx] : char_bounds[text_idx + 1] - 1],
            removal_mask[first:stop],
        )
        removed_counts.append(np.count_nonzero(text_mask))
        starts, ends = (
            words.offsets(
                text_idx, *(first + bound for bound in find_true_runs(text_mask))
            )
            if removed_counts[-1]
            else ((), ())
        )
        spans.append(list(zip(starts, ends)))
        texts.append(
            "".join(
                text[left:right]
                for left, right in zip([0, *ends], [*starts, len(text)])
            )
        )
    return {
        "n_words": words.counts,
        "n_removed": removed_counts,
        "spans": spans,
        "text": texts,
    }


def _extract_minimiser_runs(
    batch: pa.RecordBatch, texts: list[str], config: MinimiserConfig
) -> ColumnBatch:
    """Extract each text's runs. Consecutive runs with identical segments collapse into one row with a ``copies`` count."""
    words = CharacterBuffer(texts).words()
    rolling_hash = RollingHash(words.hashes())
    seed_hashes = rolling_hash.sliding(config.seed_words)
    text_idx, window_starts = words.windows(config.window_words)
    minimiser_idx = sliding_window_argmin(
        seed_hashes, config.window_words - config.seed_words + 1
    )[window_starts]
    run_starts = np.flatnonzero(changes(minimiser_idx))
    run_lengths = np.diff(run_starts, append=len(minimiser_idx))
    segment_hashes = rolling_hash.between(
        window_starts[run_starts],
        window_starts[run_starts] + run_lengths + config.window_words - 1,
    )
    output_runs = np.flatnonzero(
        changes(segment_hashes) | changes(text_idx[run_starts])
    )
    output_starts = run_starts[output_runs]
    return {
        **{name: batch[name].take(text_idx[output_starts]) for name in DOC_KEY},
        "minimiser": seed_hashes[minimiser_idx[output_starts]].view(np.int64),
        "start": window_starts[output_starts] - words.bounds[text_idx[output_starts]],
        "windows": run_lengths[output_runs],
        "seed": minimiser_idx[output_starts] - window_starts[output_starts],
        "copies": np.diff(output_runs, append=len(run_starts)),
    }


def _find_shared_runs(texts: DataFrame, config: MinimiserConfig) -> DataFrame:
    """Return each document's ``runs`` whose minimiser occurs more than once. Other runs cannot contain duplicates."""
    schema = f"{DOC_KEY_SCHEMA}, minimiser long, start int, windows int, seed int, copies int"
    with staged(
        map_texts(
            texts,
            lambda batch, batch_texts: _extract_minimiser_runs(
                batch, batch_texts, config
            ),
            schema,
        )
    ) as runs:
        repeated = (
            runs.groupBy("minimiser")
            .agg(F.sum("copies").alias("count"))
            .filter(F.col("count") > 1)
        )
        run = F.struct("minimiser", "start", "windows", "seed", "copies")
        return stage(
            lookup_join(runs, repeated, "minimiser")
            .groupBy(*DOC_KEY)
            .agg(F.collect_set(run).alias("runs"))
        )


def _build_segment_columns(
    batch: pa.RecordBatch, texts: list[str], window_words: int
) -> ColumnBatch:
    runs = batch["runs"].flatten()
    text_idx = np.repeat(
        np.arange(len(texts)), pc.list_value_length(batch["runs"]).to_numpy()
    )
    words = [text.encode().split() for text in texts]
    locations = zip(
        text_idx.tolist(), runs.field("start").tolist(), runs.field("windows").tolist()
    )
    return {
        **{name: batch[name].take(text_idx) for name in DOC_KEY},
        **{field.name: runs.field(field.name) for field in runs.type},
        "piece": [
            b" ".join(words[idx][start : start + count + window_words - 1])
            for idx, start, count in locations
        ],
    }


def _extract_segments(
    texts: DataFrame, shared_runs: DataFrame, config: MinimiserConfig
) -> DataFrame:
    schema = f"{DOC_KEY_SCHEMA}, start int, minimiser long, seed int, copies int, piece string"
    return map_texts(
        texts.join(shared_runs, list(DOC_KEY)),
        lambda *args: _build_segment_columns(*args, config.window_words),
        schema,
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep each segment's first location and total ``copies``. Duplicates are partially aggregated before the shuffle."""
    group_keys = ("minimiser", "seed", "piece")
    deduplicated = segments.groupBy(*group_keys).agg(
        F.min(F.struct(*_LOCATION_COLUMNS)).alias("place"),
        F.sum("copies").alias("copies"),
    )
    return deduplicated.select(*group_keys, "place.*", "copies")


def _split_skewed_buckets(
    segments: DataFrame, config: MinimiserConfig, stack: ExitStack
) -> DataFrame:
    """Deduplicate and split segments until no ``minimiser`` has more than ``config.crowd``, preserving all windows.

    Each pass splits the skewed buckets into offset ranges a quarter as wide. A bucket whose range is one window wide
    holds a single segment.
    """
    balanced_dfs = []
    span = config.window_words - config.seed_words + 1
    segments = stack.enter_context(staged(_deduplicate_segments(segments)))
    while span > 1:
        bucket_sizes = segments.groupBy("minimiser").count()
        skewed_keys = stack.enter_context(
            staged(bucket_sizes.filter(F.col("count") > config.crowd))
        )
        if skewed_keys.isEmpty():
            break
        balanced_dfs.append(segments.join(skewed_keys, "minimiser", "left_anti"))
        span = -(-span // 4)
        split_df = _split_segments(
            segments.join(skewed_keys, "minimiser", "left_semi"), config, span
        )
        segments = stack.enter_context(staged(_deduplicate_segments(split_df)))
    return union_all([*balanced_dfs, segments])


def _split_segments(
    segments: DataFrame, config: MinimiserConfig, span: int
) -> DataFrame:
    """Split segments so that the minimiser's offset varies by less than ``span`` across the windows of each."""
    words = F.col("words")
    seed_offset = F.col("seed")
    min_offset = F.col("fewest")
    window_words = config.window_words
    last_window_offset = seed_offset - (F.size(words) - window_words)
    range_starts = F.sequence(
        last_window_offset - last_window_offset % span, seed_offset, F.lit(span)
    )
    max_offset = F.least(min_offset + span - 1, F.lit(window_words - config.seed_words))
    first_offset = F.least(max_offset, seed_offset)
    last_offset = F.greatest(min_offset, last_window_offset)
    common_words = F.slice(
        words, seed_offset - min_offset + 1, window_words - (max_offset - min_offset)
    )
    return (
        with_columns_evaluated_once(segments, {"words": F.split("piece", " ")})
        .withColumn("fewest", F.explode(range_starts))
        .select(
            *DOC_KEY,
            "copies",
            (F.col("start") + seed_offset - first_offset).alias("start"),
            F.xxhash64(min_offset, common_words).alias("minimiser"),
            first_offset.alias("seed"),
            F.array_join(
                F.slice(
                    words,
                    seed_offset - first_offset + 1,
                    window_words + first_offset - last_offset,
                ),
                " ",
            ).alias("piece"),
        )
    )


def _find_first_occurrences(
    segments: pa.Table, window_words: int, comparator: BucketComparator
) -> ColumnBatch:
    segments = segments.sort_by([(name, "ascending") for name in _LOCATION_COLUMNS])
    words = pc.split_pattern(segments["piece"].combine_chunks(), " ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
    bucket = MinimiserBucket(
        word_ids,
        words.offsets.to_numpy(),
        segments["seed"].to_numpy(),
        segments["copies"].to_numpy(),
    )
    segment_idx, offsets, counts = comparator(bucket, window_words)

    order = np.lexsort((offsets, segment_idx))
    segment_idx, offsets, states = (
        segment_idx[order],
        offsets[order],
        np.where(counts[order] > 1, FIRST, ONLY),
    )
    run_starts = np.flatnonzero(
        changes(segment_idx)
        | changes(states)
        | changes(offsets - np.arange(len(offsets)))
    )
    return {
        **{name: segments[name].take(segment_idx[run_starts]) for name in DOC_KEY},
        "start": segments["start"].to_numpy()[segment_idx[run_starts]]
        + offsets[run_starts],
        "windows": np.diff(run_starts, append=len(segment_idx)),
        "state": states[run_starts],
    }


def _compare_buckets(
    segments: DataFrame, config: MinimiserConfig, comparator: BucketComparator
) -> DataFrame:
    def process_partition(batches):
        for bucket in rebatch_by_key(batches, "minimiser"):
            yield _find_first_occurrences(bucket, config.window_words, comparator)

    return map_partitions(
        segments.repartition("minimiser").sortWithinPartitions("minimiser"),
        process_partition,
        _MARK_SCHEMA,
    )

"""Tests for the array, tokenization and batching helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.arrays import RollingHash, sliding_window_argmin
from duebook.llm.words import CharacterBuffer
from duebook.llm.workers import decode_texts, rebatch_by_key
from tests.llm.corpora import words_of

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(
    st.lists(st.integers(0, 3), max_size=400),
    st.sampled_from([1, 2, 3, 7, 8, 35, 255, 256, 300]),
)
def test_sliding_window_argmin_returns_rightmost_minimum(values, width):
    starts = range(len(values) - width + 1)
    expected = [
        min(range(start, start + width), key=lambda i: (values[i], -i))
        for start in starts
    ]
    assert (
        sliding_window_argmin(np.array(values, np.uint64), width).tolist() == expected
    )


@deterministic_settings
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 6))
def test_rolling_hashes_are_equal_iff_windows_are_equal(values, width):
    hashes = RollingHash(np.array(values, np.uint64)).sliding(width).tolist()
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@deterministic_settings
@given(
    st.lists(st.text(" \t\n\r\x0b\x0c\x00\x1c\x85\u00a0aé😀", max_size=12), max_size=5)
)
def test_words_are_split_on_ascii_whitespace(texts):
    words = CharacterBuffer(texts).words()
    tokens = [
        words.characters.joined[start:stop]
        for start, stop in zip(words.starts, words.stops)
    ]
    assert [
        tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))


def test_word_hashes_do_not_collide_on_thue_morse_strings():
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    assert (
        len(
            set(
                CharacterBuffer([word, word.translate({97: 98, 98: 97})])
                .words()
                .hashes()
            )
        )
        == 2
    )


@deterministic_settings
@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 7))
def test_rebatch_never_splits_key_across_batches(keys, batch_size):
    keys.sort()
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")]
    assert sum(groups, []) == keys
    assert sum(len(set(group)) for group in groups) == len(set(keys))


def test_decode_replaces_invalid_utf8():
    assert decode_texts(pa.array([b"a\xffb", None]).view(pa.string())) == [
        "a\ufffdb",
        "",
    ]

"""Tests for winnowing fingerprints: agreement with a reference implementation and the match guarantee."""

from random import Random

import numpy as np
import pytest

from duebook.llm import Winnowing, compare_texts, with_fingerprints
from duebook.llm.arrays import RollingHash
from duebook.llm.fingerprints import decode_fingerprint
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_rows


def reference_fingerprints(
    text: str, ngram_size: int, window_size: int
) -> list[tuple[int, int]]:
    ngrams = [
        text[i : i + ngram_size] for i in range(max(len(text) - ngram_size + 1, 1))
    ]
    hashes = [
        int(
            RollingHash(np.array(list(map(ord, ngram)), np.uint32)).sliding(len(ngram))[
                0
            ]
        )
        for ngram in ngrams
    ]
    windows = [
        range(len(hashes))[i : i + window_size]
        for i in range(max(len(hashes) - window_size + 1, 1))
    ]
    return [
        (hashes[pos], pos)
        for pos in sorted(
            {min(window, key=lambda i: (hashes[i], -i)) for window in windows}
        )
    ]


@pytest.mark.parametrize("gram, window", [(1, 1), (2, 5), (5, 4), (16, 35)])
def test_fingerprints_are_rightmost_minimum_of_each_window(gram, window):
    rng = Random(gram)
    texts = [
        "".join(rng.choices("aa😀\n", k=length)) for length in [*range(60), 300, 0]
    ] + ["a" * 80]
    actual = [
        fingerprints.tolist() for fingerprints in Winnowing(gram, window).prints(texts)
    ]
    assert actual == [reference_fingerprints(text, gram, window) for text in texts]


def test_shared_substring_of_guaranteed_length_matches_at_correct_offset():
    rng, winnowing = Random(1), Winnowing()
    for _ in range(200):
        shared = " ".join(random_words(rng, 30))[
            : winnowing.gram + winnowing.window - 1
        ]
        prefixes = [" ".join(random_words(rng, rng.randrange(30))) for _ in range(2)]
        fingerprints = winnowing.prints(
            [prefix + shared + " ".join(random_words(rng, 9)) for prefix in prefixes]
        )
        left, right = (
            {(value, pos - len(prefix)) for value, pos in doc_fingerprints.tolist()}
            for doc_fingerprints, prefix in zip(fingerprints, prefixes)
        )
        assert left & right


def test_similarity_reflects_text_overlap(spark):
    rng = Random(2)
    text, other_text = (" ".join(random_words(rng, 900)) for _ in range(2))
    df = spark.createDataFrame(
        [(text, text, text[:3600] + other_text[:1200], other_text)],
        ["text", "a", "b", "c"],
    )
    result = compare_texts(df, {"copy": "a", "edit": "b", "stranger": "c"}).first()
    assert result.fingerprint == result.copy_fingerprint != result.edit_fingerprint
    assert (result.near_copy, result.near_stranger) == (
        1,
        0,
    ) and 0.5 < result.near_edit < 0.7
    assert decode_fingerprint(result.fingerprint).tolist() == reference_fingerprints(
        text, 16, 35
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_corpus(spark, edge_case_rows()))
    result = with_fingerprints(docs).toArrow()
    assert (result.column_names, result.num_rows) == (
        docs.columns,
        len(edge_case_rows()),
    )
    for row in result.to_pylist():
        expected = Winnowing().prints([row["text"] or ""])[0].tolist()
        assert [
            (entry["hash"] % 2**64, entry["position"]) for entry in row["prints"]
        ] == expected
        assert len(row["text"] or "") - expected[-1][1] <= 50
    null_comparison_df = compare_texts(docs, {"none": "source"})
    assert [
        similarity for similarity, in to_sorted_rows(null_comparison_df, "near_none")
    ] == [0.0] * 10 + [1.0] * 3


def test_empty_corpus(spark):
    docs = make_corpus(spark, [])
    assert with_fingerprints(docs).collect() == compare_texts(docs, {}).collect() == []

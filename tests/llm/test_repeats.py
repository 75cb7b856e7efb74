"""Tests for the two repeated-passage removal operators, checked against a brute-force index of all windows."""

from collections import defaultdict
from random import Random

import pytest

from duebook.llm import remove_repeated_passages, remove_repeated_windows
from duebook.llm.queries import repeated_passages, repeated_windows
from tests.llm.corpora import (
    make_corpus,
    apply_random_edits,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows, to_sorted_rows


def reference_repeats(rows: list[tuple], width: int, keep_first: bool) -> list[tuple]:
    """Return each row's ID, word count, number of words in repeated windows, and remaining words."""
    occurrences_by_window = defaultdict(list)
    texts = [words_of(text) for _, text in rows]
    for row_idx, words in enumerate(texts):
        for start in range(len(words) - width + 1):
            rank = (rows[row_idx][0] is None, rows[row_idx][0] or 0, start)
            occurrences_by_window[tuple(words[start : start + width])].append(
                (rank, row_idx, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in (
        sorted(occurrences)
        for occurrences in occurrences_by_window.values()
        if len(occurrences) > 1
    ):
        for rank, row_idx, start in occurrences:
            repeated[row_idx].update(range(start, start + width))
            if rank > occurrences[0][0] or not keep_first:
                removed[row_idx].update(range(start, start + width))
    remaining = [
        [word for pos, word in enumerate(words) if pos not in removed[row_idx]]
        for row_idx, words in enumerate(texts)
    ]
    return sorted(
        (
            (row[0], len(texts[i]), len(repeated[i]), remaining[i])
            for i, row in enumerate(rows)
        ),
        key=repr,
    )


def collect_results(result) -> list[tuple]:
    rows = result.toArrow().to_pylist()
    assert all(
        row["n_words"] - row["n_removed"] == len(words_of(row["text"])) for row in rows
    )
    actual = (
        (
            r["doc_id"],
            r["n_words"],
            r.get("n_repeated", r["n_removed"]),
            words_of(r["text"]),
        )
        for r in rows
    )
    return sorted(actual, key=repr)


def make_overlapping_rows(seed: int) -> list[tuple]:
    """Generate texts from a three-word vocabulary, so windows repeat and overlap, plus longer near-duplicates."""
    rng = Random(seed)
    base_words = random_words(rng, 120)
    texts = [
        rng.choices(["a", "b", "A"], [5, 3, 1], k=rng.randrange(60)) for _ in range(60)
    ]
    texts += [
        apply_random_edits(rng, base_words[rng.randrange(40) :], rng.randrange(6))
        for _ in range(30)
    ]
    texts += [["z"] * 40, ["p", "q"] * 20]
    ids = rng.sample(range(1000), len(texts))
    return [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(words))
        for doc_id, words in zip(ids, texts)
    ]


@pytest.mark.parametrize(
    "width, seed_words, crowd", [(9, 2, 10_000), (12, 4, 8), (20, 1, 2), (6, 6, 1)]
)
def test_both_operators_match_brute_force(spark, width, seed_words, crowd):
    rows = make_overlapping_rows(width)
    docs = make_corpus(spark, rows)
    assert collect_results(
        remove_repeated_windows(docs, width, seed_words, crowd)
    ) == reference_repeats(rows, width, False)
    assert collect_results(
        remove_repeated_passages(docs, width, seed_words, crowd)
    ) == reference_repeats(rows, width, True)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = edge_case_rows()
    docs = with_conflicting_columns(make_corpus(spark, rows))
    assert collect_results(remove_repeated_windows(docs)) == reference_repeats(
        rows, 35, False
    )
    assert collect_results(remove_repeated_passages(docs)) == reference_repeats(
        rows, 50, True
    )


def test_removes_passages_of_at_least_50_words_and_preserves_surrounding_text(spark):
    rng = Random(3)
    long_passage = " ".join(random_words(rng, 50))
    short_passage = " ".join(random_words(rng, 49))
    docs = make_corpus(
        spark,
        [
            (1, f"{long_passage} X {short_passage}"),
            (2, f"😀\t{long_passage}\n\nY {short_passage}"),
        ],
    )
    result = to_sorted_rows(
        remove_repeated_passages(docs),
        "doc_id",
        "n_repeated",
        "n_removed",
        "spans",
        "text",
    )
    assert result == [
        (1, 50, 0, [], f"{long_passage} X {short_passage}"),
        (
            2,
            50,
            50,
            [{"start": 2, "end": 2 + len(long_passage)}],
            f"😀\t\n\nY {short_passage}",
        ),
    ]


def test_removes_very_long_run_of_one_word_without_per_word_segments(spark):
    docs = make_corpus(spark, [(1, "start " + "word " * 2_000_000 + "end")])
    assert to_sorted_rows(remove_repeated_windows(docs), "n_removed", "text") == [
        (2_000_000, "start  end")
    ]
    assert to_sorted_rows(remove_repeated_passages(docs), "n_removed", "text") == [
        (1_999_999, "start word  end")
    ]


@pytest.mark.parametrize(
    "operator", [remove_repeated_passages, remove_repeated_windows]
)
def test_empty_corpus(spark, operator):
    assert operator(make_corpus(spark, [])).count() == 0


def test_window_query_matches_reference_sql(spark, sample_corpus, defined_rows):
    assert_same_rows(
        repeated_windows(spark, sample_corpus),
        defined_rows(repeated_windows, sample_corpus),
    )


def test_passage_query_matches_brute_force(spark, sample_corpus):
    rows = to_sorted_rows(
        spark.read.parquet(f"{sample_corpus}/documents.parquet"), "doc_id", "text"
    )
    assert collect_results(
        repeated_passages(spark, sample_corpus)
    ) == reference_repeats(rows, 50, True)

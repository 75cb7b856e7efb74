"""Tests for detecting benchmark contamination in documents. The benchmark questions are synthetic."""

import re
from random import Random

import pytest

from duebook.llm import Matching, drop_contaminated, find_leaks
from duebook.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, to_sorted_rows

QUESTION_TEMPLATE = "{a} walks {x} {u} to the lake and {b} walks {y} {u}. If {a} then waits for {b}, how far did {a} walk?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(a="Alice", b="Bob", x=3, y=5, u="km")
SHORT_BENCHMARK_ITEM = "name the largest moon that circles the ringed planet"


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, SHORT_BENCHMARK_ITEM),
        (3, None),
        (4, "too short to tell"),
    ]
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("filter_bits", [6, 26])
def test_detects_copies_and_reparameterised_items_but_not_near_misses(
    spark, benchmark, filter_bits
):
    texts = {
        1: f"😀 {BENCHMARK_ITEM} Good luck.",
        2: QUESTION_TEMPLATE.format(
            a="Priya", b="Óscar", x="1,250.5", y="twelve", u="miles"
        ),
        3: "!! ".join(BENCHMARK_ITEM.upper().split()),
        4: QUESTION_TEMPLATE.replace("If {a}", "If Carl")
        .replace("for {b}", "for Dora")
        .format(a="Al", b="Bo", x=1, y=2, u="m"),
        5: " ".join(BENCHMARK_ITEM.split()[:12]),
        6: " ".join(BENCHMARK_ITEM.split()[:13]),
        7: f"Please {SHORT_BENCHMARK_ITEM}.",
        8: "too short to tell, " + SHORT_BENCHMARK_ITEM.replace("planet", "giant"),
        9: BENCHMARK_ITEM.replace("lake", "river").replace("waits", "looks"),
    }
    leaks = find_leaks(
        make_corpus(spark, texts.items()), benchmark, Matching(filter_bits=filter_bits)
    ).toArrow()
    assert to_sorted_rows(leaks, "doc_id", "item_id", "n_words", "n_changed") == [
        (1, 1, 23, 0),
        (2, 1, 23, 5),
        (3, 1, 23, 0),
        (6, 1, 13, 0),
        (7, None, 9, 0),
    ]
    assert to_sorted_rows(leaks, "doc_id", "start", "end", "coverage")[0] == (
        1,
        2,
        1 + len(BENCHMARK_ITEM),
        1.0,
    )


def test_matches_substituted_values_with_different_word_counts(spark, benchmark):
    multiword_values = {
        "a": "Mary Ann",
        "b": "Jean-Luc Martin",
        "x": "twenty-five",
        "y": "3 thousand",
        "u": "miles",
    }
    texts = {
        1: QUESTION_TEMPLATE.format(**multiword_values),
        2: QUESTION_TEMPLATE.replace(" {u}", "{u}").format(
            a="Ida", b="Tom", x=7, y=9, u="mi"
        ),
        3: QUESTION_TEMPLATE.replace("If {a}", "If Carl Otto")
        .replace("for {b}", "for Dora Lee")
        .format(**multiword_values),
    }
    leaks = find_leaks(make_corpus(spark, texts.items()), benchmark)
    assert to_sorted_rows(
        leaks, "doc_id", "start", "end", "coverage", "consistency", "n_changed"
    ) == [
        (1, 0, len(texts[1]) - 1, 1.0, 1.0, 4),
        (2, 0, len(texts[2]) - 1, 1.0, 1.0, 4),
    ]


def test_phrases_stop_at_document_boundary_and_each_match_yields_one_row(
    spark, benchmark
):
    docs = (
        make_corpus(
            spark, [(1, "written by Mary"), (2, f"{BENCHMARK_ITEM} {BENCHMARK_ITEM}")]
        )
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    spans = to_sorted_rows(find_leaks(docs, benchmark), "doc_id", "start", "end")
    assert spans == [
        (2, 0, len(BENCHMARK_ITEM) - 1),
        (2, len(BENCHMARK_ITEM) + 1, 2 * len(BENCHMARK_ITEM)),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, benchmark):
    long_leak = " ".join([*random_words(Random(1), 80_000), BENCHMARK_ITEM])
    docs = with_conflicting_columns(
        make_corpus(
            spark,
            [
                *edge_case_rows(),
                (9007, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
                (1, long_leak),
                (1, long_leak),
            ],
        )
    )
    assert to_sorted_rows(find_leaks(docs, benchmark), "doc_id", "n_words") == [
        (None, 23),
        (1, 23),
        (9007, 23),
    ]
    assert_same_rows(
        drop_contaminated(docs, benchmark),
        with_conflicting_columns(make_corpus(spark, edge_case_rows())),
    )


def test_empty_tables(spark, benchmark):
    assert find_leaks(make_corpus(spark, []), benchmark).count() == 0
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, BENCHMARK_ITEM)]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_query_matches_normalized_substring_search(spark, sample_corpus):
    def read_normalized(table: str, id_col: str) -> list[tuple]:
        rows = to_sorted_rows(
            spark.read.parquet(f"{sample_corpus}/{table}.parquet"), id_col, "text"
        )
        return [
            (row_id, re.sub(r"\W+", " ", f" {text.lower()} ")) for row_id, text in rows
        ]

    items = read_normalized("benchmark", "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id, text in read_normalized("documents", "doc_id")
        for item_id, item_text in items
        if item_text in text
    }
    assert (
        expected
        and set(
            to_sorted_rows(benchmark_leaks(spark, sample_corpus), "doc_id", "item_id")
        )
        == expected
    )

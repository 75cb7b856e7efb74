"""Tests for the Jaccard similarity join on shingles and its helpers, checked against all-pairs comparison."""

import string
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.llm import drop_near_duplicates, jaccard, similar_pairs, similarity_classes
from duebook.llm.divide_skip import InvertedIndex
from duebook.llm.queries import near_duplicate_classes
from duebook.llm.shingles import Shingling
from tests.llm.corpora import (
    make_corpus,
    apply_random_edits,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows, to_sorted_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> frozenset:
    words = words_of((text or "").translate(ASCII_LOWER))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(sets: dict[int, frozenset], threshold_pct: int) -> list[tuple[int, int]]:
    pairs = combinations(sorted(sets), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def reference_clusters(sets: dict[int, frozenset], threshold_pct: int) -> list[tuple]:
    labels = {doc_id: doc_id for doc_id in sets}
    for edge in all_links(sets, threshold_pct):
        low, high = sorted(labels[node] for node in edge)
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    sizes = Counter(labels.values())
    return sorted(
        (doc_id, len(sets[doc_id]), labels[doc_id], sizes[labels[doc_id]])
        for doc_id in sets
    )


def make_near_duplicate_rows(seed: int) -> list[tuple]:
    """Generate near-duplicate chains of varied text length and a cluster around the threshold, plus texts sharing a passage."""
    rng, texts = Random(seed), []
    for length in (1, 2, 4, 9, 18, 34, 66, 130, 260):
        chain = [random_words(rng, length)]
        for _ in range(12):
            chain.append(
                apply_random_edits(
                    rng, rng.choice(chain[-2:]), rng.randint(0, 1 + length // 50)
                )
            )
        texts += chain
    cluster_base = random_words(rng, 200)
    passage = random_words(rng, 40)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(1, 7)) for _ in range(50)
    ]
    texts += [passage + random_words(rng, rng.randrange(25)) for _ in range(40)]
    ids = rng.sample(range(10_000), len(texts))
    return [
        (doc_id, rng.choice([str, str, str.title])(" ".join(words)))
        for doc_id, words in zip(ids, texts)
    ]


@pytest.mark.parametrize(
    "width, percent, tile", [(3, 90, 400_000), (5, 80, 2500), (2, 55, 6000)]
)
def test_clusters_match_brute_force_regardless_of_tile_size(
    spark, width, percent, tile
):
    rows = make_near_duplicate_rows(percent)
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    assert to_sorted_rows(
        similarity_classes(make_corpus(spark, rows), width, percent / 100, tile)
    ) == reference_clusters(sets, percent)


def test_similar_pairs_returns_all_edges_between_distinct_shingle_sets(spark):
    rows = make_near_duplicate_rows(1)
    sets = {doc_id: shingles(text, 3) for doc_id, text in rows}
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(sets.items(), reverse=True)
        if shingle_set
    }
    pairs, members = similar_pairs(make_corpus(spark, rows), 3, 0.8, tile_shingles=4000)
    edges = all_links(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}, 80
    )
    assert to_sorted_rows(pairs) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in edges
    ]
    assert to_sorted_rows(members) == sorted(
        (doc_id, min_id_by_set.get(shingle_set, doc_id))
        for doc_id, shingle_set in sets.items()
    )


def test_link_counts_match_brute_force(spark):
    rows = make_near_duplicate_rows(2) + edge_case_rows()
    edges = all_links(
        {row_idx: shingles(text, 3) for row_idx, (_, text) in enumerate(rows)}, 80
    )
    degrees = Counter(node for edge in edges for node in edge)
    result = similarity_classes(
        with_conflicting_columns(make_corpus(spark, rows)),
        3,
        0.8,
        tile_shingles=4000,
        count_links=True,
    )
    expected = Counter(
        (doc_id, degrees[row_idx]) for row_idx, (doc_id, _) in enumerate(rows)
    )
    assert Counter(to_sorted_rows(result, "doc_id", "n_links")) == expected


def test_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:90])), (3, " ".join(words[11:]))]
    result = similarity_classes(
        make_corpus(spark, rows), shingle_words=1, threshold=0.9
    )
    assert to_sorted_rows(result, "doc_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(4)
    cell_stats = []
    original_links = jaccard._Search.links

    def spy_links(search, cells, spanning):
        cell_stats.append(
            cells.groupBy("cell").count().agg(F.sum("count"), F.max("count")).first()
        )
        return original_links(search, cells, spanning)

    monkeypatch.setattr(jaccard._Search, "links", spy_links)
    base_words = random_words(rng, 300)
    docs = make_corpus(
        spark,
        [
            (doc_id, " ".join(apply_random_edits(rng, base_words, 3)))
            for doc_id in range(2000)
        ],
    )
    assert set(
        to_sorted_rows(similarity_classes(docs, tile_shingles=20_000), "component_id")
    ) == {(0,)}
    assert sum(total or 0 for total, _ in cell_stats) < 3 * 2000
    assert max(largest or 0 for _, largest in cell_stats) < 130


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_corpus(spark, edge_case_rows()))
    actual = to_sorted_rows(
        similarity_classes(docs), "doc_id", "component_id", "component_size"
    )
    singletons = [(doc_id, doc_id, 1) for doc_id in (-5, *range(9001, 9008))]
    assert actual == [
        (None, None, 1),
        (None, 2**62, 2),
        *singletons,
        (9007, 9007, 2),
        (9007, 9007, 2),
        (2**62, 2**62, 2),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert_same_rows(
        deduplicated_df, docs.filter("doc_id IS NOT NULL OR text IS NULL").distinct()
    )


def test_empty_corpus(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_corpus, defined_rows):
    assert_same_rows(
        near_duplicate_classes(spark, sample_corpus),
        defined_rows(near_duplicate_classes, sample_corpus),
    )


def test_index_search_returns_exactly_the_sets_meeting_min_overlap():
    rng = Random(2)
    sets = [
        set(rng.choices(range(60), range(60, 0, -1), k=rng.randint(1, 70)))
        for _ in range(60)
    ]
    index = InvertedIndex([np.array(sorted(elements), np.uint64) for elements in sets])
    for query_id, query_set in enumerate(sets):
        for min_overlap in range(1, len(query_set) + 1, 3):
            overlaps = [
                (set_id, len(query_set & sets[set_id])) for set_id in range(query_id)
            ]
            expected = [
                (set_id, overlap)
                for set_id, overlap in overlaps
                if overlap >= min_overlap
            ]
            assert (
                list(index.search(query_id, min_overlap, lambda set_id: set_id))
                == expected
            )
            even_id_hits = [hit for hit in expected if hit[0] % 2 == 0]
            assert (
                list(
                    index.search(
                        query_id, min_overlap, lambda set_id: set_id + set_id % 2
                    )
                )
                == even_id_hits
            )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_more_signatures_than_can_be_dropped(threshold):
    shingling = Shingling(1, threshold)
    rng = np.random.default_rng(0)
    for overlap in range(1, 300):
        elements = rng.integers(2**64, size=int(overlap / threshold), dtype=np.uint64)
        split_idx = rng.integers(overlap, len(elements) + 1)
        pair = np.sort(elements[:split_idx]), np.sort(
            np.concatenate([elements[:overlap], elements[split_idx:]])
        )
        size_class = min(map(len, pair)).bit_length()
        shared_signatures = np.intersect1d(*map(shingling.signatures, pair))
        assert np.count_nonzero(
            shared_signatures % 32 == size_class
        ) > shingling._spare(size_class)

"""Tests for source mixing: per-source targets, tree-based shard assignment and the resulting mix."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from duebook.llm import Recipe, mix_documents, mix_report
from duebook.llm.hypergeometric import (
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
)
from duebook.llm.mixing import assign_blocks_to_shards
from duebook.llm.queries import source_mix
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import to_sorted_rows

SMALL_SHARDS_RECIPE = Recipe(block_words=50, shard_words=1000)


def reference_targets(sizes: dict, weights=(3, 1, 2)) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weight_by_source = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = [name for name in names if name not in capped]
        words_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weight_by_source[name] for name in uncapped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if words_per_weight * weight_by_source[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: words_per_weight * weight_by_source[name] for name in uncapped
            }
        capped |= newly_capped


def assert_meets_targets(report, rows: list[tuple]) -> None:
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    for row in report.collect():
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(rows)
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        repeats = {row.taken / row.size for row in source_rows if row.size}
        assert repeats <= {0, 1} or repeats <= {1, 2}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    sources = rng.choices(
        ["web", "Web", "", None, "é", "\uffff", "😀"], [20, 8, 3, 3, 1, 6, 9], k=400
    )
    return [
        (doc_id, " ".join(random_words(rng, rng.randrange(60))), source)
        for doc_id, source in enumerate(sources)
    ]


def test_sources_meet_targets_regardless_of_partitioning(spark, rows, configure):
    report = mix_report(make_corpus(spark, rows), SMALL_SHARDS_RECIPE)
    assert_meets_targets(report, rows)
    configure({"spark.sql.shuffle.partitions": "7"})
    assert to_sorted_rows(
        mix_report(make_corpus(spark, rows[::-1]), SMALL_SHARDS_RECIPE)
    ) == to_sorted_rows(report)


def test_mix_matches_report_and_shards_are_balanced_and_shuffled(spark, rows):
    docs = make_corpus(spark, rows)
    mix = mix_documents(docs, SMALL_SHARDS_RECIPE).collect()
    report = mix_report(docs, SMALL_SHARDS_RECIPE).collect()
    assert sorted((row.doc_id, row.shard) for row in mix) == sorted(
        (r.doc_id, shard) for r in report for shard in r.shards
    )
    assert all((row.doc_id, row.text, row.source) == rows[row.doc_id] for row in mix)
    for shard in range(max(row.shard for row in mix) + 1):
        shard_rows = sorted(
            (row for row in mix if row.shard == shard), key=lambda row: row.position
        )
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert 600 < sum(len(words_of(row.text)) for row in shard_rows) < 1400
        assert (
            sum(
                prev.source != curr.source
                for prev, curr in zip(shard_rows, shard_rows[1:])
            )
            > len(shard_rows) / 3
        )


def test_explicit_weights_exclude_unlisted_sources(spark):
    docs = make_corpus(
        spark, [(doc_id, "a b", ["x", "y", None][doc_id % 3]) for doc_id in range(60)]
    )
    report = mix_report(
        docs, Recipe(weights={"x": 3, None: 1}, budget=0.5, max_repeats=1)
    )
    totals = report.groupBy("source", "target").agg(F.sum("taken"))
    assert to_sorted_rows(totals) == [(None, 20, 20), ("x", 40, 40), ("y", 0, 0)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (*row, [None, "a", "b"][i % 3]) for i, row in enumerate(edge_case_rows() * 2)
    ] + [(1, "", "blank")]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    report = mix_report(docs)
    mix = mix_documents(docs)
    assert_meets_targets(report, rows)
    assert sum(len(words_of(text)) for text, in to_sorted_rows(mix, "text")) == sum(
        n for n, in to_sorted_rows(report, "taken")
    )
    assert sorted(mix.columns) == sorted(docs.columns) and set(
        to_sorted_rows(mix, "origin", "shard")
    ) == {("origin", 0)}


def test_empty_corpus(spark):
    assert (
        mix_report(make_corpus(spark, [])).count()
        == mix_documents(make_corpus(spark, [])).count()
        == 0
    )


def test_query_meets_targets_without_python_udfs(spark, sample_corpus):
    report = source_mix(spark, sample_corpus)
    documents = spark.read.parquet(f"{sample_corpus}/documents.parquet")
    assert_meets_targets(report, to_sorted_rows(documents, "doc_id", "text", "source"))
    assert not any(
        keyword in report._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_assigns_each_block_once_and_balances_shards(spark):
    quotas = [(0, 5000), (1, 0), (2, 1), (3, 1777)]
    sources = spark.createDataFrame(quotas, "number int, quota long")
    assignments = assign_blocks_to_shards(
        sources, Recipe(block_words=1, shard_words=23)
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source_id, block) for source_id, quota in quotas for block in range(quota)
    ]
    blocks_per_shard = Counter(row.shard for row in assignments)
    assert set(blocks_per_shard) == set(range(295)) and set(
        blocks_per_shard.values()
    ) == {22, 23}


def test_shard_assignment_matches_uniform_shuffle_with_many_small_sources(spark):
    sources = spark.range(1001).selectExpr(
        "CAST(id AS int) AS number", "IF(id = 500, 1000L, 1L) AS quota"
    )
    assignments = assign_blocks_to_shards(
        sources, Recipe(block_words=1, shard_words=20)
    ).collect()
    assert len({row[:2] for row in assignments}) == len(assignments) == 2000
    largest_source_counts = Counter(
        row.shard for row in assignments if row.number == 500
    )
    assert sum(
        (largest_source_counts[shard] - 10) ** 2 for shard in range(100)
    ) / 100 == pytest.approx(5, rel=0.45)


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts = [5, 0, 3, 4]
    num_draws = 5
    trials = 20_000
    sample_col = sample_multivariate_hypergeometric(
        F.lit(counts).cast("array<long>"), F.lit(num_draws), F.col("id")
    )
    outcomes = spark.range(trials).groupBy(sample_col).count().collect()
    for sample, observed in outcomes:
        expected = (
            trials
            * math.prod(map(math.comb, counts, sample))
            / math.comb(sum(counts), num_draws)
        )
        assert sum(sample) == num_draws and abs(observed - expected) < 4 * math.sqrt(
            expected
        )
    assert len(outcomes) == 17


def test_samples_from_large_population_have_expected_mean_and_stddev(spark):
    population = 8 * 10**9
    num_successes = 4 * 10**6
    num_draws = 4 * 10**9
    sample_col = sample_hypergeometric(
        *(
            F.lit(value).cast("long")
            for value in (population, num_successes, num_draws)
        ),
        F.col("id"),
    )
    mean, stddev = (
        spark.range(100)
        .select(sample_col.alias("x"))
        .agg(F.avg("x"), F.stddev("x"))
        .first()
    )
    assert abs(mean - num_successes / 2) < 400 and 750 < stddev < 1250

"""Tests for the quality and toxicity models: brute-force numerical checks and accuracy on held-out documents."""

import itertools
import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.llm import QualityModel, ToxicityModel
from duebook.llm.crf import forward_backward
from duebook.llm.learning import sample_labelled_docs, log_loss, sigmoid
from duebook.llm.quality import Network
from duebook.llm.queries import quality_scores, toxicity_scores
from duebook.llm.word_vectors import DIMENSIONS, WordVectors
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def make_synthetic_documents(count: int, seed: int) -> list[tuple]:
    """Generate ``(doc_id, text, quality, toxic)`` rows with synthetic junk and made-up insults on the stem "vrok"."""
    rng, rows = Random(seed), []
    for doc_id in range(count):
        words, is_high_quality, is_toxic = (
            random_words(rng, rng.randint(40, 120)),
            rng.random() < 0.7,
            rng.random() < 0.2,
        )
        for _ in range(3 * is_toxic):
            words.insert(
                rng.randrange(len(words)), f"vrok{random_words(rng, 1)[0]} snarg"
            )
        if not is_high_quality:
            words = rng.choice(
                [
                    [f"{word}###" for word in words],
                    [word for word in words for _ in range(6)],
                ]
            )
        rows.append((doc_id, " ".join(words), int(is_high_quality), int(is_toxic)))
    return rows


@pytest.fixture(scope="module")
def models(spark) -> dict:
    rows = make_synthetic_documents(400, seed=1)
    docs = with_conflicting_columns(
        make_corpus(spark, [*(row[:2] for row in rows), *edge_case_rows(5000)])
    )
    edge_case_labels = [
        (None, 1, 1),
        (-5, 0, 0),
        (9001, None, None),
        (9007, 1, 0),
        (123_456, 0, 1),
    ]
    labels = spark.createDataFrame(
        [(row[0], *row[2:]) for row in rows] + edge_case_labels, LABELS_SCHEMA
    )
    return {
        "quality": QualityModel.fit(docs, labels),
        "toxic": ToxicityModel.fit(docs, labels),
    }


@pytest.mark.parametrize("label, place", [("quality", 2), ("toxic", 3)])
def test_classifies_unseen_documents(spark, models, label, place):
    rows = make_synthetic_documents(200, seed=2)
    scores = to_sorted_rows(
        models[label].score(make_corpus(spark, (row[:2] for row in rows))),
        "doc_id",
        "score",
    )
    assert (
        np.mean([round(score) == row[place] for (_, score), row in zip(scores, rows)])
        >= 0.98
    )


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_handles_edge_case_rows_and_conflicting_columns(spark, models, label):
    docs = with_conflicting_columns(make_corpus(spark, edge_case_rows()))
    scored_df = models[label].score(docs)
    scores = {
        (text or "", round(score, 9))
        for text, score in to_sorted_rows(scored_df, "text", "score")
    }
    assert (scored_df.columns, scored_df.count()) == (
        docs.columns,
        len(edge_case_rows()),
    )
    assert len(scores) == len({text or "" for _, text in edge_case_rows()}) and all(
        0 <= score <= 1 for _, score in scores
    )


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
def test_scores_default_to_one_half_without_training_examples(spark, model):
    empty_df = make_corpus(spark, [])
    docs = make_corpus(spark, [(1, "some words"), (2, None)])
    fitted = model.fit(empty_df, spark.createDataFrame([(1, 1, 1)], LABELS_SCHEMA))
    assert fitted.score(empty_df).collect() == [] and to_sorted_rows(
        fitted.score(docs), "score"
    ) == [(0.5,), (0.5,)]
    single_class_model = model.fit(
        docs, spark.createDataFrame([(1, 1, 1), (2, 1, 1)], LABELS_SCHEMA)
    )
    assert all(
        0.5 < score < 0.8
        for score, in to_sorted_rows(single_class_model.score(docs), "score")
    )


def test_model_without_labels_keeps_all_documents(spark):
    docs = make_corpus(spark, [(1, "some words"), (2, None)])
    assert (
        QualityModel.fit(docs, spark.createDataFrame([], LABELS_SCHEMA))
        .keep(docs, 0.7)
        .count()
        == 2
    )


def test_long_benign_text_is_not_toxic(models):
    assert (
        models["toxic"].assess([" ".join(random_words(Random(4), 500_000))])["score"][0]
        < 0.1
    )


def test_spans_locate_toxic_words_at_end_of_long_text(spark, models):
    text = "😀 " + " ".join(random_words(Random(3), 70_000)) + " VROKZZ, snarg! an"
    spans = models["toxic"].score(make_corpus(spark, [(1, text)])).first().spans
    assert [text[span.start : span.end] for span in spans] == ["VROKZZ, snarg"]


@pytest.mark.parametrize(
    "query, label, folds, remainder, threshold",
    [(quality_scores, "quality", 4, 2, 0.7), (toxicity_scores, "toxic", 5, 0, 0.5)],
)
def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_corpus, tmp_path, query, label, folds, remainder, threshold
):
    labels = spark.read.parquet(f"{sample_corpus}/labels.parquet")
    true_labels = dict(to_sorted_rows(labels, "doc_id", label))
    result = query(spark, sample_corpus).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == remainder)
        for row in result
    )
    assert all(row.predicted == (row.score >= threshold) for row in result)
    held_out_rows = [
        row for row in result if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.95
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out_rows])
    flipped_labels = labels.withColumn(
        label, F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_corpus}/documents.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(result)


def test_sample_respects_limit_and_skips_conflicting_labels(spark):
    docs = make_corpus(
        spark, [*((doc_id, f"text {doc_id}") for doc_id in range(50)), (0, "another")]
    )
    labels = spark.createDataFrame(
        [(doc_id, 1, 1) for doc_id in range(99)] + [(1, 0, 1), (2, 1, 1)], LABELS_SCHEMA
    )
    assert sample_labelled_docs(docs, labels, "quality", 10).count() == 10
    assert {
        text
        for text, in to_sorted_rows(
            sample_labelled_docs(docs, labels, "quality", 60), "text"
        )
    } == {
        "another",
        *(f"text {doc_id}" for doc_id in range(2, 50)),
    }


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs = make_corpus(
        spark,
        enumerate(["the cat sleeps", "the dog sleeps", "prices rose sharply"] * 20),
    )
    vectors = WordVectors.learn(docs, 12)
    cat, dog, rose = (
        row / np.linalg.norm(row)
        for row in vectors.pool(["cat", "dog", "rose"])[:, :DIMENSIONS]
    )
    assert cat @ dog == pytest.approx(1) and abs(cat @ rose) < 0.5
    assert np.array_equal(
        WordVectors.learn(docs.repartition(5), 12).table, vectors.table
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20, 3))
    labels = rng.integers(2, size=20)
    network = Network(
        np.zeros(3), 1.0, tuple(rng.normal(size=shape) for shape in ((3, 4), 4, 4, 1))
    )

    def compute_loss() -> float:
        probs = network.chances(features)
        return log_loss(np.log(probs / (1 - probs)), labels) / len(labels)

    for layer, gradient in zip(
        network.layers, network.gradients(features, labels, decay=0)
    ):
        for idx in np.ndindex(layer.shape):
            loss_before = compute_loss()
            layer[idx] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-4
            )


def test_temperature_scaling_calibrates_overfitted_network():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 20))
    labels = (rng.random(6000) < sigmoid(2 * features[:, 0])).astype(int)
    network = Network.fit(features[:1500], labels[:1500])
    probs = network.chances(features[1500:])
    assert network.temperature > 1.5
    assert labels[1500:][probs > 0.7].mean() == pytest.approx(
        probs[probs > 0.7].mean(), abs=0.06
    )


@pytest.mark.parametrize("length", [0, 1, 2, 5, 8, 11])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 3, length)
    continuation_mask = (rng.random(length) < 0.8) & (np.arange(length) > 0)
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=length)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * continuation_mask
    weights = np.exp(tag_sequences @ emissions + 1.7 * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(
        emissions, continuation_mask, 1.7
    )
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


@pytest.mark.parametrize("coupling", [-8.0, 8.0])
def test_marginals_are_numerically_stable_on_long_chain_with_extreme_emissions(
    coupling,
):
    emissions = np.repeat([500.0, -500.0, 500.0], 100_000)
    assert np.allclose(
        forward_backward(emissions, np.arange(300_000) > 0, coupling)[0],
        emissions > 0,
        atol=1e-3,
    )

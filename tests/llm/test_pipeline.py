"""Tests for the corpus pipeline, where each stage runs on the previous stage's output."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from duebook.llm.queries import read_table
from duebook.sinks.scratch import stage
from tests.llm.corpora import make_corpus, edge_case_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows, to_sorted_rows

CLEAN, JUNK, COPY, NEAR_COPY, LEAK, SECRET = range(50_000, 50_006)


@pytest.fixture(scope="module")
def folder(spark, sample_corpus, tmp_path_factory) -> str:
    """Write the sample corpus plus one synthetic document per case and return its path. The password is fake."""
    documents, labels, benchmark = (
        read_table(spark, sample_corpus, n)
        for n in ("documents", "labels", "benchmark")
    )
    high_quality_df = documents.join(
        labels.filter("quality = 1 AND toxic = 0"), "doc_id"
    ).filter("lang = 'en'")
    words = [
        word
        for text, in to_sorted_rows(high_quality_df, "text")
        for word in text.split()
        if word[0].isalpha()
    ]
    rng = Random(1)
    clean_text, junk_base, leak_base, secret_base = (
        " ".join(rng.choices(words, k=400)) for _ in range(4)
    )
    injected_texts = {
        CLEAN: clean_text,
        JUNK: junk_base.replace(" ", "### "),
        COPY: clean_text,
        NEAR_COPY: f"{clean_text} and the like",
        LEAK: f"{leak_base} {benchmark.first().text}",
        SECRET: f"{secret_base} password=made-up-0001",
    }
    injected_df = make_corpus(
        spark, ((*row, "src0") for row in injected_texts.items())
    ).withColumn("n_chars", F.length("text"))
    path = tmp_path_factory.mktemp("corpus")
    documents.unionByName(injected_df, allowMissingColumns=True).write.parquet(
        str(path / "documents.parquet")
    )
    labels.write.parquet(str(path / "labels.parquet"))
    benchmark.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def collect_pipeline_outputs(spark, docs, folder) -> dict:
    outputs = {}
    for name, stage_fn in corpus_pipeline.STAGES:
        outputs[name] = docs = stage(stage_fn(spark, docs, folder))
    return outputs


@pytest.fixture(scope="module")
def outputs(spark, folder) -> dict:
    return collect_pipeline_outputs(
        spark, read_table(spark, folder, "documents"), folder
    )


def test_each_stage_affects_only_its_target_documents(spark, folder, outputs):
    def get_injected_ids(stage_name: str) -> set[int]:
        return {
            doc_id
            for doc_id, in to_sorted_rows(outputs[stage_name], "doc_id")
            if doc_id >= CLEAN
        }

    assert get_injected_ids("quality") == {CLEAN, COPY, NEAR_COPY, LEAK, SECRET}
    assert get_injected_ids("near_duplicates") == {CLEAN, LEAK, SECRET}
    assert (
        get_injected_ids("decontamination")
        == get_injected_ids("secrets")
        == {CLEAN, SECRET}
    )
    masked_row = outputs["secrets"].filter(F.col("doc_id") == SECRET).first()
    assert masked_row.text.endswith(" password=[SECRET]") and masked_row.n_chars == len(
        masked_row.text
    )
    input_dtypes = read_table(spark, folder, "documents").dtypes
    assert all(
        df.dtypes[: len(input_dtypes)] == input_dtypes for df in outputs.values()
    )


def test_run_returns_final_stage_output(spark, folder, outputs):
    assert_same_rows(corpus_pipeline.run(spark, folder), outputs["mixing"])


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, folder, name, function
):
    sample_df = read_table(spark, folder, "documents").filter("doc_id < 200")
    docs = with_conflicting_columns(
        sample_df.unionByName(
            make_corpus(spark, edge_case_rows()), allowMissingColumns=True
        )
    )
    result = function(spark, docs, folder).toArrow()
    assert sorted(result.column_names) == sorted(docs.columns) and set(
        to_sorted_rows(result, "score")
    ) == {("score",)}
    assert name == "mixing" or result.column_names == docs.columns


def test_empty_corpus_produces_empty_output(spark, folder):
    assert (
        collect_pipeline_outputs(
            spark, read_table(spark, folder, "documents").limit(0), folder
        )["mixing"].count()
        == 0
    )

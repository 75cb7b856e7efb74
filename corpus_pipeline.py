"""Five-stage pipeline that turns a raw corpus into shuffled training shards.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

``FOLDER`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage reads the full output of
the previous stage, and its result is materialized as Parquet before the next stage starts.

Every stage processes texts of any length without truncation, treats a null text as empty and a null id or source as a
distinct value, and returns empty output for empty input. Other columns pass through regardless of name or nulls, except
that the last stage overwrites ``shard``, ``position`` and ``repeat``. Duplicate rows are handled identically, except in
the deduplication stage.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duebook import build_session, llm
from duebook.llm.queries import (
    QUALITY_HOLDOUT,
    QUALITY_THRESHOLD,
    read_table,
    read_training_labels,
)
from duebook.sinks.scratch import IterationStager


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled corpus and keep documents that score at or above the threshold."""
    labels = read_training_labels(spark, sf_dir, QUALITY_HOLDOUT)
    model = llm.QualityModel.fit(read_table(spark, sf_dir, "documents"), labels)
    return model.keep(docs, QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact, near and row-level duplicates, keeping each group's smallest id. Texts with no words are all kept."""
    return llm.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, verbatim or with different values. Null texts and ids may be kept."""
    return llm.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts. No rows are dropped, and rows without secrets are unchanged."""
    return llm.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights and shuffle them into shards. Texts with no words are dropped."""
    return llm.mix_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the document columns plus ``shard``, ``position`` and ``repeat``."""
    docs = read_table(spark, sf_dir, "documents")
    stager = IterationStager()
    for _, stage_fn in STAGES:
        docs = stager.store(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into shuffled training shards."
    )
    parser.add_argument(
        "folder", help="where the documents, labels and benchmark tables are"
    )
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args()
    mix = (
        run(build_session(), arguments.folder)
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )
    mix.write.partitionBy("shard").parquet(arguments.output)

"""Queries that run each corpus operator with its production parameters on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, source) and, where needed, ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text). Texts and spans are reported as counts and digests, which are cheap to compare.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.decontamination import find_leaks
from duebook.llm.fingerprints import with_fingerprints
from duebook.llm.jaccard import similarity_classes
from duebook.llm.learning import in_fold
from duebook.llm.mixing import mix_report
from duebook.llm.quality import QualityModel
from duebook.llm.secret_scan import REGEX_SECRET_KINDS, find_secrets
from duebook.llm.substring_dedup import remove_repeated_windows
from duebook.llm.suffix_dedup import remove_repeated_passages
from duebook.llm.token_counts import with_token_counts
from duebook.llm.toxicity import ToxicityModel

CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.5
# Each pair is (number of folds, index of the fold held out from training).
QUALITY_HOLDOUT, TOXICITY_HOLDOUT = (4, 2), (5, 0)


def get_sql_definition(query: Callable) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none. The SQL assumes unique document ids."""
    sql_file = files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def read_training_labels(
    spark: SparkSession, folder: str, holdout: tuple[int, int]
) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~in_fold(*holdout))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated passages of at least 50 words, and remove later copies from its text."""
    return remove_repeated_passages(_read_texts(spark, folder), min_words=50)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled per document for a mixture of 150% of the corpus, with round-robin weights 3, 1, 2."""
    return mix_report(read_table(spark, folder, "documents"))


def document_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions."""
    return with_fingerprints(_read_texts(spark, folder)).drop("text")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per kind, a digest of its regex matches and all ``kind:start:end`` spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    return find_secrets(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in REGEX_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*REGEX_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return with_token_counts(_read_texts(spark, folder), "byte_bpe_50k.json").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return similarity_classes(
        _read_texts(spark, folder), shingle_words=3, threshold=0.9
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find every document span that copies or re-parameterises a benchmark item."""
    return find_leaks(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of the remaining words."""
    normalised_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    deduplicated = remove_repeated_windows(_read_texts(spark, folder), window_words=35)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalised_text), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of high quality, from a model trained without the held-out labels."""
    docs = _read_texts(spark, folder)
    model = QualityModel.fit(docs, read_training_labels(spark, folder, QUALITY_HOLDOUT))
    return model.score(docs).select(
        *_prediction_columns(QUALITY_HOLDOUT, QUALITY_THRESHOLD)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and spans, from a model trained without the held-out labels."""
    docs = _read_texts(spark, folder)
    model = ToxicityModel.fit(
        docs, read_training_labels(spark, folder, TOXICITY_HOLDOUT)
    )
    return model.score(docs).select(
        *_prediction_columns(TOXICITY_HOLDOUT, TOXICITY_THRESHOLD), "spans"
    )


def _prediction_columns(
    holdout: tuple[int, int], threshold: float
) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        in_fold(*holdout).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


QUERIES = (
    repeated_passages,
    repeated_windows,
    near_duplicate_classes,
    document_prints,
    benchmark_leaks,
    secret_spans,
    token_lengths,
    quality_scores,
    toxicity_scores,
    source_mix,
)

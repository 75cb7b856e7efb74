"""Topic extraction from staff notes, to find recurring reasons for non-payment.

Notes are a few short phrases each, too short for bag-of-words topic models. However, related phrases tend to
be adjacent, so this uses agglomerative clustering: every phrase starts as its own cluster, and each cluster merges
with its most strongly associated one until no pair co-occurs far more often than expected by chance. Association is
measured between whole clusters, so a chance co-occurrence or a filler phrase can't merge two unrelated topics.
The number of topics is determined by the data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.measures import safe_divide, total
from duebook.functions.text import REPLACED_INVOICE_PATTERN, upper_unaccented
from duebook.operators.graphs import connected_components
from duebook.operators.joins import lookup_join
from duebook.plans.models.results import get_model_tables
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import (
    OutputPath,
    IterationStager,
    resolve_output_folder,
    stage,
)
from duebook.sinks.tables import TableSpec
from duebook.sources.views import Source, open_views

PHRASE_DELIMITER_PATTERN = r"[.,;:!?()\r\n]+| - "

# Two clusters are associated if their co-occurrence reaches this lift and passes a G-test at the 0.1% level.
MIN_LIFT = 2
MIN_G_STATISTIC = 10.83

TOPIC_PHRASES_TABLE = TableSpec("phrases")
FALLBACK_TOPIC = "(other)"


def phrases(text: Column | str) -> Column:
    """Split a note into its distinct phrases, in order, normalizing case and removing accents, numbers and symbols.

    References to replaced invoices are also removed, since they say nothing about the reason for non-payment.
    """
    raw_phrases = F.split(
        upper_unaccented(F.regexp_replace(text, f"(?i){REPLACED_INVOICE_PATTERN}", "")),
        PHRASE_DELIMITER_PATTERN,
    )
    normalized = F.transform(
        raw_phrases, lambda phrase: F.trim(F.regexp_replace(phrase, r"\P{L}+", " "))
    )
    return F.array_remove(F.array_distinct(normalized), "")


def _count_cooccurrences(
    note_phrases: DataFrame, frequent_phrases: DataFrame
) -> DataFrame:
    """Return the count (``met``) of each adjacent pair of frequent phrases (``one``, ``other``), in both directions."""
    adjacent_pairs = F.arrays_zip(
        F.col("phrases").alias("one"),
        F.slice("phrases", 2, F.size("phrases")).alias("other"),
    )
    pairs = _sum_cooccurrences(
        note_phrases.select(F.inline(adjacent_pairs), F.col("uses").alias("met"))
    )
    for join_key in ("one", "other"):
        pairs = lookup_join(
            pairs, frequent_phrases.select(F.col("phrase").alias(join_key)), join_key
        )
    return pairs.selectExpr("stack(2, one, other, other, one) AS (one, other)", "met")


def _sum_cooccurrences(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("one", "other").agg(F.sum("met").alias("met"))


def _find_strongest_associations(cooccurrences: DataFrame) -> DataFrame:
    """Pair each cluster with its highest-lift associated cluster, omitting clusters that have no association."""
    totals = cooccurrences.groupBy("one").agg(F.sum("met"))
    with_totals = lookup_join(
        lookup_join(cooccurrences, totals.toDF("one", "of_one"), "one"),
        totals.toDF("other", "of_other"),
        "other",
    )
    observed = F.col("met")
    expected = F.col("expected")
    expected_count = F.col("of_one") * safe_divide(
        "of_other", cooccurrences.agg(F.sum("met")).scalar()
    )
    g_statistic = 2 * (observed * F.log(observed / expected) - (observed - expected))
    is_associated = (
        (F.col("one") != F.col("other"))
        & (observed >= MIN_LIFT * expected)
        & (g_statistic >= MIN_G_STATISTIC)
    )
    associations = with_totals.withColumn("expected", expected_count).filter(
        is_associated
    )
    return associations.groupBy("one").agg(
        F.max_by("other", F.struct(observed / expected, "other")).alias("other")
    )


def _apply_merges(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = lookup_join(df, merges.toDF(column, "into"), column, "left")
    return joined.withColumn(column, F.coalesce("into", column)).drop("into")


def cluster_phrases(note_phrases: DataFrame, min_invoices: int) -> DataFrame:
    """Return each frequent ``phrase`` with its ``uses`` and ``topic``, given ``phrases`` arrays and their ``uses``."""
    by_phrase = note_phrases.select(
        F.explode("phrases").alias("phrase"), "uses"
    ).groupBy("phrase")
    frequent_phrases = stage(
        by_phrase.agg(F.sum("uses").alias("uses")).filter(F.col("uses") >= min_invoices)
    )
    cluster_stager = IterationStager()
    cooccurrence_stager = IterationStager()
    clusters = frequent_phrases.withColumn("group", F.col("phrase"))
    cooccurrences = _count_cooccurrences(note_phrases, frequent_phrases)
    while True:
        cooccurrences = cooccurrence_stager.store(_sum_cooccurrences(cooccurrences))
        merges = connected_components(_find_strongest_associations(cooccurrences))
        if merges.isEmpty():
            break
        clusters = cluster_stager.store(_apply_merges(clusters, merges, "group"))
        cooccurrences = _apply_merges(
            _apply_merges(cooccurrences, merges, "one"), merges, "other"
        )
    topic_names = clusters.groupBy("group").agg(
        F.min_by("phrase", _usage_sort_key()).alias("topic")
    )
    return lookup_join(clusters, topic_names, "group").select("topic", "phrase", "uses")


def _usage_sort_key() -> Column:
    return F.struct(-F.col("uses"), "phrase")


def pending_note_topics(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    min_invoices: int = 3,
) -> DataFrame:
    """Return the count and amount of pending invoices per note topic, ordered by descending amount.

    Topics are learned from the notes of all invoices. A phrase is frequent if it is on at least ``min_invoices`` of
    them. A topic is named after its most used phrase and lists its ``phrases`` by frequency; these are also written,
    one per row, to ``<output>/models/note_topics``. Each invoice counts once, under the topic of its first frequent
    phrase or else under ``(other)``, so the amounts sum to the total of pending invoices with notes.
    """
    invoices_with_notes = open_views(spark, source).invoices.filter(
        F.trim("notes") != ""
    )
    is_pending = rules.is_pending(settings)
    notes = invoices_with_notes.groupBy("notes").agg(
        F.min("id").alias("note_id"),
        F.count("*").alias("uses"),
        F.count_if(is_pending).alias("invoices"),
        total(where=is_pending).alias("amount"),
    )
    note_phrases = stage(notes.withColumn("phrases", phrases("notes")).drop("notes"))
    tables = get_model_tables(resolve_output_folder(spark, output), "note_topics")
    with tables.step():
        topics = tables.replace(
            TOPIC_PHRASES_TABLE, cluster_phrases(note_phrases, min_invoices)
        )

    pending_notes = note_phrases.filter(F.col("invoices") > 0)
    pending_phrases = pending_notes.select(
        "note_id",
        "invoices",
        "amount",
        F.posexplode_outer("phrases").alias("place", "phrase"),
    )
    first_topic = F.min_by("topic", F.when(F.col("topic").isNotNull(), F.col("place")))
    pending_by_topic = (
        lookup_join(pending_phrases, topics, "phrase", "left")
        .groupBy("note_id", "invoices", "amount")
        .agg(F.coalesce(first_topic, F.lit(FALLBACK_TOPIC)).alias("topic"))
        .groupBy("topic")
        .agg(F.sum("invoices").alias("invoices"), total().alias("amount"))
    )
    phrases_by_topic = topics.groupBy("topic").agg(
        F.sort_array(F.collect_list(_usage_sort_key()))["phrase"].alias("phrases")
    )
    summary = pending_by_topic.join(phrases_by_topic, "topic", "left").select(
        "topic",
        F.coalesce("phrases", F.array().cast("array<string>")).alias("phrases"),
        "invoices",
        "amount",
        safe_divide("amount", pending_notes.agg(total()).scalar()).alias(
            "amount_share"
        ),
    )
    return summary.orderBy(F.desc("amount"), "topic")

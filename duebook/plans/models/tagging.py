"""Tag suggestions based on invoice notes.

The model is a decision list (Yarowsky, "Decision Lists for Lexical Ambiguity Resolution", 1994): each word
maps to the tag it most often co-occurs with, and a note gets the tag of its highest-confidence word. The
list is a table, so neither the vocabulary nor the number of tags is limited.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.calendar import month_start
from duebook.functions.measures import safe_divide
from duebook.functions.text import words
from duebook.operators.invoices import with_dates
from duebook.operators.joins import lookup_join
from duebook.operators.tags import normalize_tags, count_tags_per_invoice
from duebook.plans.models.results import publish
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import OutputPath, stage
from duebook.sources.schemas import INVOICES, TAGS
from duebook.sources.views import Source, open_views

# The default training cutoff is this many months before the start of the run date's month.
HOLDOUT_MONTHS = 8

# Pseudo-count of occurrences of a word without its tag, which lowers the confidence of rare words.
CONFIDENCE_SMOOTHING = 5

# Token added to every note. It maps to the most common tag, the fallback when no word has higher confidence.
DEFAULT_RULE_TOKEN = ""


def _explode_note_words() -> Column:
    return F.explode(F.array_union(words("notes"), F.lit([DEFAULT_RULE_TOKEN]))).alias(
        "word"
    )


def learn_word_rules(invoice_notes: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each ``word`` in the ``notes`` of tagged invoices with its most frequent ``tag`` and a ``confidence``."""
    # Add a null-tag row per tagged invoice, so the same aggregation also counts the invoices per word.
    with_totals = tags.unionByName(
        tags.select("id").distinct(), allowMissingColumns=True
    )
    word_tag_counts = (
        invoice_notes.join(with_totals, "id")
        .select("tag", _explode_note_words())
        .groupBy("word", "tag")
        .count()
    )
    top_tags = word_tag_counts.groupBy("word").agg(
        F.max(F.when(F.col("tag").isNotNull(), F.struct("count", "tag"))).alias("best"),
        F.max("count").alias("invoices"),
    )
    confidence = F.col("best.count") / (F.col("invoices") + CONFIDENCE_SMOOTHING)
    return top_tags.select("word", "best.tag", confidence.alias("confidence"))


def suggest_tags(invoice_notes: DataFrame, word_rules: DataFrame) -> DataFrame:
    """Return each invoice's ``id`` and ``suggested_tag``, which is null only if ``word_rules`` is empty."""
    candidates = lookup_join(
        invoice_notes.select("id", _explode_note_words()), word_rules, "word", "left"
    )
    return candidates.groupBy("id").agg(
        F.max(F.struct("confidence", "tag"))["tag"].alias("suggested_tag")
    )


def tag_suggestions(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Suggest a tag for each invoice with notes issued since ``cutoff``, training on the tags of earlier invoices.

    A suggestion is a hit if staff also assigned that tag. The baseline always suggests the most common tag.
    """
    views = open_views(spark, source, INVOICES, TAGS)
    cutoff = cutoff or month_start(settings.run_date, -HOLDOUT_MONTHS)
    invoice_notes = with_dates(
        views.invoices.filter(F.col("notes") != ""), "issue_date"
    ).select("id", "issue_date", "notes")
    tags = stage(normalize_tags(views.tags))

    word_rules = stage(
        learn_word_rules(invoice_notes.filter(F.col("issue_date") < cutoff), tags)
    )
    suggestions = suggest_tags(
        invoice_notes.filter(F.col("issue_date") >= cutoff), word_rules
    )
    predictions = suggestions.join(count_tags_per_invoice(tags), "id", "left").select(
        "id",
        F.coalesce("tag_count", F.lit(0)).cast("int").alias("tag_count"),
        "suggested_tag",
    )

    def evaluate(df: DataFrame) -> DataFrame:
        most_common_tag = (
            word_rules.filter(F.col("word") == DEFAULT_RULE_TOKEN)
            .select("tag")
            .scalar()
        )
        test_count = F.count_distinct("id")
        return (
            df.withColumn("baseline_tag", most_common_tag)
            .join(tags, "id")
            .agg(
                test_count.alias("tested"),
                safe_divide(
                    F.count_if(F.col("tag") == F.col("suggested_tag")), test_count
                ).alias("hit_rate"),
                safe_divide(
                    F.count_if(F.col("tag") == F.col("baseline_tag")), test_count
                ).alias("baseline_hit_rate"),
            )
        )

    return publish("tag_suggestions", predictions, evaluate, output)

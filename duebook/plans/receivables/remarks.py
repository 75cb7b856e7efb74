"""Reports on the tags and notes that staff add to invoices."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.measures import null_as_false, safe_divide, total
from duebook.functions.text import fold
from duebook.operators.columns import with_columns_evaluated_once
from duebook.operators.invoices import get_distinct_overdue_invoices
from duebook.operators.joins import lookup_join
from duebook.operators.tags import (
    normalize_tags,
    find_frequent_pairs,
    count_tags_per_invoice,
)
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import stage
from duebook.sources.schemas import INVOICES, PAYERS, SERVICES, TAGS
from duebook.sources.views import Source, open_views

# A frequent-items sketch that tracks this many notes overcounts by at most 0.043% of all notes.
MAX_TRACKED_NOTES = 6000

# Pre-merge sketches into this many groups, so that no single task merges the sketches of every partition.
MERGE_GROUPS = 256


def overdue_by_tag(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Aggregate overdue amounts by tag, grouping untagged invoices under the empty tag.

    ``full_amount`` attributes the whole invoice to each of its tags. ``split_amount`` divides it evenly among
    them, so that column sums to the actual overdue total.
    """
    views = open_views(spark, source, INVOICES, PAYERS, SERVICES, TAGS)
    overdue = get_distinct_overdue_invoices(
        views.invoices, views.payers, views.services, settings
    ).select("id", "amount", "age_days")
    overdue = stage(overdue)
    tags = stage(normalize_tags(lookup_join(views.tags, overdue, "id")))
    tag_counts = count_tags_per_invoice(tags)
    untagged = overdue.join(tag_counts, "id", "left_anti").withColumns(
        {"tag": F.lit(""), "tag_count": F.lit(1)}
    )
    invoice_tags = lookup_join(tags, tag_counts, "id").unionByName(untagged)
    amount_per_tag = F.col("amount") / F.col("tag_count").cast("int")
    return invoice_tags.groupBy("tag").agg(
        F.count("*").alias("invoices"),
        total().alias("full_amount"),
        F.coalesce(F.sum(amount_per_tag), F.lit(0))
        .cast("double")
        .alias("split_amount"),
        F.avg("age_days").alias("mean_age_days"),
    )


def tag_pairs(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    min_invoices: int = 5,
) -> DataFrame:
    """Return co-occurring tag pairs with their invoice count, lift and share of pending invoices."""
    views = open_views(spark, source, INVOICES, TAGS)
    invoices = views.invoices.select(
        "id", null_as_false(rules.is_pending(settings)).alias("pending")
    )
    invoice_tags = stage(normalize_tags(views.tags).join(invoices, "id"))
    tag_frequencies = invoice_tags.groupBy("tag").count()
    pairs = find_frequent_pairs(invoice_tags, min_invoices, flag="pending")
    pairs = lookup_join(
        lookup_join(pairs, tag_frequencies.toDF("tag_a", "with_a"), "tag_a"),
        tag_frequencies.toDF("tag_b", "with_b"),
        "tag_b",
    )
    tagged_invoice_count = invoice_tags.agg(F.count_distinct("id")).scalar()
    lift = safe_divide(
        F.col("invoices").cast("double") * tagged_invoice_count,
        F.col("with_a").cast("double") * F.col("with_b"),
    )
    pending_share = safe_divide("flagged", "invoices")
    return pairs.select(
        "tag_a",
        "tag_b",
        "invoices",
        lift.alias("lift"),
        pending_share.alias("pending_share"),
    )


def approx_frequent_pending_notes(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    min_share: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Find the notes that appear on at least ``min_share`` of the pending invoices with a note, in one pass.

    Only fixed-size sketches are shuffled. Counts are never underestimated, so no frequent note is missed.
    """
    if min_share < Fraction(1, 1000):
        raise ValueError("a share under 0.1% is too close to the error of the sketch")
    pending = open_views(spark, source).invoices.filter(
        F.col("notes").isNotNull() & rules.is_pending(settings)
    )
    notes = with_columns_evaluated_once(pending, {"note": fold("notes")}).filter(
        F.col("note") != ""
    )
    sketches = notes.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))).agg(
        F.expr(f"approx_top_k_accumulate(note, {MAX_TRACKED_NOTES})").alias("sketch"),
        F.count("*").alias("notes"),
    )
    # Grouping by a constant skips empty partitions, on which Spark 4.1 fails to combine sketches.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_NOTES})").alias("sketch"),
        F.sum("notes").alias("total"),
    )
    estimates = merged.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_NOTES})")), "total"
    )
    frequent = estimates.filter(
        F.col("count") * min_share.denominator >= F.col("total") * min_share.numerator
    )
    return frequent.toDF("note", "invoices", "total")

"""Invoice tag normalization, aggregation and co-occurrence counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.text import fold
from duebook.operators.columns import with_columns_evaluated_once
from duebook.operators.joins import lookup_join
from duebook.sinks.scratch import stage


def normalize_tags(tags: DataFrame) -> DataFrame:
    """Normalize tag spellings, drop blanks and deduplicate to one row per invoice and tag."""
    raw_tags = tags.filter(F.col("id").isNotNull()).withColumnRenamed("tag", "written")
    return (
        with_columns_evaluated_once(raw_tags, {"tag": fold("written")})
        .drop("written")
        .filter(F.col("tag") != "")
        .distinct()
    )


def count_tags_per_invoice(tags: DataFrame) -> DataFrame:
    """Count the rows in ``tags`` for each invoice, as ``tag_count``."""
    return tags.groupBy("id").agg(F.count("*").alias("tag_count"))


def with_tag_list(invoices: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``tags``, a sorted array of the invoice's distinct raw tags. Duplicates are merged before the shuffle."""
    tag_lists = (
        tags.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("tag")).alias("tags"))
    )
    return lookup_join(invoices, tag_lists, "id", "left").withColumn(
        "tags", F.coalesce("tags", F.array().cast("array<string>"))
    )


def find_frequent_pairs(
    invoice_tags: DataFrame, min_invoices: int, flag: str
) -> DataFrame:
    """Return the pairs ``tag_a < tag_b`` that co-occur on at least ``min_invoices`` invoices, with exact counts.

    ``invoice_tags`` has one row per invoice and tag, and an invoice-level boolean column named by ``flag``.
    In the result, ``invoices`` counts a pair's invoices and ``flagged`` counts those where the flag is true.

    Enumerating every pair on a heavily tagged invoice would take quadratic time, so this uses the prefix filter
    of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006). A tag's suffix is its
    ``min_invoices - 1`` most heavily tagged invoices, and its prefix is the rest. A frequent pair must co-occur on
    an invoice in both tags' prefixes, so only those candidate pairs are checked against the suffixes.
    """
    with_tag_counts = lookup_join(
        invoice_tags, count_tags_per_invoice(invoice_tags), "id"
    )
    tag_count_window = Window.partitionBy("tag").orderBy(
        F.desc("tag_count"), F.desc("id")
    )
    most_tagged = with_tag_counts.withColumn(
        "place", F.row_number().over(tag_count_window)
    ).filter(F.col("place") < min_invoices)
    suffixes = stage(most_tagged.select("tag", "id"))
    prefixes = invoice_tags.join(suffixes, ["tag", "id"], "left_anti")

    def select_tag_as(df: DataFrame, alias: str, *extra_columns: str) -> DataFrame:
        return df.select("id", F.col("tag").alias(alias), *extra_columns)

    def count_pairs(cooccurrences: DataFrame) -> DataFrame:
        return cooccurrences.groupBy(*pair_columns).agg(
            F.count("*").alias("invoices"), F.count_if(flag).alias("flagged")
        )

    pair_columns = ["tag_a", "tag_b"]
    prefix_matches = (
        select_tag_as(prefixes, "tag_a", flag)
        .join(select_tag_as(prefixes, "tag_b"), "id")
        .filter(F.col("tag_a") < F.col("tag_b"))
    )
    candidates = stage(count_pairs(prefix_matches))

    probes_a, probes_b = (
        candidates.join(select_tag_as(suffixes, name), name).select(*pair_columns, "id")
        for name in pair_columns
    )
    probes = probes_a.unionByName(probes_b).distinct()
    suffix_matches = probes.join(
        select_tag_as(invoice_tags, "tag_a", flag), ["id", "tag_a"]
    ).join(select_tag_as(invoice_tags, "tag_b"), ["id", "tag_b"])

    grouped_counts = candidates.unionByName(count_pairs(suffix_matches)).groupBy(
        *pair_columns
    )
    pair_counts = grouped_counts.agg(
        F.sum("invoices").alias("invoices"), F.sum("flagged").alias("flagged")
    )
    return pair_counts.filter(F.col("invoices") >= min_invoices)

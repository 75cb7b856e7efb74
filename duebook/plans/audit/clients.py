"""Entity resolution for clients registered under more than one id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.text import fold
from duebook.operators.graphs import connected_components
from duebook.operators.joins import lookup_join
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import stage
from duebook.sources.views import Source, open_views


def get_normalized_client_names(services: DataFrame, settings: Settings) -> DataFrame:
    """Return the normalized ``first_name`` and ``surname`` of each real client whose first service has both."""
    services_by_client = services.filter(rules.has_real_client(settings)).groupBy(
        "client_id"
    )
    raw_names = services_by_client.agg(
        F.min_by(F.struct("first_name", "surname"), "service_id").alias("name")
    )
    normalized_names = raw_names.select(
        "client_id",
        *(fold(f"name.{field}").alias(field) for field in ("first_name", "surname")),
    )
    return normalized_names.filter(
        (F.col("first_name") != "") & (F.col("surname") != "")
    )


def link_names_within_one_edit(names: DataFrame) -> DataFrame:
    """Return ``name_id`` edges connecting names with the same surname and first names within edit distance 1.

    Each first name is expanded into patterns with a wildcard replacing each character or inserted at each position.
    Two names are within one edit if and only if they share a pattern, so linking each to the smallest id with that
    pattern avoids pairwise comparison. The number of names sharing a pattern is bounded by the alphabet size.
    """
    wildcards = names.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.length("first_name")))
    )
    wildcards = wildcards.withColumn("width", F.explode(F.lit([0, 1])))
    patterns = wildcards.filter(
        F.col("at") + F.col("width") <= F.length("first_name")
    ).select(
        "name_id",
        "surname",
        F.left("first_name", "at").alias("before"),
        F.substr("first_name", F.col("at") + F.col("width") + 1).alias("after"),
    )
    pattern_window = Window.partitionBy("before", "after", "surname")
    return patterns.select(
        "name_id", F.min("name_id").over(pattern_window).alias("first_id")
    )


def duplicate_client_clusters(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Cluster likely duplicate clients: same surname, and first names connected by single-character edits.

    Identical names are deduplicated before linking, so even a very common name is a single graph node.
    """
    name_keys = ["surname", "first_name"]
    clients = stage(
        get_normalized_client_names(open_views(spark, source).services, settings)
    )
    names = clients.groupBy(*name_keys).agg(
        F.min("client_id").alias("name_id"), F.count("*").alias("namesakes")
    )
    components = connected_components(link_names_within_one_edit(names)).toDF(
        "name_id", "component"
    )
    names = names.join(components, "name_id", "left").withColumn(
        "cluster_id", F.coalesce("component", "name_id")
    )
    cluster_sizes = (
        names.groupBy("cluster_id")
        .agg(F.sum("namesakes").alias("cluster_size"))
        .filter(F.col("cluster_size") > 1)
    )
    return lookup_join(
        clients, lookup_join(names, cluster_sizes, "cluster_id"), name_keys
    ).select("client_id", "cluster_id", "cluster_size")

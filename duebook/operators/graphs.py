"""Iterative graph algorithms: root finding and connected components.

The iteration count is logarithmic in the longest path. Each iteration is staged in shared storage and released
after the next, which truncates the lineage and means that losing an executor reruns only its active tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.joins import lookup_join
from duebook.sinks.scratch import IterationStager


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root_id`` and ``depth`` of each ID, given acyclic ``(id, parent_id)`` edges.

    Uses pointer jumping: each iteration replaces a row's ancestor with that ancestor's own, doubling the distance.
    """
    stager = IterationStager()
    ancestors = stager.store(
        edges.select(
            "id",
            F.col("parent_id").alias("root_id"),
            F.lit(1).alias("depth"),
            F.lit(True).alias("moved"),
        )
    )
    while not ancestors.filter("moved").isEmpty():
        next_ancestors = ancestors.select("id", "root_id", "depth").toDF(
            "root_id", "next_id", "steps"
        )
        ancestors = stager.store(
            ancestors.join(next_ancestors, "root_id", "left").select(
                "id",
                F.coalesce("next_id", "root_id").alias("root_id"),
                (F.col("depth") + F.coalesce("steps", F.lit(0))).alias("depth"),
                F.col("next_id").isNotNull().alias("moved"),
            )
        )
    return ancestors.drop("moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest ID reachable from it.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star. A node's neighbours are never collected in one task.
    """
    endpoint_columns = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("target"),
    )
    stager = IterationStager()
    star_edges = stager.store(
        oriented_edges.filter(F.col("node") != F.col("target")).distinct()
    )
    while not _is_star_forest(star_edges):
        star_edges = stager.store(_small_star(_large_star(star_edges)))
    roots = star_edges.select(F.col("target").alias("node"), "target").distinct()
    return star_edges.unionByName(roots).withColumnRenamed("target", "component")


def _min_target_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("target").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if that is smaller than the target."""
    joined = lookup_join(
        edges,
        _min_target_per_node(edges).withColumnRenamed("node", "target"),
        "target",
        "left",
    )
    return joined.select("node", F.coalesce("smallest", "target").alias("target"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other targets to its smallest target."""
    joined = lookup_join(edges, _min_target_per_node(edges), "node")
    source = F.when(F.col("target") == F.col("smallest"), F.col("node")).otherwise(
        F.col("target")
    )
    return joined.select(
        source.alias("node"), F.col("smallest").alias("target")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    sources = edges.select("node", F.lit(True).alias("points"))
    targets = edges.select(F.col("target").alias("node"), F.lit(False).alias("points"))
    is_non_leaf_source = F.bool_or("points") & (F.count("*") > 1)
    return (
        sources.unionByName(targets)
        .groupBy("node")
        .agg(is_non_leaf_source.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )

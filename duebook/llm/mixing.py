"""Mix sources to target weights and distribute the mixture across shuffled shards, using only DataFrame functions.

1. Each source is assigned a target word count.
2. Its documents, in a seeded order and repeated as needed, form a stream that is split into blocks. The target
   determines the exact number of blocks, the source's quota.
3. A binary tree over the shards splits all quotas by multivariate hypergeometric sampling. Using only counts, this
   gives the shards the same composition as a uniform shuffle of all blocks.
4. Each shard takes its own range of every source's permuted blocks and shuffles their documents locally.

Only the per-source table (one row per source) is ever held in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.documents import DOC_KEY, doc_key_columns
from duebook.llm.hypergeometric import sample_multivariate_hypergeometric
from duebook.llm.words import word_count
from duebook.operators.columns import with_columns_evaluated_once
from duebook.operators.joins import lookup_join
from duebook.operators.ordered import GroupOrdering
from duebook.sinks.scratch import stage

# Multiplying by a prime larger than any quota, modulo the quota, permutes the block indices.
_PRIME_MODULUS = 1_000_000_000_000_000_003
# Number of tree levels to expand before repartitioning the nodes across the cluster.
_LEVELS_PER_STEP = 8

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_CURRENT_AND_FOLLOWING_ROWS = (Window.currentRow, Window.unboundedFollowing)


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources have weight 0, or a sequence of weights
            assigned round-robin to the sources in code point order, nulls last.
        budget: Word count of the mixture, as a multiple of the corpus word count.
        max_repeats: Maximum number of times a document is sampled. A source's shortfall is redistributed by weight.
        block_words: Words per block, the unit of shard assignment.
        shard_words: Approximate number of words per shard.
        seed: Random seed for document selection and ordering.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_repeats: int = 2
    block_words: int = 4096
    shard_words: int = 2**21
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError(
                "at least one weight is needed, and neither weights nor budget may be negative"
            )
        if self.max_repeats < 1 or not 1 <= self.block_words <= self.shard_words:
            raise ValueError(
                "max_repeats must be at least 1, and block_words from 1 to shard_words"
            )

    def weight(self, source: Column, source_index: Column) -> Column:
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        return F.lit([float(weight) for weight in self.weights])[
            source_index % len(self.weights)
        ]


def mix_report(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Report how much each input row contributes to the mixture.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (for the source), ``taken`` (words sampled,
    including repeats), ``source`` and the ``shards`` its copies are assigned to. Documents are sampled whole, so a
    source misses its target by at most half its largest document. Repeat counts within a source differ by at most one.

    A null source is treated as its own source. A null text has no words, and documents without words are never
    sampled. Duplicate rows and rows with a null id count like any other, and only identical rows tie in the seeded
    order. Texts are never truncated. Other columns are ignored, and an empty corpus returns no rows.
    """
    doc_stats, assignments = _plan_mixture(docs, recipe)
    shards_by_doc = assignments.groupBy("serial").agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    shards = F.coalesce("shards", F.array().cast("array<long>"))
    return doc_stats.join(shards_by_doc, "serial", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size(shards)).alias("taken"),
        "source",
        shards.alias("shards"),
    )


def mix_documents(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Return the mixture: one row with all input columns per sampled copy, in reading order within each shard.

    Adds zero-based ``shard``, ``position`` (within the shard) and ``repeat`` columns, replacing any with those names.
    Edge cases are handled as in :func:`mix_report`. Among rows with the same id, text and source, an arbitrary one
    supplies the remaining columns.
    """
    assignments = _plan_mixture(docs, recipe)[1].select(
        *DOC_KEY, "origin", "shard", "repeat", "order"
    )
    added_columns = ("shard", "position", "repeat")
    keyed_docs = docs.drop(*added_columns).select(
        *doc_key_columns(), _source_key(), F.struct("*").alias("whole_row")
    )
    mixed = assignments.join(
        keyed_docs.dropDuplicates([*DOC_KEY, "origin"]), [*DOC_KEY, "origin"]
    )
    position = (
        F.row_number().over(Window.partitionBy("shard").orderBy("order", *DOC_KEY)) - 1
    )
    return mixed.select(
        "whole_row.*", "shard", position.cast("long").alias("position"), "repeat"
    )


def _source_key() -> Column:
    """Return a non-null join key derived from ``source``."""
    return F.coalesce(
        F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("")
    ).alias("origin")


def _plan_mixture(docs: DataFrame, recipe: Recipe) -> tuple[DataFrame, DataFrame]:
    """Return each row with its source statistics, and each sampled copy with its ``shard`` and sort key ``order``."""
    size, seed = F.col("size"), F.lit(recipe.seed)
    metadata = docs.select(
        *doc_key_columns(),
        _source_key(),
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
    )
    doc_sizes = stage(
        metadata.withColumns(
            {
                "lot": F.xxhash64(seed, *DOC_KEY),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    sources = stage(
        compute_source_targets(
            doc_sizes.groupBy("source").agg(F.sum(size).alias("source_size")), recipe
        )
    )

    ordering = GroupOrdering(within=("origin",), by=("lot", *DOC_KEY, "serial"))
    running_totals = ordering.scan(ordering.cut(doc_sizes), running={"through": size})
    doc_stats = lookup_join(
        running_totals, sources.select("*", _source_key()).drop("source"), "origin"
    )

    offset = F.col("repeat") * F.col("source_size") + F.col("through") - size
    copies = doc_stats.filter(size > 0).withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(recipe.max_repeats - 1)))
    )
    sampled = copies.filter(offset + size / 2 <= F.col("target")).withColumns(
        {
            "block": _integer_divide(offset, F.lit(recipe.block_words)),
            "order": F.xxhash64(seed, "number", offset),
        }
    )
    # Stage the block assignments; otherwise the planner estimates their size from the tree's root and broadcasts them.
    return doc_stats, sampled.join(
        stage(assign_blocks_to_shards(sources, recipe)), ["number", "block"]
    )


def compute_source_targets(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Add each source's index ``number``, ``target`` in words and ``quota`` in blocks to ``(source, source_size)``.

    Uses water-filling: each target is the source's weight times a common level, limited to the source's capacity.
    Each candidate level assumes that the sources that saturate first are at capacity and the others share the
    remaining budget. The true level is the maximum of these candidates.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * float(recipe.max_repeats)
    by_name = Window.orderBy(
        F.col("source").cast("string").cast("binary").asc_nulls_last()
    )
    indexed = sources.withColumn("number", F.row_number().over(by_name) - 1)
    weighted = indexed.withColumn(
        "weight", recipe.weight(F.col("source"), F.col("number"))
    )

    all_sources = Window.partitionBy()
    by_saturation = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "number"
    )
    saturated_words = F.coalesce(
        F.sum(capacity).over(by_saturation.rowsBetween(*_PRECEDING_ROWS)), F.lit(0.0)
    )
    remaining = (
        F.sum("source_size").over(all_sources) * float(recipe.budget) - saturated_words
    )
    levels = weighted.withColumn(
        "level",
        F.try_divide(
            remaining,
            F.sum(weight).over(by_saturation.rowsBetween(*_CURRENT_AND_FOLLOWING_ROWS)),
        ),
    )
    target = F.least(
        capacity, weight * F.coalesce(F.max("level").over(all_sources), F.lit(0.0))
    )
    quota = F.ceil(target / recipe.block_words)
    return levels.select(
        "source", "source_size", "number", target.alias("target"), quota.alias("quota")
    )


def assign_blocks_to_shards(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Assign a ``shard`` to every ``block`` of the ``(number, quota)`` sources. Shard sizes differ by at most one block."""
    num_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(-(-num_blocks * recipe.block_words // recipe.shard_words), 1)
    zero = F.lit(0).cast("long")
    quotas = F.sort_array(
        F.collect_list(_allocation_struct(F.col("number"), zero, F.col("quota")))
    )
    nodes = sources.agg(
        zero.alias("shard"), (zero + num_shards).alias("shards"), quotas.alias("shares")
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_shard_ranges(nodes, *divmod(num_blocks, num_shards), recipe.seed)
        if level % _LEVELS_PER_STEP == 0:
            nodes = stage(
                nodes.repartition(
                    nodes.sparkSession.sparkContext.defaultParallelism, "shard"
                )
            )

    first_slot = F.col("first")
    num_slots = F.col("count")
    leaves = nodes.select("shard", F.inline("shares")).filter(num_slots > 0)
    slot_ranges = leaves.join(sources.select("number", "quota"), "number")
    rotation = F.pmod(F.xxhash64(F.lit(recipe.seed), "number"), "quota")
    block = (F.col("slot").cast("decimal(18,0)") * _PRIME_MODULUS + rotation) % F.col(
        "quota"
    )
    slots = slot_ranges.withColumn(
        "slot", F.explode(F.sequence(first_slot, first_slot + num_slots - 1))
    )
    return slots.select("number", block.cast("long").alias("block"), "shard")


def _allocation_struct(
    source_index: Column, first_slot: Column, num_slots: Column
) -> Column:
    """Build a struct for a node's allocation from one source: ``num_slots`` slots starting at ``first_slot``."""
    return F.struct(
        source_index.alias("number"),
        first_slot.alias("first"),
        num_slots.alias("count"),
    )


def _split_shard_ranges(
    nodes: DataFrame, blocks_per_shard: int, remainder: int, seed: int
) -> DataFrame:
    """Halve each node's shard range. Empty allocations are dropped, so a node never lists more sources than blocks."""
    first_shard, num_shards, allocations = map(F.col, nodes.columns)
    half = _integer_divide(num_shards + 1, F.lit(2))
    left_capacity = half * blocks_per_shard + F.least(
        F.greatest(remainder - first_shard, F.lit(0)), half
    )
    left_counts = sample_multivariate_hypergeometric(
        allocations["count"],
        left_capacity,
        F.xxhash64(F.lit(seed), first_shard, num_shards),
    )
    left = F.zip_with(
        allocations,
        "drawn",
        lambda alloc, drawn: _allocation_struct(alloc.number, alloc.first, drawn),
    )
    right = F.zip_with(
        allocations,
        "drawn",
        lambda alloc, drawn: _allocation_struct(
            alloc.number, alloc.first + drawn, alloc.count - drawn
        ),
    )

    def build_child(start: Column, width: Column, child_allocations: Column) -> Column:
        non_empty = F.filter(child_allocations, lambda alloc: alloc.count > 0)
        return F.struct(
            start.alias("shard"), width.alias("shards"), non_empty.alias("shares")
        )

    children = F.array(
        build_child(first_shard, half, left),
        build_child(first_shard + half, num_shards - half, right),
    )
    return (
        with_columns_evaluated_once(nodes, {"drawn": left_counts})
        .select(F.inline(children))
        .filter(num_shards > 0)
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)

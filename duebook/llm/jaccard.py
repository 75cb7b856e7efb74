"""Exact similarity self-join of a corpus on the Jaccard similarity of word shingles.

Documents with identical shingle sets collapse into one *node*. Nodes that share a
:mod:`signature <duebook.llm.shingles>` are grouped into *cells* of bounded size. Each cell builds an inverted index
and finds its *links* (similar pairs) by :mod:`T-occurrence search <duebook.llm.divide_skip>`.

Texts are split on ASCII whitespace, with A to Z lowercased; shingles are compared by their 64-bit hashes. A text
with fewer words than a shingle yields one shingle. A null text or one without words has an empty set and matches
nothing. Texts are never truncated. Rows with the same id and text are one document; different texts with the same
id, or with a null id, are different documents. An empty corpus returns no rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.arrays import changes
from duebook.llm.divide_skip import find_similar_pairs
from duebook.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    join_doc_results,
)
from duebook.llm.shingles import Shingling, get_size_class
from duebook.llm.workers import (
    ColumnBatch,
    map_partitions,
    map_texts,
    iter_text_chunks,
    rebatch_by_key,
)
from duebook.operators.graphs import connected_components
from duebook.operators.joins import lookup_join
from duebook.sinks.scratch import IterationStager, stage, staged

# Approximate number of shingles per tile. Each cell contains one or two tiles.
SHINGLES_PER_TILE = 400_000
# Fixed weight added to each node's shingle count, so the number of nodes per tile is bounded even for tiny sets.
_NODE_OVERHEAD = 200


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = SHINGLES_PER_TILE,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Components are the connected components of the similarity graph. A component's id is its smallest ``doc_id``
    (null only if all its ids are null), and its size is its row count. Other columns are ignored; see the module
    docstring for edge cases.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row, including exact duplicates. Exact
    duplicates add no cost, but the work for a cluster of near duplicates becomes quadratic in its size.
    """
    search = _Search.over(docs, Shingling.of(shingle_words, threshold), tile_shingles)
    members = search.members()
    component_stats = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("size")
    )
    joined = lookup_join(members, component_stats, "component")
    columns = (
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("size").alias("component_size"),
    )
    if count_links:
        return lookup_join(joined, search.link_counts(), "node").select(
            *columns, "n_links"
        )
    return joined.select(*columns)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, with all columns unchanged.

    Null ids sort last. Among rows with the same id and text, an arbitrary one is kept. All documents without words
    are kept.
    """
    members = _Search.over(
        docs, Shingling.of(shingle_words, threshold), tile_shingles
    ).members()
    representative_keys = (
        members.groupBy("component")
        .agg(F.min(F.struct(*DOC_KEY)).alias("key"))
        .select("key.*")
    )
    return join_doc_results(docs, representative_keys, "inner", once=True)


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = SHINGLES_PER_TILE,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set's representative.

    Returns ``(left_id, right_id, similarity)`` between representatives, and ``(doc_id, representative_id)`` for each
    input row. The number of pairs in a cluster of near duplicates is quadratic in its size; :func:`similarity_classes`
    avoids enumerating them.
    """
    search = _Search.over(docs, Shingling.of(shingle_words, threshold), tile_shingles)
    rep_ids = search.rows.groupBy("node").agg(
        F.min("doc_id").alias("representative_id")
    )
    pairs = lookup_join(
        lookup_join(search.all_links(), rep_ids.toDF("node", "one"), "node"),
        rep_ids.toDF("other", "two"),
        "other",
    )
    id_cols = F.least("one", "two").alias("left_id"), F.array_sort(
        F.array("one", "two")
    )[1].alias("right_id")
    return pairs.select(*id_cols, "similarity"), lookup_join(
        search.rows, rep_ids, "node"
    ).select("doc_id", "representative_id")


@dataclass(frozen=True)
class _Search:
    """A corpus preprocessed for the similarity join.

    Attributes:
        rows: The key, ``doc_id``, ``n_shingles`` and ``node`` of each input row.
        signatures: The ``(signature, node)`` pairs used to generate candidates.
        texts: One ``text`` for each ``node`` in ``signatures``.
    """

    shingling: Shingling
    tile_shingles: int
    rows: DataFrame
    signatures: DataFrame
    texts: DataFrame

    @classmethod
    def over(
        cls, docs: DataFrame, shingling: Shingling, tile_shingles: int
    ) -> "_Search":
        texts = select_keyed_texts(docs)
        stager = IterationStager()
        schema = f"{DOC_KEY_SCHEMA}, doc_id long, n_shingles long, digest binary, signatures array<long>"
        raw_sketches = map_texts(
            texts, lambda *args: _compute_sketches(*args, shingling), schema
        )
        with staged(
            raw_sketches.withColumn("serial", F.monotonically_increasing_id())
        ) as sketches:
            nodes = sketches.groupBy("digest").agg(F.min("serial").alias("node"))
            rows = stage(
                lookup_join(sketches.drop("signatures"), nodes, "digest").drop("digest")
            )
            representatives = rows.filter(F.col("serial") == F.col("node"))
            node_sketches = sketches.select("serial", "signatures").join(
                representatives.select("serial", "node"), "serial"
            )
            all_signatures = stager.store(
                node_sketches.select("node", F.explode("signatures").alias("signature"))
            )
        with staged(
            all_signatures.groupBy("signature").count().filter(F.col("count") > 1)
        ) as shared_signatures:
            signatures = stager.store(
                _apply_prefix_filter(
                    all_signatures.join(shared_signatures, "signature"), shingling
                )
            )
        candidates = representatives.join(
            signatures.select("node").distinct(), "node"
        ).select(*DOC_KEY, "node", "n_shingles")
        weight = (F.col("n_shingles") + _NODE_OVERHEAD).alias("weight")
        candidate_docs = join_doc_results(
            docs.select("doc_id", "text"), candidates, "inner", once=True
        )
        return cls(
            shingling,
            tile_shingles,
            rows,
            signatures,
            stage(candidate_docs.select("node", weight, "text")),
        )

    def members(self) -> DataFrame:
        """Return the rows labelled with their connected ``component``.

        A heuristic first pass checks each node twice and connects almost all near duplicates. The exhaustive second
        pass then only has to cover signatures that still span multiple components.
        """
        first_pass = connected_components(
            self.links(self._likely_cells(), spanning=True).select("node", "other")
        )
        cells = self.open_cells(
            _relabel_components(
                self.signatures.withColumn("component", F.col("node")), first_pass
            )
        )
        second_pass = connected_components(
            self.links(cells, spanning=True).select("node", "other")
        )
        return stage(
            _relabel_components(
                _relabel_components(
                    self.rows.withColumn("component", F.col("node")), first_pass
                ),
                second_pass,
            )
        )

    def all_links(self) -> DataFrame:
        """Return all distinct links as ``(node, other, similarity)``."""
        cells = self.open_cells(self.signatures.withColumn("component", F.col("node")))
        return self.links(cells, spanning=False).distinct()

    def link_counts(self) -> DataFrame:
        """Return ``n_links`` per ``node``: its row count minus one, plus the row counts of its neighbours."""
        node_sizes = self.rows.groupBy("node").agg(F.count("*").alias("n_links"))
        reverse_edge = F.struct(
            F.col("other").alias("node"), F.col("node").alias("other")
        )
        edges = self.all_links().select(
            F.inline(F.array(F.struct("node", "other"), reverse_edge))
        )
        neighbour_counts = lookup_join(
            edges, node_sizes.withColumnRenamed("node", "other"), "other"
        ).drop("other")
        duplicate_counts = node_sizes.withColumn("n_links", F.col("n_links") - 1)
        return (
            duplicate_counts.unionByName(neighbour_counts)
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )

    def _likely_cells(self) -> DataFrame:
        """Assign each node to two cells, blocking on the min and max leader (smallest node id) of its signatures.

        A large block is tiled differently for each of the two choices, so its tiles overlap and their links connect.
        """
        leaders = self.signatures.groupBy("signature").agg(
            F.min("node").alias("leader"), F.count("*").alias("count")
        )
        node_leaders = lookup_join(
            self.signatures, leaders.filter(F.col("count") > 1), "signature"
        )
        node_blocks = node_leaders.groupBy("node").agg(
            F.array(F.min("leader"), F.max("leader")).alias("blocks")
        )
        weighted_nodes = node_blocks.join(self.texts.select("node", "weight"), "node")
        members = stage(
            weighted_nodes.select(
                "node", "weight", F.posexplode("blocks").alias("choice", "block")
            )
        )
        tile_counts = members.groupBy("block").agg(
            self._tiles(F.col("weight")).alias("tiles")
        )
        cell = F.xxhash64("block", F.pmod(F.xxhash64("node", "choice"), "tiles"))
        joined = lookup_join(members, tile_counts, "block")
        return joined.select(
            cell.alias("cell"), "node", F.col("node").alias("component")
        ).distinct()

    def open_cells(self, signatures: DataFrame) -> DataFrame:
        """Assign cells so that any two nodes sharing a signature but not a ``component`` have a cell in common.

        Each signature goes to the block of the component with the most nodes for that signature. That component's
        nodes, the block's core, get their own tiles, which are paired with the outer tiles but never with each other.
        """
        signatures = stage(signatures)
        counts = signatures.groupBy("signature", "component").count()
        top_component = F.max_by("component", F.struct("count", -F.col("component")))
        signature_blocks = counts.groupBy("signature").agg(
            top_component.alias("block"), F.count("*").alias("components")
        )
        cross_component = lookup_join(
            signatures, signature_blocks.filter(F.col("components") > 1), "signature"
        )
        nodes = cross_component.select("block", "node", "component").distinct()
        members = stage(nodes.join(self.texts.select("node", "weight"), "node"))

        in_core = F.col("component") == F.col("block")
        weight = F.col("weight")
        tile_counts = members.groupBy("block").agg(
            self._tiles(F.when(~in_core, weight)).alias("outer"),
            self._tiles(F.when(in_core, weight)).alias("core"),
        )
        n_outer = F.col("outer")
        n_core = F.col("core")
        node_hash = F.xxhash64("node")
        tiled = lookup_join(members, tile_counts, "block").select(
            "*",
            F.when(in_core, n_outer + F.pmod(node_hash, n_core))
            .otherwise(F.pmod(node_hash, n_outer))
            .alias("tile"),
            F.explode(
                F.sequence(
                    F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_core) - 1
                )
            ).alias("partner"),
        )
        cell = F.xxhash64(
            "block", F.least("tile", "partner"), F.greatest("tile", "partner")
        )
        return tiled.filter(F.col("tile") != F.col("partner")).select(
            cell.alias("cell"), "node", "component"
        )

    def _tiles(self, weight: Column) -> Column:
        return F.least(F.ceil(F.sum(weight) / self.tile_shingles), F.count(weight))

    def links(self, cells: DataFrame, spanning: bool) -> DataFrame:
        """Find all links in each cell or, with ``spanning``, only enough to connect its components."""
        shingling = self.shingling

        def process_partition(batches):
            for table in rebatch_by_key(batches, "cell"):
                yield _find_pairs_in_cells(table, shingling, spanning)

        cell_texts = (
            cells.join(self.texts, "node")
            .repartition("cell")
            .sortWithinPartitions("cell", "weight", "node")
        )
        schema = "node long, other long, similarity double"
        return map_partitions(
            cell_texts.select("cell", "component", "text"), process_partition, schema
        )


def _compute_sketches(
    batch: pa.RecordBatch, texts: list[str], shingling: Shingling
) -> ColumnBatch:
    sets = shingling.sets(texts)
    keys = zip(*(batch[name].tolist() for name in DOC_KEY))
    # Empty sets must not count as duplicates of each other, so their digest is computed from the row key.
    digest_inputs = (
        shingles.tobytes() or repr(key).encode() for shingles, key in zip(sets, keys)
    )
    return {
        **{name: batch[name] for name in (*DOC_KEY, "doc_id")},
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(data) for data in digest_inputs],
        "signatures": [shingling.signatures(shingles) for shingles in sets],
    }


def _apply_prefix_filter(signatures: DataFrame, shingling: Shingling) -> DataFrame:
    """Drop each node's most frequent signatures by ``count``, as many per size class as it can safely omit."""
    signature = F.col("signature")
    by_frequency = Window.partitionBy("node", get_size_class(signature)).orderBy(
        F.desc("count"), signature
    )
    ranked = signatures.withColumn("rank", F.row_number().over(by_frequency))
    return ranked.filter(F.col("rank") > shingling.spare(signature)).select(
        "signature", "node"
    )


def _find_pairs_in_cells(
    table: pa.Table, shingling: Shingling, spanning: bool
) -> ColumnBatch:
    sets = [
        shingles
        for _, texts in iter_text_chunks(table.to_batches())
        for shingles in shingling.sets(texts)
    ]
    components, links = table["component"].to_numpy(), []
    cell_starts = np.flatnonzero(changes(table["cell"].to_numpy())).tolist()
    for cell in map(slice, cell_starts, [*cell_starts[1:], len(sets)]):
        cell_sets, groups = sets[cell], components[cell].copy()
        pairs = list(
            find_similar_pairs(cell_sets, groups, shingling.threshold, spanning)
        )
        if spanning:
            links += {
                (old, new, None)
                for old, new in zip(components[cell].tolist(), groups.tolist())
                if old != new
            }
        else:
            links += [
                (
                    groups[a],
                    groups[b],
                    overlap / (len(cell_sets[a]) + len(cell_sets[b]) - overlap),
                )
                for a, b, overlap in pairs
            ]
    return {
        name: [link[i] for link in links]
        for i, name in enumerate(("node", "other", "similarity"))
    }


def _relabel_components(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each ``component`` with the component it was merged into, if any."""
    joined = lookup_join(
        df,
        mapping.select("node", "component").toDF("component", "merged"),
        "component",
        "left",
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )

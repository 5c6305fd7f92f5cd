"""Self-join a corpus on the Jaccard similarity of word shingles.

Exact duplicates are collapsed first. An LSH forest generates the candidates, and each is verified
on its full shingle set. Candidate pairs are never materialized: texts that share nodes are grouped
by anchor, shuffled once, and compared as a matrix. Large groups are split into tiles of bounded
size, which are distributed across the cluster and return only counts and spanning edges.

Words are compared in lower case. A text with fewer words than a shingle has one shingle, and a
null or blank text matches nothing. Texts and shingles are identified by 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.llm.lsh_forest import LshForest
from vacanta.llm.rows import join_document_decisions, with_document_key
from vacanta.llm.texts import (
    SMALL_ARROW_BATCH_SETTINGS,
    Columns,
    offsets_to_parent_indices,
    apply_text_udf,
    split_words,
    sanitize_text,
)
from vacanta.operators.components import with_component
from vacanta.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_for_join,
)
from vacanta.scratch import ScratchSpace, materialize
from vacanta.session import overridden

_SHINGLES_PER_CHUNK = 1024


@dataclass(frozen=True)
class JaccardJoin:
    """Tiled Jaccard similarity self-join.

    A tile compares two blocks, each of about ``block_texts`` texts or ``block_words`` words.
    """

    shingle: int = 5
    threshold: float = 0.8
    forest: LshForest = LshForest()
    block_texts: int = 1024
    block_words: int = 2**19

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, class_id, n_links) for every row of ``docs``, including duplicates.

        ``n_links`` counts the other rows similar to this one, including exact duplicates. A class
        is a connected component, identified by its lowest non-null doc_id.
        """
        members = self._members(with_document_key(docs))
        class_ids = members.groupBy("component").agg(
            F.min("document.doc_id").alias("class_id")
        )
        labelled = lookup_join(
            members, class_ids.filter(F.isnotnull("component")), ["component"]
        )
        class_id = F.coalesce("class_id", "document.doc_id")
        return labelled.select("document.doc_id", class_id.alias("class_id"), "n_links")

    def without_duplicates(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the row with the lowest doc_id (nulls first) per class."""
        rows = with_document_key(docs)
        members = self._members(rows).filter(F.isnotnull("component"))
        canonical_docs = members.groupBy("component").agg(
            F.min("document").alias("keeper")
        )
        # Only copies of the canonical document are counted, so other class members get zero.
        decisions = (
            lookup_join(members, canonical_docs, ["component"])
            .groupBy("document")
            .agg(F.count_if(F.col("document") == F.col("keeper")).alias("copies"))
        )
        annotated = join_document_decisions(
            rows, materialize_for_join(decisions, "keepers")
        )
        should_keep = ~F.col("copies").eqNullSafe(0) & F.col("is_first_copy")
        return annotated.filter(should_keep).select("row.*")

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return (doc_a, doc_b, similarity) for similar but non-identical texts.

        Each text is represented by its lowest doc_id.
        """
        with ScratchSpace() as scratch:
            rows = with_document_key(docs)
            _, texts = self._distinct_texts(rows, scratch)
            schema = "doc_a long, doc_b long, similarity double"
            return materialize(
                self._verify(rows, texts, _list_pairs, schema, scratch), "pairs"
            )

    def _members(self, rows: DataFrame) -> DataFrame:
        """Return (document, component, n_links) per row; unlinked rows have a null component."""
        with ScratchSpace() as scratch:
            signatures, texts = self._distinct_texts(rows, scratch)
            schema = "id long, links long, root long"
            links = scratch.table(
                self._verify(rows, texts, _count_links, schema, scratch), "links"
            )
            duplicate_counts = texts.filter(F.col("copies") > 1).select(
                "id", F.col("copies") - 1
            )
            link_counts = (
                links.select("id", "links")
                .union(duplicate_counts)
                .groupBy("id")
                .agg(F.sum("links").alias("n_links"))
            )
            edges = (
                links.filter(F.col("id") != F.col("root"))
                .select("id", "root")
                .toDF("a", "b")
            )
            members = lookup_join(
                signatures, with_component(link_counts, "id", edges), ["id"]
            )
            n_links = F.zeroifnull("n_links").alias("n_links")
            return materialize(
                members.select("document", "component", n_links), "classes"
            )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all shingle hashes and each text's offsets into it."""
        words = split_words(pc.utf8_lower(texts))
        starts, hashes = words.windows(self.shingle)
        return hashes, np.searchsorted(starts, words.bounds)

    def _distinct_texts(
        self, rows: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the per-row signatures with their text ``id``, and the deduplicated texts.

        The latter has (id, doc_id, copies, words, paths) for each text with at least one word.
        """

        def compute_sketch(batch: pa.Array) -> Columns:
            hashes, offsets = self._shingles(batch)
            return {
                "words": np.diff(offsets),
                "paths": self.forest.paths(hashes, offsets),
            }

        sketch = apply_text_udf(
            compute_sketch, "words long, paths array<binary>", "row.text"
        )
        with overridden(rows.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
            signatures = scratch.table(
                rows.select("document", sketch.alias("sketch")).select(
                    "document", F.col("document.hash").alias("id"), "sketch.*"
                ),
                "signatures",
            )
        texts = (
            signatures.filter(F.col("words") > 0)
            .groupBy("id")
            .agg(
                F.min("document.doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                *[F.any_value(name).alias(name) for name in ("words", "paths")],
            )
        )
        return signatures, scratch.table(texts, "texts")

    def _verify(
        self,
        rows: DataFrame,
        texts: DataFrame,
        output_fn: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table],
        schema: str,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Apply ``output_fn`` to each tile and its verified pairs. A pair is in only one tile."""
        candidates = _group_by_anchor(
            self.forest.nodes(texts, self.threshold, scratch), scratch
        )
        candidates = scratch.table(
            candidates.join(texts.drop("paths"), "id"), "gatherings"
        )
        contents = (
            rows.select(F.col("document.hash").alias("id"), sanitize_text("row.text"))
            .join(broadcast_if_small(candidates.select("id")), "id", "left_semi")
            .dropDuplicates(["id"])
        )
        # Tiles are compute-heavy for their size, so Spark must not coalesce their partitions.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tiles = (
            self._tiles(candidates)
            .join(contents, "id")
            .repartition(num_partitions, "tile")
        )
        return tiles.groupBy("tile").applyInArrow(
            lambda tile: output_fn(tile, *self._similar_pairs(tile)), schema
        )

    def _tiles(self, candidates: DataFrame) -> DataFrame:
        """Split anchor groups into blocks and replicate each text per block it is compared with."""
        num_texts = F.count("*")
        num_words = F.sum("words")
        num_parts = F.ceil(
            F.greatest(num_texts / self.block_texts, num_words / self.block_words)
        )
        keyed = candidates.withColumns(
            {"low": F.least("anchor", "other"), "high": F.greatest("anchor", "other")}
        )
        part_counts = keyed.groupBy("low", "high").agg(
            F.least(num_parts, num_texts).alias("parts")
        )
        replicated = lookup_join(keyed, part_counts, ["low", "high"]).withColumn(
            "other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        block = F.xxhash64("anchor", F.pmod("id", "parts"))
        other_block = F.xxhash64("other", "other_part")
        tile = F.xxhash64(F.least(block, other_block), F.greatest(block, other_block))
        return replicated.select(
            tile.alias("tile"),
            (block <= other_block).alias("is_left"),
            (block >= other_block).alias("is_right"),
            "id",
            "doc_id",
            "copies",
        )

    def _similar_pairs(
        self, tile: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices and similarity of each similar pair across a tile's two sides."""
        hashes, offsets = self._shingles(tile["text"].combine_chunks())
        sizes, overlaps = _count_shingle_overlaps(
            hashes, offsets_to_parent_indices(offsets), len(tile)
        )
        is_left, is_right = (tile[side].to_numpy() for side in ("is_left", "is_right"))
        pair_mask = is_left[:, None] & is_right
        # The union is at least as large as either set, which prunes most pairs cheaply.
        a, b = np.nonzero(
            np.triu(
                (pair_mask | pair_mask.T) & (overlaps >= self.threshold * sizes - 1), 1
            )
        )
        similarity = overlaps[a, b] / (sizes[a] + sizes[b] - overlaps[a, b])
        is_similar = similarity >= self.threshold
        return a[is_similar], b[is_similar], similarity[is_similar]


def _group_by_anchor(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (id, anchor, other) for each text sharing a node with a text anchored at ``other``.

    A text's anchor is the lowest id in any of its nodes, so a near-duplicate group has just one.
    """
    shared_nodes = (
        nodes.groupBy("node")
        .agg(F.min("id").alias("lowest"), F.count("*").alias("texts"))
        .filter(F.col("texts") > 1)
    )
    members = scratch.table(
        lookup_join(nodes, shared_nodes, ["node"], "inner"), "nodes"
    )
    anchored = members.join(
        members.groupBy("id").agg(F.min("lowest").alias("anchor")), "id"
    )
    anchor_counts = anchored.groupBy("node", F.col("anchor").alias("other")).count()
    return (
        lookup_join(anchored, anchor_counts, ["node"], "inner")
        .filter((F.col("other") != F.col("anchor")) | (F.col("count") > 1))
        .select("id", "anchor", "other")
        .distinct()
    )


def _count_shingle_overlaps(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and the matrix of pairwise intersection sizes."""
    # Dictionary codes are assigned in order of first appearance, so a chunk of codes covers few
    # texts unless its shingles are widely shared.
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
    entries = np.sort(codes * num_texts + text_indices)
    codes, text_indices = np.divmod(
        entries[np.diff(entries, prepend=-1) != 0], num_texts
    )
    sizes = np.bincount(text_indices, minlength=num_texts)

    is_shared = np.bincount(codes) > 1
    text_indices = text_indices[is_shared[codes]]
    codes = (is_shared.cumsum() - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((num_texts, num_texts), np.int32)
    splits = np.searchsorted(
        codes, np.arange(_SHINGLES_PER_CHUNK, is_shared.sum(), _SHINGLES_PER_CHUNK)
    )
    for chunk_texts, chunk_codes in zip(
        np.split(text_indices, splits), np.split(codes, splits)
    ):
        unique_texts, rows = np.unique_inverse(chunk_texts)
        matrix = np.zeros((len(unique_texts), _SHINGLES_PER_CHUNK), np.float32)
        matrix[rows, chunk_codes % _SHINGLES_PER_CHUNK] = 1
        overlaps[np.ix_(unique_texts, unique_texts)] += (matrix @ matrix.T).astype(
            np.int32
        )
    return sizes, overlaps


def _count_links(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each linked text's count of similar rows and its component root within the tile."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(a, copies[b], len(ids)) + np.bincount(
        b, copies[a], len(ids)
    )
    roots = np.arange(len(ids))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    result = pa.table(
        {"id": ids, "links": link_counts.astype(np.int64), "root": ids[roots]}
    )
    return result.filter(link_counts > 0)


def _list_pairs(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, similarity: np.ndarray
) -> pa.Table:
    doc_ids = tile["doc_id"].take(a), tile["doc_id"].take(b)
    min_ids = pc.min_element_wise(*doc_ids, skip_nulls=False)
    return pa.table(
        {
            "doc_a": min_ids,
            "doc_b": pc.max_element_wise(*doc_ids),
            "similarity": similarity,
        }
    )

"""Generate similarity join candidates with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each text has one path of MinHash values per tree. Sorting by path forms a prefix trie in which
every node is a contiguous range of rows. Two texts with similarity s share a prefix of length d
with probability s^d. All trees start at full depth, and prefixes are shortened until a pair at
the threshold is found with the target recall. Each step shortens the tree that adds the fewest
pairs in large nodes relative to its recall gain, so trees skewed by boilerplate text stay deep.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.llm.texts import (
    Columns,
    from_utf8_buffers,
    map_partitions,
    mix_hashes,
    to_utf8_buffers,
)
from vacanta.scratch import ScratchSpace

# Only nodes above this size affect depth selection, to avoid biasing it against individual pairs.
_LARGE_NODE_SIZE = 64


@dataclass(frozen=True)
class LshForest:
    """MinHash LSH forest. ``recall`` applies at the threshold; more similar pairs exceed it."""

    trees: int = 32
    depth: int = 8
    shortest: int = 4
    recall: float = 0.9999

    @property
    def path_bytes(self) -> int:
        """Encoded path size: one byte for the tree index, then two bytes per level."""
        return 1 + 2 * self.depth

    def paths(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute one path per tree for each set of shingle hashes. Empty sets get no paths."""
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        keys = shingles.astype(np.uint32)
        seeds = np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        multipliers = mix_hashes(seeds).astype(np.uint32) | 1
        minhashes = np.column_stack(
            [np.minimum.reduceat(keys * m, starts) for m in multipliers]
        )

        paths = np.empty((len(starts), self.trees, self.path_bytes), np.uint8)
        paths[:, :, 0] = np.arange(self.trees)
        level_bytes = minhashes.astype("<u2").view(np.uint8)
        paths[:, :, 1:] = level_bytes.reshape(len(starts), self.trees, 2 * self.depth)
        values = from_utf8_buffers(
            paths.ravel(), np.arange(0, paths.size + 1, self.path_bytes)
        )
        return pa.LargeListArray.from_arrays(
            np.append(0, is_nonempty).cumsum() * self.trees, values
        )

    def nodes(
        self, texts_df: DataFrame, threshold: float, scratch: ScratchSpace
    ) -> DataFrame:
        """Map (id, paths) to (node, id). Texts that share a node are candidate pairs."""
        entries_df = texts_df.select(F.explode("paths").alias("path"), "id")
        sorted_df = entries_df.repartitionByRange("path", "id").sortWithinPartitions(
            "path"
        )
        candidates_df = scratch.table(
            map_partitions(
                sorted_df,
                lambda batches: map(self._shared, batches),
                "tree int, path binary, id long",
            ),
            "tries",
        )
        depths = F.lit(self.shortened(threshold, self._crowded_pairs(candidates_df)))
        prefix = F.substring("path", 1, 1 + 2 * depths[F.col("tree")])
        return candidates_df.select(F.xxhash64(prefix).alias("node"), "id")

    def shortened(
        self, threshold: float, pair_counts: Mapping[tuple[int, int], float]
    ) -> list[int]:
        """Choose each tree's prefix length, given large-node ``pair_counts`` by (tree, depth)."""
        depths = [self.depth] * self.trees

        def marginal_cost(tree: int) -> tuple[float, int]:
            depth = depths[tree]
            added_pairs = pair_counts.get((tree, depth - 1), 0) - pair_counts.get(
                (tree, depth), 0
            )
            return added_pairs / threshold**depth, -depth

        while 1 - math.prod(1 - threshold**depth for depth in depths) < self.recall:
            eligible_trees = [
                tree for tree, depth in enumerate(depths) if depth > self.shortest
            ]
            if not eligible_trees:
                raise ValueError(
                    f"{self} cannot reach its recall at similarity {threshold}"
                )
            depths[min(eligible_trees, key=marginal_cost)] -= 1
        return depths

    def _shared(self, batch: pa.RecordBatch) -> Columns:
        """Filter a sorted batch to rows that share the minimum prefix with an adjacent row."""
        paths = to_utf8_buffers(batch["path"])[0].reshape(-1, self.path_bytes)
        prefixes = paths[:, : 1 + 2 * self.shortest]
        # Always keep the first and last rows, since they may match rows in adjacent batches.
        matches_next = np.concatenate(
            [[True], (prefixes[1:] == prefixes[:-1]).all(axis=1), [True]]
        )
        indices = np.flatnonzero((matches_next[1:] | matches_next[:-1])[: len(paths)])
        return {
            "tree": paths[indices, 0],
            **{name: batch[name].take(indices) for name in ("path", "id")},
        }

    def _crowded_pairs(self, candidates_df: DataFrame) -> dict[tuple[int, int], float]:
        depth = F.explode(F.sequence(F.lit(self.shortest), F.lit(self.depth)))
        node_sizes_df = (
            candidates_df.withColumn("depth", depth)
            .groupBy(
                "tree",
                "depth",
                F.xxhash64(F.substring("path", 1, 1 + 2 * F.col("depth"))),
            )
            .count()
        )
        large_nodes = node_sizes_df.filter(F.col("count") > _LARGE_NODE_SIZE).groupBy(
            "tree", "depth"
        )
        rows = large_nodes.agg(F.sum(F.pow("count", 2) / 2)).collect()
        return {(tree, depth): num_pairs for tree, depth, num_pairs in rows}

"""Approximate nearest neighbour search by inner product, on graphs built with NN-descent.

NN-descent (Dong, Charikar and Li, 2011) starts from random neighbours. Each iteration self-joins
the graph to find two-hop neighbours, scores them, and keeps the best. Queries then run a greedy
beam search on the final graph, always expanding the highest-scoring nodes visited so far.

Vectors are hash-partitioned into shards of bounded size, each with its own graph, and every query
searches all shards. Memory per task and recall are therefore independent of scale. Build time is
linear in the number of vectors, and query cost grows with the number of shards.

Vectors that are null or zero, contain a null or non-finite component, or have no id are ignored.
Shorter vectors are zero-padded. Rows are deduplicated, and identical vectors share one node.
If an id has multiple vectors, its highest score is used.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacanta.llm.texts import lengths_to_offsets, offsets_to_parent_indices
from vacanta.operators.ranking import top_k_per_group
from vacanta.scratch import ScratchSpace, materialize

BEAM_WIDTH = 384

_NODES_PER_TASK = 4096
_QUERIES_PER_TASK = 1024
_NODES_PER_STEP = 8

_GRAPH_SCHEMA = "shard long, node int, edges array<struct<other: int, score: float, is_new: boolean>>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Iteration stops once the fraction of new edges is below ``settled``."""

    degree: int = 20
    max_iterations: int = 10
    settled: float = 0.05
    shard_size: int = 32768


@dataclass(frozen=True)
class NeighbourIndex:
    """Index for up to ``k`` neighbours. ``nodes`` is (shard, node, ids, vector, neighbours)."""

    nodes: DataFrame
    shards: int
    k: int

    def search(self, queries_df: DataFrame, beam: int = BEAM_WIDTH) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each (vec_id, embedding) query.

        The output is (query_id, rank, vec_id, score) and excludes the query's own id. Ties go to
        the lower id, and scores are computed in double precision on the original vectors. A wider
        ``beam`` increases both recall and cost.
        """
        beam_width = max(beam, self.k + 1)
        return self._answer(
            queries_df, lambda graph, query: graph.walk(query, beam_width)
        )

    def search_exactly(self, queries_df: DataFrame) -> DataFrame:
        """Run a brute-force version of ``search`` that scores every vector."""
        return self._answer(queries_df, lambda graph, _: np.arange(len(graph.vectors)))

    def recall(self, queries_df: DataFrame, beam: int = BEAM_WIDTH) -> float:
        """Return the fraction of true neighbours that ``search`` finds, or 1 if there are none."""
        approx_df = self.search(queries_df, beam).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        exact_df = self.search_exactly(queries_df).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        return exact_df.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[
            0
        ]

    def _answer(
        self,
        queries_df: DataFrame,
        search_fn: Callable[["_Graph", np.ndarray], np.ndarray],
    ) -> DataFrame:
        k = self.k
        valid_df = materialize(_filter_valid_embeddings(queries_df), "queries")
        num_parts = max(1, math.ceil(valid_df.count() / _QUERIES_PER_TASK))
        partitioned_df = valid_df.withColumn(
            "part", F.pmod(F.xxhash64("vec_id"), F.lit(num_parts))
        )
        shard_results_df = _apply_by_shard_part(
            partitioned_df.withColumn("shard", _explode_range(self.shards)),
            self.nodes,
            (self.shards, num_parts),
            lambda queries, nodes: _search_shard(queries, nodes, search_fn, k),
            "query_id long, vec_id long, score double",
        )
        scores_df = shard_results_df.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked_df = top_k_per_group(
            scores_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")


def build_index(
    embeddings_df: DataFrame, k: int, descent: NNDescentConfig = NNDescentConfig()
) -> NeighbourIndex:
    """Build a top-``k`` index over the valid rows of ``embeddings_df`` (vec_id, embedding)."""
    # Ties between identical vectors are broken by id, so only the first k + 1 can be returned.
    pruned_df = top_k_per_group(
        _filter_valid_embeddings(embeddings_df), ["vector"], ["vec_id"], k + 1
    )
    with ScratchSpace() as scratch:
        distinct_df = scratch.table(
            pruned_df.groupBy("vector").agg(
                F.sort_array(F.collect_list("vec_id")).alias("ids")
            ),
            "vectors",
        )
        num_vectors = distinct_df.count()
        num_shards = max(1, math.ceil(num_vectors / descent.shard_size))
        num_parts = max(1, math.ceil(num_vectors / num_shards / _NODES_PER_TASK))
        nodes_df = scratch.replace(
            distinct_df, _assign_node_ids(distinct_df, num_shards), "nodes"
        )

        def build_graph(candidates_df: DataFrame) -> DataFrame:
            return _apply_by_shard_part(
                candidates_df.withColumn(
                    "part", (F.col("node") % num_parts).cast("long")
                ),
                nodes_df.select("shard", "node", "vector"),
                (num_shards, num_parts),
                lambda candidates, nodes: _select_top_edges(
                    candidates, nodes, descent.degree
                ),
                _GRAPH_SCHEMA,
            )

        graph_df = scratch.table(
            build_graph(_random_candidates(nodes_df, 4 * descent.degree)), "graph"
        )
        for _ in range(descent.max_iterations):
            update_rate = (
                graph_df.select(F.inline("edges"))
                .agg(F.avg(F.col("is_new").cast("int")))
                .first()[0]
            )
            if (update_rate or 0) < descent.settled:
                break
            adjacency_df = scratch.table(
                _build_bidirectional_neighbours(graph_df, descent.degree), "neighbours"
            )
            graph_df = scratch.replace(
                graph_df,
                build_graph(_two_hop_candidates(graph_df, adjacency_df)),
                "graph",
            )
            scratch.free(adjacency_df)

        adjacency_df = _build_bidirectional_neighbours(
            graph_df, 3 * descent.degree
        ).drop("new")
        index_df = nodes_df.drop("size").join(adjacency_df, ["shard", "node"], "left")
        return NeighbourIndex(materialize(index_df, "index"), num_shards, k)


def _filter_valid_embeddings(embeddings_df: DataFrame) -> DataFrame:
    is_float32 = dict(embeddings_df.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_zero = F.forall("vector", lambda value: value == 0)
    return vectors_df.filter(F.isnotnull("vec_id") & is_finite & ~is_zero).distinct()


def _assign_node_ids(vectors_df: DataFrame, num_shards: int) -> DataFrame:
    """Add ``shard``, its ``size``, and a zero-based ``node`` id per shard, in hash order."""
    shard_window = Window.partitionBy("shard")
    return vectors_df.withColumn(
        "shard", F.pmod(F.xxhash64("vector"), F.lit(num_shards))
    ).withColumns(
        {
            "node": F.row_number().over(
                shard_window.orderBy(F.xxhash64("vector"), "vector")
            )
            - 1,
            "size": F.count("*").over(shard_window).cast("int"),
        }
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _apply_by_shard_part(
    df: DataFrame,
    nodes_df: DataFrame,
    grid_shape: tuple[int, int],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each (shard, part) of ``df``, cogrouped with all nodes of that shard."""
    num_shards, num_parts = grid_shape
    left, right = (
        side_df.repartition(2 * num_shards * num_parts, "shard", "part").groupBy(
            "shard", "part"
        )
        for side_df in (df, nodes_df.withColumn("part", _explode_range(num_parts)))
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _random_candidates(nodes_df: DataFrame, num_samples: int) -> DataFrame:
    """Sample candidates within each shard, adding the next node so that none starts isolated."""
    samples = F.transform(
        F.sequence(F.lit(1), F.lit(num_samples)),
        lambda i: F.pmod(F.hash("node", i), "size"),
    )
    candidates = F.array_append(samples, (F.col("node") + 1) % F.col("size"))
    return nodes_df.select(
        "shard", "node", candidates.alias("others"), F.lit(False).alias("is_held")
    )


def _build_bidirectional_neighbours(
    graph_df: DataFrame, max_incoming: int
) -> DataFrame:
    """Return (shard, node, neighbours, new) from each node's outgoing and top incoming edges."""
    edges_df = graph_df.select("shard", "node", F.inline("edges"))
    reversed_df = edges_df.select("shard", "other", "node", "score", "is_new").toDF(
        *edges_df.columns
    )
    incoming_df = top_k_per_group(
        reversed_df, ["shard", "node"], [F.desc("score"), "other"], max_incoming
    )
    return (
        edges_df.union(incoming_df.drop("place"))
        .groupBy("shard", "node")
        .agg(
            F.collect_set("other").alias("neighbours"),
            F.collect_set(F.when(F.col("is_new"), F.col("other"))).alias("new"),
        )
    )


def _two_hop_candidates(graph_df: DataFrame, adjacency_df: DataFrame) -> DataFrame:
    """Return two-hop neighbours and current edges as (shard, node, others, is_held).

    Paths made of two old edges are skipped, since an earlier iteration already evaluated them.
    """
    first_hop_df = adjacency_df.withColumn("via", F.explode("neighbours")).select(
        "shard", "node", "via", F.array_contains("new", F.col("via")).alias("is_new")
    )
    candidates = F.when(F.col("is_new"), F.col("neighbours")).otherwise(F.col("new"))
    two_hop_df = first_hop_df.join(
        adjacency_df.withColumnRenamed("node", "via"), ["shard", "via"]
    ).select("shard", "node", candidates.alias("others"), F.lit(False).alias("is_held"))
    direct_df = adjacency_df.select("shard", "node", "new", F.lit(False))
    return two_hop_df.union(direct_df).union(
        graph_df.select("shard", "node", "edges.other", F.lit(True))
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def _to_matrix(vectors: pa.ChunkedArray, min_dim: int = 0) -> np.ndarray:
    values, offsets = _flatten_lists(vectors)
    row_indices = offsets_to_parent_indices(offsets)
    matrix = np.zeros((len(vectors), max(min_dim, np.diff(offsets).max())))
    matrix[row_indices, np.arange(len(row_indices)) - offsets[row_indices]] = values
    return matrix


def _scale_to_float32(values: np.ndarray) -> np.ndarray:
    """Rescale to avoid overflow and cast to float32. Scaling preserves inner product order."""
    return (values / np.abs(values).max()).astype(np.float32)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _select_top_edges(
    candidate_lists: pa.Table, nodes: pa.Table, degree: int
) -> pa.Table:
    """Score each node's candidates and keep the top ``degree``."""
    vectors = _scale_to_float32(_to_matrix(nodes.sort_by("node")["vector"]))
    candidate_lists = candidate_lists.sort_by(
        [("node", "ascending"), ("is_held", "descending")]
    )
    flat_candidates, offsets = _flatten_lists(candidate_lists["others"])
    node_ids, starts = np.unique(candidate_lists["node"].to_numpy(), return_index=True)
    is_existing = candidate_lists["is_held"].to_numpy()

    edges = [(np.empty(0, np.int32), np.empty(0, np.float32), np.empty(0, bool))]
    for node, start, stop in zip(
        node_ids, starts, np.append(starts[1:], len(candidate_lists))
    ):
        candidates = _sorted_unique(flat_candidates[offsets[start] : offsets[stop]])
        candidates = candidates[candidates != node]
        scores = vectors.take(candidates, axis=0) @ vectors[node]
        top_indices = np.argsort(-scores)[:degree]
        existing_neighbours = flat_candidates[
            offsets[start] : offsets[start + is_existing[start]]
        ]
        is_new = (candidates[top_indices, None] != existing_neighbours).all(axis=1)
        edges.append((candidates[top_indices], scores[top_indices], is_new))

    columns = [np.concatenate(column) for column in zip(*edges)]
    values = pa.StructArray.from_arrays(columns, ["other", "score", "is_new"])
    edge_offsets = np.cumsum(
        [len(neighbours) for neighbours, _, _ in edges], dtype=np.int32
    )
    edges_by_node = pa.ListArray.from_arrays(edge_offsets, values)
    shard = pa.repeat(nodes["shard"][0], len(node_ids))
    return pa.table({"shard": shard, "node": node_ids, "edges": edges_by_node})


class _Graph:
    """In-memory graph of one shard, searched within a single task."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        self.vectors = _to_matrix(nodes["vector"])
        self.ids = nodes["ids"].combine_chunks()
        self._rough = _scale_to_float32(self.vectors)
        neighbours, offsets = _flatten_lists(nodes["neighbours"])
        self._neighbours = np.split(neighbours, offsets[1:-1])

    def walk(self, query: np.ndarray, beam: int) -> np.ndarray:
        """Run a beam search and return the top ``beam`` nodes once all have been expanded."""
        query = _scale_to_float32(query)[: self._rough.shape[1]]
        is_visited, is_expanded = np.zeros((2, len(self._rough)), bool)
        top_nodes = np.empty(0, np.int64)
        scores = np.empty(0, np.float32)
        frontier = np.arange(min(beam, len(self._rough)))
        while True:
            is_visited[frontier] = True
            top_nodes = np.concatenate([top_nodes, frontier])
            scores = np.concatenate(
                [scores, self._rough.take(frontier, axis=0) @ query]
            )
            order = np.argsort(-scores)[:beam]
            top_nodes = top_nodes[order]
            scores = scores[order]
            to_expand = top_nodes[~is_expanded[top_nodes]][:_NODES_PER_STEP]
            if not len(to_expand):
                return top_nodes
            is_expanded[to_expand] = True
            neighbours = np.concatenate([self._neighbours[node] for node in to_expand])
            frontier = _sorted_unique(neighbours[~is_visited[neighbours]])


def _search_shard(
    queries: pa.Table,
    nodes: pa.Table,
    search_fn: Callable[[_Graph, np.ndarray], np.ndarray],
    k: int,
) -> pa.Table:
    if not len(queries) or not len(nodes):
        return _RESULT_SCHEMA.empty_table()
    graph = _Graph(nodes)
    dim = graph.vectors.shape[1]
    results = []
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), _to_matrix(queries["vector"], dim)
    ):
        candidates = search_fn(graph, query)
        id_lists = graph.ids.take(candidates)
        products = (graph.vectors[candidates] * query[:dim]).sum(axis=1)
        ids = id_lists.flatten().to_numpy()
        scores = np.repeat(products, id_lists.value_lengths())
        order = np.lexsort([ids, -scores])
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
        order = order[ids[order] != query_id][:k]
        results.append((np.full(len(order), query_id), ids[order], scores[order]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )

"""Weighted PageRank of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.operators.joins import fits_broadcast, lookup_join
from vacanta.scratch import ScratchSpace, materialize

_ITERATIONS_PER_CHECKPOINT = 5


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return (node, neighbours, strength, score) for ``edges`` (a, b, weight), each listed once.

    Scores are initialized uniformly, and each node distributes its score in proportion to its edge
    weights. Scores are checkpointed every few iterations to limit recomputation after executor loss.
    """
    with ScratchSpace() as scratch:
        return materialize(
            _run_iterations(edges, iterations, damping, scratch), "scores"
        )


def _run_iterations(
    edges: DataFrame, iterations: int, damping: float, scratch: ScratchSpace
) -> DataFrame:
    both_directions = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour")),
    )
    directed_edges = scratch.table(edges, "edges").select(
        F.inline(both_directions), "weight"
    )
    nodes = scratch.table(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
        ),
        "nodes",
    )
    uniform_score = 1 / max(nodes.count(), 1)
    # Every iteration has one row per node, so a single size check covers all of them.
    join_strategy = "broadcast" if fits_broadcast(nodes) else "merge"

    contribution = (F.col("score") / F.col("strength")).alias("offer")
    incoming_score = F.sum(F.col("offer") * F.col("weight"))
    aggregations = [
        F.count("*").alias("neighbours"),
        F.sum("weight").alias("strength"),
        ((1 - damping) * uniform_score + damping * incoming_score).alias("score"),
    ]
    checkpoint = nodes
    scores = nodes.withColumn("score", F.lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            checkpoint = scores = scratch.replace(checkpoint, scores, "scores")
        contributions = scores.select(
            F.col("node").alias("neighbour"), contribution
        ).hint(join_strategy)
        scores = (
            lookup_join(directed_edges, contributions, ["neighbour"], "inner")
            .groupBy("node")
            .agg(*aggregations)
        )
    return scores

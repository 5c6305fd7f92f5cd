"""Connected components of nodes linked by shared keys.

The graph is contracted until no edges remain: each node merges into the member of its
neighbourhood with the lowest hash. Each new hash shrinks any graph, including long chains,
by a constant factor, so there are O(log n) iterations and the total work is linear in the number
of edges (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.operators.joins import lookup_join, materialize_for_join
from vacanta.scratch import ScratchSpace, materialize


def build_edges_by_key(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Build edges (a, b) that connect all nodes sharing a key.

    Each node is linked only to the key's minimum node, so n nodes yield n - 1 edges, not n^2 pairs.
    """
    hubs = (
        df.groupBy(key_col)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("_highest"))
        .filter(F.col("a") != F.col("_highest"))
    )
    joined = lookup_join(
        df, materialize_for_join(hubs.drop("_highest"), "hubs"), [key_col], "inner"
    )
    return (
        joined.select("a", F.col(node_col).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, a label that two nodes share if and only if ``edges`` connect them."""
    labels = find_connected_components(edges).withColumnRenamed("node", node_col)
    return nodes.join(labels, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each endpoint of the edges (a, b).

    Each component is labelled with one of its own nodes.
    """
    with ScratchSpace() as scratch:
        leader_tables = []
        remaining_edges = scratch.table(edges, "edges")
        while not remaining_edges.isEmpty():
            # Use each seed twice: a hub first takes the id of its lowest-hash neighbour, then
            # becomes the leader of all its neighbours.
            seed = (len(leader_tables) + 1) // 2
            leader_tables.append(
                scratch.table(_choose_leaders(remaining_edges, seed), "leaders")
            )
            remaining_edges = scratch.replace(
                remaining_edges,
                _contract_edges(remaining_edges, leader_tables[-1]),
                "edges",
            )

        # Propagate labels backwards from the smallest table so that each table is joined once.
        labels = (leader_tables.pop() if leader_tables else remaining_edges).toDF(
            "node", "component"
        )
        for leaders in reversed(leader_tables):
            labels = lookup_join(
                leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
            ).select("node", F.coalesce("component", "leader").alias("component"))
        return materialize(labels, "components")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration orders by node id, which merges each hub's neighbours into it in one step.
    priority = F.xxhash64(F.lit(seed), "candidate") if seed else "candidate"
    endpoint = F.explode(F.array("a", "b"))
    return (
        edges.withColumn("node", endpoint)
        .withColumn("candidate", endpoint)
        .groupBy("node")
        .agg(F.min_by("candidate", priority).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    leader_cols = ("a_leader", "b_leader")
    contracted = edges.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    )
    return contracted.filter(F.col("a") != F.col("b")).distinct()

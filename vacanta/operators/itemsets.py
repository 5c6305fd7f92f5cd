"""Frequent itemset mining with a limit on itemset size.

Uses the Apriori approach: itemsets are extended one item at a time, and infrequent ones are pruned
(Agrawal and Srikant, "Fast algorithms for mining association rules", 1994). MLlib's FP-growth has
no size limit, so one frequent basket of thirty items would make it enumerate a billion subsets.

Candidates are exploded from each basket's row directly into a partial aggregation. There is no
self-join on baskets, and only counts are shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.operators.joins import broadcast_if_small, lookup_join
from vacanta.scratch import materialize


def count_items(baskets: DataFrame) -> DataFrame:
    """Return weighted item frequencies (item, count) for ``baskets`` (items, weight)."""
    items = baskets.select(F.explode("items").alias("item"), "weight")
    return items.groupBy("item").agg(F.sum("weight").alias("count"))


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, sizes: range
) -> DataFrame:
    """Return (itemset, count) for sorted itemsets that occur in at least ``min_count`` baskets.

    Only itemsets whose size is in ``sizes`` are returned. ``baskets`` must have ``items``, a sorted
    array of distinct values, and ``weight``, the number of baskets that the row represents. It is
    scanned once per size.
    """
    candidates = baskets.select(
        F.slice("items", 1, 0).alias("itemset"), F.col("items").alias("rest"), "weight"
    )
    results = []
    for size in range(1, max(sizes) + 1):
        candidates = _extend_itemsets(candidates)
        frequent = (
            candidates.groupBy("itemset")
            .agg(F.sum("weight").alias("count"))
            .filter(F.col("count") >= min_count)
        )
        if size < max(sizes) and min_count > 1:
            frequent = materialize(frequent, "itemsets")
            frequent_keys = broadcast_if_small(frequent.select("itemset"))
            candidates = lookup_join(
                candidates, frequent_keys, ["itemset"], "left_semi"
            )
        if size in sizes:
            results.append(frequent)
    return reduce(DataFrame.unionByName, results)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Generate one larger candidate per itemset and subsequent item in its basket."""
    return candidates.select("*", F.posexplode("rest").alias("at", "item")).select(
        F.concat("itemset", F.array("item")).alias("itemset"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        "weight",
    )

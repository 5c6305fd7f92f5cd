"""Top-k selection per group.

When a row number is filtered by a small constant, Spark applies a window group limit in each map
task, before the shuffle. Even a group containing a third of the table therefore sends only a few
rows per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]

_SALT_BUCKETS = 256


def top_k_per_group(
    df: DataFrame, keys: Columns, order_by: Columns, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``."""
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark skips the map-side limit for a k this large, so take the top k per salt bucket first.
        salt = F.pmod(F.xxhash64(F.to_json(F.struct("*"))), F.lit(_SALT_BUCKETS))
        df = _rank_and_limit(df, [*keys, salt], order_by, k, rank_col).drop(rank_col)
    return _rank_and_limit(df, keys, order_by, k, rank_col)


def _rank_and_limit(
    df: DataFrame, keys: Columns, order_by: Columns, k: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return each group's first row by ``order_by``; ``dropDuplicates`` keeps an arbitrary row."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def most_frequent_per_group(
    df: DataFrame, keys: Sequence[str], item_col: str, k: int, output_col: str
) -> DataFrame:
    """Collect each group's ``k`` most frequent non-null items into an array, breaking ties by value."""
    counts = df.filter(F.isnotnull(item_col)).groupBy(*keys, item_col).count()
    top_items = top_k_per_group(counts, keys, [F.desc("count"), item_col], k)
    sorted_items = F.sort_array(F.collect_list(F.struct("place", item_col)))
    return top_items.groupBy(*keys).agg(sorted_items[item_col].alias(output_col))

"""Distributed prefix sums over groups of any size.

A window function sends an entire group to a single task. This module splits the sort order into
ranges instead: each range is sorted and summed independently, and only the range totals are
combined per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vacanta.scratch import materialize


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over the preceding rows in each group.

    The first ``order_by`` column must be a 64-bit hash. Its leading bits split each group into
    evenly sized ranges, about four per shuffle partition, without sampling the keys.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_id = F.shiftright(order_by[0], 64 - (2 * num_partitions).bit_length())
    return _prefix_sum_by_range(df, [group_col], range_id, order_by, weight, output_col)


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the zero-based global row index when sorted by ``order_by``."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_partition", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, "ranges")
    return _prefix_sum_by_range(
        materialized_df, [], F.col("_partition"), order_by, F.lit(1), output_col
    ).drop("_partition")


def _prefix_sum_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    range_id: Column,
    order_by: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    ranged_df = df.withColumns(
        {"_range": F.struct(*group_cols, range_id.alias("_number")), "_weight": weight}
    )
    group_window = Window.partitionBy(
        *[f"_range.{group_col}" for group_col in group_cols]
    ).orderBy("_range._number")
    range_offsets = (
        ranged_df.groupBy("_range")
        .agg(F.sum("_weight").alias("_weight"))
        .select("_range", _sum_preceding_weights(group_window).alias("_start"))
    )
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    return (
        ranged_df.withColumn(output_col, _sum_preceding_weights(range_window))
        .join(range_offsets, "_range")
        .select(*df.columns, (F.col("_start") + F.col(output_col)).alias(output_col))
    )


def _sum_preceding_weights(window_spec: WindowSpec) -> Column:
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_weight").over(preceding_rows), F.lit(0))

"""Helpers for CPU-heavy expressions, whose cost Spark's size-based planning cannot account for."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_SPLIT_BYTES = 4 * 1024**2


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate from the underlying files, without reading any rows."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame too small to give each core a split. Larger ones are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < num_cores * _MIN_SPLIT_BYTES
    return df.repartition(num_cores) if is_small else df


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns without recomputing them.

    Predicate pushdown moves a plain filter towards the scan, inlining a column's whole expression
    at each reference. An ``explode`` is not pushed down, and exploding null drops the row.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )

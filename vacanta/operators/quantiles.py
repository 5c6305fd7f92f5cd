"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` keeps all values of a group in one task's memory. Here a first pass builds a
histogram with narrow logarithmic buckets, and uses each group's cumulative counts to find the
buckets containing the target ranks. A second pass sorts only those buckets, independently. No task
processes more than one group's histogram, or the distinct values of one bucket.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacanta.operators.joins import lookup_join, materialize_for_join

_BUCKETS_PER_DOUBLING = 1024
_BELOW_SMALLEST_EXPONENT = -1075


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Return ``keys`` and one column per named quantile for each group with a non-null value.

    Quantile p is linearly interpolated at zero-based rank ``p * (n - 1)`` of the sorted values.
    Null values are ignored; all others must be finite. ``weight`` optionally names a column of
    frequency weights, and ``count_as`` an output column for n. Null keys are grouped like any other.
    """
    values = (
        df.select(*keys, value, weight or F.lit(1))
        .toDF(*keys, "_value", "_count")
        .filter(F.isnotnull("_value"))
        .withColumn("_bucket", _bucket(F.col("_value")))
    )
    ranks = {name: p * (F.col("_total") - 1) for name, p in quantiles.items()}
    target_buckets = materialize_for_join(
        _find_quantile_buckets(values, keys, list(ranks.values())), "buckets"
    )

    bucket_keys = [*keys, "_bucket"]
    running_count = F.sum("_count").over(
        Window.partitionBy(*bucket_keys).orderBy("_value")
    )
    ranked = (
        lookup_join(values, target_buckets, bucket_keys, "inner")
        .groupBy(*bucket_keys, "_value", "_before", "_total")
        .agg(F.sum("_count").alias("_count"))
        .withColumn("_through", F.col("_before") + running_count)
    )
    aggregations = [
        _interpolate_at_rank(rank).alias(name) for name, rank in ranks.items()
    ]
    if count_as:
        aggregations.append(F.max("_total").alias(count_as))
    return ranked.groupBy(*keys).agg(*aggregations)


def _bucket(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing logarithmic bucket index."""
    magnitude = F.floor(
        (F.log2(F.abs(value)) - _BELOW_SMALLEST_EXPONENT) * _BUCKETS_PER_DOUBLING
    )
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _find_quantile_buckets(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[Column]
) -> DataFrame:
    """Return the buckets needed for ``ranks``, with the group size and count of preceding values."""
    running_window = Window.partitionBy(*keys).orderBy("_bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = F.col("_size")
    start_rank = F.col("_before")
    rank_conditions = [
        (rank > start_rank - 1) & (rank < start_rank + size) for rank in ranks
    ]
    return (
        values.groupBy(*keys, "_bucket")
        .agg(F.sum("_count").alias("_size"))
        .withColumns(
            {
                "_total": F.sum(size).over(group_window),
                "_before": F.sum(size).over(running_window) - size,
            }
        )
        .filter(reduce(or_, rank_conditions))
        .drop("_size")
    )


def _interpolate_at_rank(rank: Column) -> Column:
    """Build an aggregate that interpolates the value at a fractional, zero-based rank."""
    value = F.col("_value")
    cumulative_count = F.col("_through")
    low = F.min(F.when(cumulative_count > F.floor(rank), value))
    high = F.min(F.when(cumulative_count > F.ceil(rank), value))
    fraction = F.max(rank - F.floor(rank))
    return F.greatest(low, F.least(high, low * (1 - fraction) + high * fraction))

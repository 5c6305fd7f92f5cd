"""Join helpers for skewed keys and for inputs of very different sizes."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.vacanta.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024**2

# Per-row overhead of a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    Adaptive execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A table just aggregated by the same keys does not, so a plain join would
    leave the hot key in one task. Null-safe keys are partitioned differently, which forces a
    shuffle on both sides and lets Spark either split the partition or broadcast.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast limit. Scans it once."""
    return (
        df.agg(F.sum(_estimate_row_bytes())).first()[0] or 0
    ) <= _get_broadcast_limit(df)


def _estimate_row_bytes() -> Column:
    return F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` fits the broadcast limit, otherwise a sort-merge join."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def materialize_for_join(df: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate before a join, and broadcast it if it is small enough.

    Otherwise Spark would shuffle the large side before discovering that it could broadcast.
    """
    return broadcast_if_small(materialize(df, label))


def skew_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], key_frequency: Column
) -> DataFrame:
    """Left-join to a ``lookup_df`` with one row per key, finding hot keys by ``key_frequency``.

    If the whole lookup table is too large to broadcast, its hot keys are broadcast and only the
    remaining rows are shuffled. Both inputs are read more than once, so they should be materialized.
    """
    frequency_level = F.floor(F.log2(F.greatest(key_frequency, F.lit(1))))
    row_sizes = lookup_df.select(
        frequency_level.alias("level"), _estimate_row_bytes().alias("bytes")
    )
    level_bytes = dict(
        sorted(row_sizes.groupBy("level").sum("bytes").collect(), reverse=True)
    )
    limit = _get_broadcast_limit(lookup_df)
    if sum(level_bytes.values()) <= limit:
        return lookup_join(df, lookup_df.hint("broadcast"), keys)

    # The hot keys are broadcast for two joins, so each gets half of the limit.
    hot_levels = [
        level
        for level, size in zip(level_bytes, accumulate(level_bytes.values()))
        if 2 * size <= limit
    ]
    is_hot = frequency_level.isin(hot_levels)
    hot_lookup = (
        lookup_df.filter(is_hot).withColumn("_found", F.lit(True)).hint("broadcast")
    )
    matched = lookup_join(df, hot_lookup, keys, "inner").drop("_found")
    unmatched = lookup_join(df, hot_lookup, keys, "left_anti")
    return matched.union(
        lookup_join(unmatched, lookup_df.filter(~is_hot).hint("merge"), keys)
    )


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large ``stored`` table before joining it to a ``batch`` on ``keys``.

    If the batch's keys can be broadcast, a semi join filters the table during the scan, without a
    shuffle. Otherwise the table is returned unchanged, and the downstream join filters it.
    """
    batch_keys = batch.select(*keys)
    if fits_broadcast(batch_keys):
        return stored.join(F.broadcast(batch_keys), list(keys), "left_semi")
    return stored

"""Maximum event value within a time range of each probe row, without a range join.

A range join pairs every probe with every nearby event of its key, which is quadratic for a hot
key. Here each range is split into full minutes and two partial minutes at its boundaries. Full
minutes use a sliding maximum over one row per key and minute, and each partial minute uses a
running maximum within that minute, so no task holds more than a minute of a key's rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacanta.functions.dates import MICROS_PER_MINUTE, floor_div
from vacanta.operators.joins import lookup_join


def with_range_max(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    minutes: int,
) -> DataFrame:
    """Add the maximum ``value_col`` of each probe's matching events, or null if there are none.

    An event matches if it has the same ``key`` and its ``time_col`` is within ``minutes`` (at
    least 1) before or after the probe's, inclusive.
    """
    micros = F.unix_micros(time_col)
    time_parts = {
        "_minute": floor_div(micros, MICROS_PER_MINUTE),
        "_offset": F.pmod(micros, F.lit(MICROS_PER_MINUTE)),
    }
    join_keys = [key, *time_parts]
    probes = probes.withColumns(time_parts)
    probe_times = probes.select(*join_keys).distinct()
    event_maxima = (
        events.withColumns(time_parts)
        .groupBy(*join_keys)
        .agg(F.max(value_col).alias("_value"))
    )

    range_maxima = lookup_join(
        _max_over_partial_minutes(probe_times, event_maxima, key, minutes),
        _max_over_full_minutes(probe_times, event_maxima, key, minutes),
        [key, "_minute"],
    ).select(*join_keys, F.greatest("_at_ends", "_in_middle").alias(value_col))
    return lookup_join(probes, range_maxima, join_keys).drop(*time_parts)


def _max_over_full_minutes(
    probe_times: DataFrame, event_maxima: DataFrame, key: str, minutes: int
) -> DataFrame:
    sliding_window = (
        Window.partitionBy(key)
        .orderBy("_minute")
        .rangeBetween(1 - minutes, minutes - 1)
    )
    return (
        probe_times.unionByName(event_maxima, allowMissingColumns=True)
        .groupBy(key, "_minute")
        .agg(F.max("_value").alias("_value"))
        .select(
            key, "_minute", F.max("_value").over(sliding_window).alias("_in_middle")
        )
    )


def _max_over_partial_minutes(
    probe_times: DataFrame, event_maxima: DataFrame, key: str, minutes: int
) -> DataFrame:
    # Shift each event to the two probe minutes whose ranges start or end in the event's minute. At
    # the upper bound (side 1), offsets up to the probe's count; at the lower bound, those from it on.
    side = F.col("_side")
    is_probe = F.isnotnull("_asked")
    aligned = (
        probe_times.withColumn("_asked", F.lit(True))
        .unionByName(event_maxima, allowMissingColumns=True)
        .withColumn("_side", F.explode(F.array(F.lit(-1), F.lit(1))))
        .withColumn(
            "_minute", F.col("_minute") - F.when(is_probe, 0).otherwise(side * minutes)
        )
    )
    running_window = Window.partitionBy(key, "_minute", "_side").orderBy(
        side * F.col("_offset")
    )
    return (
        aligned.withColumn("_value", F.max("_value").over(running_window))
        .filter(is_probe)
        .groupBy(key, "_minute", "_offset")
        .agg(F.max("_value").alias("_at_ends"))
    )

"""Maintenance reports over an object store listing. No objects are moved or deleted."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.functions.dates import MICROS_PER_DAY, floor_div, micros_between
from vacanta.operators.calendar import fill_missing_days
from vacanta.operators.costly import filter_without_pushdown
from vacanta.operators.ranking import top_k_per_group
from vacanta.vocabulary import BOARD_COLLECTOR, CHANNEL_COLLECTOR

ARCHIVE_PREFIXES = (
    "raw",
    f"raw/{BOARD_COLLECTOR}",
    f"raw/{CHANNEL_COLLECTOR}",
    "processed",
    "reports",
    "logs",
)

# Object key patterns that mark a run stage as complete. The capture group is the run date.
_STAGE_KEY_PATTERNS = {
    "raw_objects": r"\Araw/[^/]+/(\d{4}/\d\d/\d\d)/[^/]+\z",
    "processed_objects": r"\Aprocessed/(\d{4}/\d\d/\d\d)/[^/]+\z",
    "report_objects": r"\Areports/(\d{4}-\d\d-\d\d)/[^/]+\z",
}


def recent_objects(
    objects: DataFrame, prefixes: Sequence[str] = ARCHIVE_PREFIXES, k: int = 10
) -> DataFrame:
    """Return the ``k`` most recently modified objects per prefix, with null timestamps last."""
    key = F.col("object_key")
    matches = [
        F.when(key.startswith(prefix.rstrip("/") + "/"), prefix) for prefix in prefixes
    ]
    matched = objects.withColumn("prefix", F.explode(F.array(*matches))).filter(
        F.isnotnull("prefix")
    )
    return top_k_per_group(
        matched, ["prefix"], [F.desc_nulls_last("modified_at"), key], k
    ).select("prefix", "place", "object_key", "size_bytes", "modified_at")


def log_retention(
    objects: DataFrame,
    as_of: datetime | None = None,
    cold_after_days: int = 30,
    expire_after_days: int = 365,
) -> DataFrame:
    """Assign each run log a retention action: keep, move to cold storage or expire.

    Age is measured in whole days up to ``as_of``, which defaults to the latest ``modified_at``.
    """
    now = F.lit(as_of) if as_of else objects.agg(F.max("modified_at")).scalar()
    age = F.col("age_days")
    retention_action = (
        F.when(age >= expire_after_days, "expire")
        .when(age >= cold_after_days, "cold")
        .otherwise("keep")
    )
    elapsed_days = floor_div(micros_between("modified_at", now), MICROS_PER_DAY).cast(
        "int"
    )
    return (
        objects.filter(F.col("object_key").startswith("logs/"))
        .select("object_key", "size_bytes", elapsed_days.alias("age_days"))
        .withColumn("verdict", retention_action)
    )


def archive_gaps(objects: DataFrame) -> DataFrame:
    """Count raw, processed and report objects per calendar day and find the first missing stage."""
    dates = {
        name: F.regexp_extract("object_key", regex, 1)
        for name, regex in _STAGE_KEY_PATTERNS.items()
    }
    run_date = F.translate(F.concat(*dates), "/", "-").try_cast("date")
    daily = (
        objects.filter(F.col("size_bytes") > 0)
        .withColumns(dates)
        .groupBy(run_date.alias("run_date"))
        .agg(*[F.count_if(F.col(name) != "").alias(name) for name in dates])
    )
    valid_days = filter_without_pushdown(daily, F.year("run_date") > 0)
    state = (
        F.when(F.col("raw_objects") == 0, "no_raw")
        .when(F.col("processed_objects") == 0, "needs_replay")
        .when(F.col("report_objects") == 0, "needs_report")
        .otherwise("complete")
    )
    return (
        fill_missing_days(valid_days, "run_date").fillna(0).withColumn("state", state)
    )

"""Read-only queries on stored data: post-run verification and ad hoc SQL."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.functions.dates import MICROS_PER_DAY, micros_between
from vacanta.plans.objects import recent_objects

SAMPLE_SIZE = 5
RECENT_DAYS = 7

ROW_COUNT_SQL = "SELECT count(*) AS total_jobs FROM jobs"
PREVIEW_SQL = f"SELECT * FROM jobs LIMIT {SAMPLE_SIZE}"

_KEY_COLUMNS_BY_PREFIX = {
    "raw": "raw_keys",
    "processed": "processed_keys",
    "reports": "report_keys",
    "logs": "log_keys",
}


def run_select(jobs_df: DataFrame, statement: str) -> DataFrame:
    """Run a SELECT against the ``jobs`` table. An invalid statement raises an error."""
    query = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    # Only queries are valid inside parentheses, so Spark rejects statements that modify data.
    return jobs_df.sparkSession.sql(
        f"WITH jobs AS (SELECT * FROM {{rows}}) ({query}\n)", rows=jobs_df
    )


def get_latest_jobs(jobs_df: DataFrame, limit: int = SAMPLE_SIZE) -> DataFrame:
    """Return the most recently collected jobs, newest first."""
    return jobs_df.orderBy(F.desc_nulls_last("collected_at"), "fingerprint").limit(
        limit
    )


def summarize_by_month(jobs_df: DataFrame) -> DataFrame:
    """Summarize the warehouse contents by publication month."""
    return jobs_df.groupBy("published_month").agg(
        F.count("*").alias("jobs"),
        F.count_distinct("external_id").alias("postings"),
        F.count_distinct("source").alias("sources"),
        F.max("collected_at").alias("last_collected_at"),
    )


def verify_storage(
    jobs_df: DataFrame,
    objects_df: DataFrame | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row with job counts, the latest job IDs and the latest keys in ``objects_df``.

    The lookback for recent jobs is relative to ``as_of``, which defaults to the latest collection
    time. ``exit_status`` is 1 if the warehouse is empty; an empty store prefix is not a failure.
    """
    reference_time = (
        F.lit(as_of) if as_of else jobs_df.agg(F.max("collected_at")).scalar()
    )
    totals_df = jobs_df.select(
        "collected_at", micros_between("collected_at", reference_time).alias("age")
    ).agg(
        F.count("*").alias("total_jobs"),
        F.count_if(F.col("age") <= RECENT_DAYS * MICROS_PER_DAY).alias("jobs_last_7d"),
        F.max("collected_at").alias("last_collected_at"),
    )
    newest_first = (
        F.isnull("collected_at"),
        -F.unix_micros("collected_at"),
        "fingerprint",
    )
    latest_ids = _collect_sorted_list(F.struct(*newest_first, "job_id"))["job_id"]
    summary_df = totals_df.withColumn(
        "latest_job_ids", get_latest_jobs(jobs_df).agg(latest_ids).scalar()
    )
    if objects_df is not None:
        summary_df = summary_df.withColumn("keys", _get_latest_keys(objects_df)).select(
            "*", "keys.*"
        )
    return summary_df.drop("keys").withColumn(
        "exit_status", (F.col("total_jobs") == 0).cast("int")
    )


def _get_latest_keys(objects_df: DataFrame) -> Column:
    ranked_key = F.struct("place", "object_key")
    key_lists = [
        _collect_sorted_list(F.when(F.col("prefix") == prefix, ranked_key))[
            "object_key"
        ].alias(name)
        for prefix, name in _KEY_COLUMNS_BY_PREFIX.items()
    ]
    return (
        recent_objects(objects_df, list(_KEY_COLUMNS_BY_PREFIX), SAMPLE_SIZE)
        .agg(F.struct(*key_lists))
        .scalar()
    )


def _collect_sorted_list(column: Column) -> Column:
    return F.sort_array(F.collect_list(column))  # Intended for small groups only.

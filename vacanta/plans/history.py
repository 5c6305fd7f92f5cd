"""Version history and turnover of postings.

Window functions run after deduplicating to one row per posting and day, so partition size is
bounded by the number of days, regardless of how many duplicates a posting has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacanta.plans.transform import deduplicate_by_id, with_clean_names
from vacanta.schemas import STATED_SALARY_COLUMNS


def current_jobs(jobs: DataFrame) -> DataFrame:
    """Return the latest stored row of each posting, with its number of ``versions``.

    An edited title or company changes the fingerprint, so the warehouse keeps both rows.
    """
    detail_cols = (
        "job_id",
        "fingerprint",
        "title",
        "company",
        "salary_usd_mid",
        "collected_at",
    )
    return (
        jobs.groupBy("external_id")
        .agg(
            F.max_by(F.struct(*detail_cols), F.struct("collected_at", "job_id")).alias(
                "latest"
            ),
            F.count("*").alias("versions"),
            F.min("collected_at").alias("first_collected_at"),
        )
        .select("external_id", "latest.*", "versions", "first_collected_at")
    )


def posting_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each posting's title, company and salary.

    A version is valid until the next one starts; days when the posting is absent do not close it.
    """
    tracked_cols = ("title", "company", *STATED_SALARY_COLUMNS)
    daily_snapshots = deduplicate_by_id(
        with_clean_names(raw.filter(F.isnotnull("external_id")))
    )
    posting_window = Window.partitionBy("external_id")
    date_window = posting_window.orderBy("run_date")
    version_starts = daily_snapshots.withColumns(
        {
            "unchanged": F.struct(*tracked_cols).eqNullSafe(
                F.lag(F.struct(*tracked_cols)).over(date_window)
            ),
            "seen_before": F.row_number().over(date_window) - 1,
            "seen_in_all": F.count("*").over(posting_window),
        }
    ).filter(~F.col("unchanged"))
    cumulative_days_seen = F.coalesce(
        F.lead("seen_before").over(date_window), "seen_in_all"
    )
    return version_starts.select(
        "external_id",
        F.row_number().over(date_window).alias("version_no"),
        *tracked_cols,
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(date_window).alias("valid_to"),
        (cumulative_days_seen - F.col("seen_before")).alias("days_seen"),
    )


def posting_turnover(raw: DataFrame) -> DataFrame:
    """Count listed, new, continued, relisted and removed postings per collector and run."""
    last_seen = F.lag("run_date").over(
        Window.partitionBy("collector", "external_id").orderBy("run_date")
    )
    # Rows with a null id are not counted, but are kept so that their run appears in the output.
    cohorts = (
        raw.select("collector", "external_id", "run_date")
        .distinct()
        .withColumn("last_seen", last_seen)
        .groupBy("collector", "run_date", "last_seen")
        .agg(F.count("external_id").alias("postings"))
    )
    runs = cohorts.groupBy("collector", "run_date").agg(
        F.sum("postings").alias("listed"),
        F.sum(F.when(F.isnull("last_seen"), F.col("postings")).otherwise(0)).alias(
            "new_postings"
        ),
        F.max("last_seen").alias("latest_cohort"),
        F.max_by("postings", "last_seen").alias("in_latest_cohort"),
    )
    run_window = Window.partitionBy("collector").orderBy("run_date")
    is_from_previous_run = F.col("latest_cohort") == F.lag("run_date").over(run_window)
    continued = F.when(is_from_previous_run, F.col("in_latest_cohort")).otherwise(0)
    return runs.select(
        "collector",
        "run_date",
        "listed",
        "new_postings",
        continued.alias("continued"),
        (F.col("listed") - F.col("new_postings") - continued).alias("returned"),
        (F.lag("listed", default=0).over(run_window) - continued).alias("gone"),
    )

"""Queries that backfill a streaming job from a full table and return the job's output.

Each table is split into batches, and the job restarts from its checkpoint for each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.queries.sandbox import create_empty_store, create_warehouse_copy
from vacanta.schemas import JOB_COLUMNS, STATED_SALARY_COLUMNS
from vacanta.scratch import create_scratch_folder
from vacanta.sources.landing import Landing
from vacanta.sources.tables import read_table
from vacanta.streaming.backfill import backfill, split_into_periods
from vacanta.streaming.channel_posts import ChannelPostsJob
from vacanta.streaming.counts import IntakeCountsJob, SkillDemandJob
from vacanta.streaming.detail_join import DetailJoinJob
from vacanta.streaming.ingest import IngestJob
from vacanta.streaming.postings import (
    DeduplicationJob,
    ListingSessionsJob,
    SalaryChangesJob,
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files into the warehouse as they are archived, and return the inserted jobs."""
    store = create_empty_store(spark)
    warehouse = create_warehouse_copy(spark, data_dir)
    job = IngestJob(
        _create_stream_folder(spark),
        warehouse,
        store.quarantine,
        Landing(spark, data_dir).rates,
    )
    for batch in _read_raw_runs(spark, data_dir, "*"):
        store.raw.append(batch)
        job.catch_up(store.raw.stream())
    return job.result().select(F.col("loaded_on").alias("run_date"), *JOB_COLUMNS)


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings within a seven-day window."""
    job = DeduplicationJob(spark, _create_stream_folder(spark))
    backfill(
        job,
        _read_raw_runs(
            spark, data_dir, "seq", "run_date", "external_id", "title", "company"
        ),
    )
    return job.result()


def stream_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by collection date and source, accepting rows up to seven days late."""
    job = IntakeCountsJob(spark, _create_stream_folder(spark))
    backfill(job, _read_raw_runs(spark, data_dir, "run_date", "source", "collected_at"))
    return job.result()


def stream_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a previously seen posting's salary changes."""
    job = SalaryChangesJob(spark, _create_stream_folder(spark))
    columns = ("seq", "run_date", "external_id", *STATED_SALARY_COLUMNS)
    backfill(job, _read_raw_runs(spark, data_dir, *columns))
    return job.result()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each posting remained listed."""
    job = ListingSessionsJob(spark, _create_stream_folder(spark))
    backfill(
        job, _read_raw_runs(spark, data_dir, "run_date", "external_id", "collected_at")
    )
    return job.result()


def stream_channel_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active channel postings after applying all edits and withdrawals."""
    job = ChannelPostsJob(spark, _create_stream_folder(spark))
    backfill(job, split_into_periods(read_table(spark, data_dir, "channel_messages")))
    return job.result()


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten skills per seven-day sliding window as jobs enter the warehouse."""
    job = SkillDemandJob(spark, _create_stream_folder(spark))
    jobs = read_table(spark, data_dir, "warehouse_jobs").select(
        "job_id", "published_at", "skills"
    )
    backfill(job, split_into_periods(jobs, "job_id"))
    return job.result()


def stream_detail_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each search result to the vacancy detail fetched within two hours of it."""
    job = DetailJoinJob(spark, _create_stream_folder(spark))
    pages = read_table(spark, data_dir, "search_pages")
    details = read_table(spark, data_dir, "vacancy_details").drop("description")
    backfill(
        job,
        split_into_periods(pages, "fetched_at"),
        split_into_periods(details, "fetched_at"),
    )
    job.finish()
    return job.result()


def _create_stream_folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")


def _read_raw_runs(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[DataFrame]:
    return split_into_periods(
        read_table(spark, data_dir, "raw_postings").select(*columns)
    )

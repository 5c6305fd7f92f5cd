"""Queries that run a batch job against temporary storage and return its output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.jobs import etl, load
from vacanta.jobs.inspection import summarize_by_month
from vacanta.jobs.reporting import write_daily_reports
from vacanta.jobs.run_log import read_run_logs, run_daily_with_log
from vacanta.queries.sandbox import (
    empty_database,
    create_empty_store,
    create_warehouse_copy,
)
from vacanta.schemas import JOB_COLUMNS, STATED_SALARY_COLUMNS, USD_SALARY_COLUMNS
from vacanta.scratch import materialize
from vacanta.sources.landing import Landing
from vacanta.sources.tables import read_for_parsing, read_table

JOBS_BY_ROLE_SQL = """
    SELECT :stage AS stage,
           coalesce(role_category, 'unknown') AS role_category,
           count(*) AS jobs,
           count(DISTINCT job_id) AS job_ids,
           count(DISTINCT external_id) AS postings,
           max(collected_at) AS last_collected_at
    FROM IDENTIFIER(:view)
    GROUP BY 2
"""


def daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ETL on all landed runs and return the inserted jobs."""
    landing = Landing(spark, data_dir)
    warehouse = create_warehouse_copy(spark, data_dir)
    result = etl.run_daily(
        landing.daily_sources(), landing.rates(), create_empty_store(spark), warehouse
    )
    return result.inserted.select(F.col("loaded_on").alias("run_date"), *JOB_COLUMNS)


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ETL on all landed runs and return the stored log for each run."""
    landing = Landing(spark, data_dir)
    store = create_empty_store(spark)
    run_daily_with_log(
        landing, landing.daily_sources(), store, create_warehouse_copy(spark, data_dir)
    )
    return read_run_logs(store)


def transform_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw postings from every run and return the clean archive."""
    raw = read_for_parsing(spark, data_dir, "raw_postings")
    result = etl.clean_runs(
        raw, Landing(spark, data_dir).rates(), create_empty_store(spark)
    )
    return result.clean.select("seq", "run_date", *JOB_COLUMNS, "description")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw postings to a JSON archive and read them back."""
    raw = read_table(spark, data_dir, "raw_postings")
    archive = create_empty_store(spark).raw
    archive.append(raw)
    return archive.read().select(*raw.columns)


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full raw archive as one batch and flag which deduplicated rows were inserted."""
    store = create_empty_store(spark)
    store.raw.append(read_table(spark, data_dir, "raw_postings"))
    result = etl.replay(
        Landing(spark, data_dir).rates(), store, create_warehouse_copy(spark, data_dir)
    )
    new_jobs = result.inserted.select("fingerprint", "job_id")
    return result.clean.join(new_jobs, "fingerprint", "left").select(
        "seq", *JOB_COLUMNS, "description", F.isnotnull("job_id").alias("inserted")
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, import the existing jobs and summarize them by month."""
    return summarize_by_month(create_warehouse_copy(spark, data_dir).read())


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches and return all warehouse jobs with their load dates."""
    warehouse = create_warehouse_copy(spark, data_dir)
    load.load_batches(read_table(spark, data_dir, "staged_jobs"), warehouse)
    return warehouse.read().select(*JOB_COLUMNS, "loaded_on")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches and report each batch's rejection status and insert count."""
    staged = read_table(spark, data_dir, "staged_jobs")
    return load.load_batches(staged, create_warehouse_copy(spark, data_dir))


def merge_salary_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged jobs and return every job's salary and merge outcome."""
    warehouse = create_warehouse_copy(spark, data_dir)
    staged = read_table(spark, data_dir, "staged_jobs")
    changes = load.merge_salaries(
        staged, warehouse, create_empty_store(spark).quarantine
    )
    salary_columns = (*STATED_SALARY_COLUMNS, *USD_SALARY_COLUMNS)
    return (
        warehouse.read()
        .select("fingerprint", "external_id", *salary_columns, "collected_at")
        .join(changes.select("fingerprint", "outcome"), "fingerprint", "left")
        .fillna({"outcome": "kept"})
    )


def reclassify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current classification rules to stored jobs and return the corrections."""
    return load.reclassify(create_warehouse_copy(spark, data_dir))


def publish_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse as a view and summarize it after import, load and reclassification."""
    warehouse = create_warehouse_copy(spark, data_dir)
    with empty_database(spark) as database:
        view = f"{database}.jobs"

        def snapshot_role_counts(stage: str) -> DataFrame:
            return materialize(
                spark.sql(JOBS_BY_ROLE_SQL, {"stage": stage, "view": view}), "roles"
            )

        warehouse.publish(view)
        snapshots = [snapshot_role_counts("imported")]
        load.load_batches(read_table(spark, data_dir, "staged_jobs"), warehouse)
        snapshots.append(snapshot_role_counts("loaded"))
        load.reclassify(warehouse)
        snapshots.append(snapshot_role_counts("reclassified"))
    return reduce(DataFrame.union, snapshots)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON market summary for each collection date and return the summaries."""
    return write_daily_reports(
        read_table(spark, data_dir, "warehouse_jobs"), create_empty_store(spark)
    )

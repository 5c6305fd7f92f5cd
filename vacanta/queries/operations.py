"""Monitoring and data quality queries for the warehouse and object store."""

from pyspark.sql import DataFrame, SparkSession

from vacanta.jobs import inspection
from vacanta.plans import intake, objects, quality, salaries
from vacanta.sources.tables import read_table


def verify_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the warehouse and object store contain data and report their latest entries."""
    return inspection.verify_storage(
        _read_jobs(spark, data_dir), _read_objects(spark, data_dir)
    )


def warehouse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks that the warehouse must pass before dashboards use it."""
    return quality.warehouse_quality(_read_jobs(spark, data_dir))


def suspect_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely salary parsing errors, such as years, phone numbers and swapped bounds."""
    return salaries.suspect_salaries(_read_jobs(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure collection lag per source and flag stale sources."""
    return intake.source_freshness(_read_jobs(spark, data_dir))


def rolling_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative job counts per source."""
    return intake.rolling_intake(_read_jobs(spark, data_dir))


def recent_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most recently written objects in each archive folder."""
    return objects.recent_objects(_read_objects(spark, data_dir))


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify run logs that are due for cold storage or expiration."""
    return objects.log_retention(_read_objects(spark, data_dir))


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates that have no collected data or still need a replay or report."""
    return objects.archive_gaps(_read_objects(spark, data_dir))


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_jobs")


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_objects")

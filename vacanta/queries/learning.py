"""Queries that train a model on rows before a cutoff date and score all rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacanta.models import classifiers, forecast, salary, segments
from vacanta.sources.tables import read_table


def salary_model(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 9, 1)
) -> DataFrame:
    """Predict each job's salary from its role, seniority, location, skills and title."""
    return salary.salary_model(_read_jobs(spark, data_dir), test_from)


def role_model(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 9, 1)
) -> DataFrame:
    """Predict each job's data role from its skills, even if the title rules label it "Other"."""
    return classifiers.role_model(_read_jobs(spark, data_dir), test_from)


def seniority_model(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 1, 10)
) -> DataFrame:
    """Predict each posting's seniority from its text, even if the source provides no label."""
    return classifiers.seniority_model(
        read_table(spark, data_dir, "raw_postings"), test_from
    )


def vacancy_message_model(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 1, 29)
) -> DataFrame:
    """Predict the probability that a channel message is a job ad, not a CV, course or chat."""
    messages = read_table(spark, data_dir, "channel_messages")
    labels = read_table(spark, data_dir, "message_labels")
    return classifiers.vacancy_message_model(messages, labels, test_from)


def skill_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs into twelve market segments by skill similarity."""
    return segments.skill_segments(_read_jobs(spark, data_dir))


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 10, 21)
) -> DataFrame:
    """Forecast daily new postings per role over a 28-day horizon, alongside actual counts."""
    return forecast.demand_forecast(_read_jobs(spark, data_dir), start)


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_jobs")

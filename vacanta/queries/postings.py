"""Queries on raw postings: individual transform steps, deduplication and history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.functions.skills import canonicalize_skills
from vacanta.plans import (
    consolidation,
    duplicates,
    history,
    intake,
    quality,
    salaries,
    transform,
)
from vacanta.schemas import USD_SALARY_COLUMNS
from vacanta.sources.landing import Landing
from vacanta.sources.tables import read_for_parsing, read_table


def clean_posting_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize titles, companies and locations, and strip HTML from descriptions."""
    return _read_cleaned_postings(spark, data_dir).select(
        "seq", "title", "company", "location", "description"
    )


def parse_posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse publication and collection times into timestamps."""
    parsed = transform.with_parsed_timestamps(_read_postings(spark, data_dir))
    return parsed.select("seq", "published_at", "collected_at")


def salaries_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stated salaries to USD at the run's exchange rates and compute the midpoint."""
    with_rates = transform.with_exchange_rate(
        _read_postings(spark, data_dir), Landing(spark, data_dir).rates()
    )
    return transform.with_usd_salaries(with_rates).select(
        "seq", "per_usd", *USD_SALARY_COLUMNS
    )


def unconverted_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List currencies excluded from salary statistics because their exchange rate is missing."""
    raw = read_table(spark, data_dir, "raw_postings")
    return salaries.unconverted_salaries(raw, Landing(spark, data_dir).rates())


def listed_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each posting's listed skills to their canonical names."""
    skills = canonicalize_skills(F.col("skills")).alias("skills")
    return _read_postings(spark, data_dir).select("seq", skills)


def posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's listed skills, then those extracted from its title and description."""
    with_skills = transform.with_skills(_read_cleaned_postings(spark, data_dir))
    return with_skills.select("seq", "title_skills", "description_skills", "skills")


def work_mode_and_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's work mode and seniority, inferring missing seniority from the title."""
    labelled = transform.with_labels(_read_cleaned_postings(spark, data_dir))
    return labelled.select("seq", "remote_type", "seniority")


def role_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each posting's role from its English or Russian title."""
    return transform.with_labels(_read_cleaned_postings(spark, data_dir)).select(
        "seq", "role_category"
    )


def frequent_unclassified_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent terms in unclassified titles as candidates for new role rules."""
    return quality.frequent_unclassified_terms(
        read_table(spark, data_dir, "raw_postings")
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether deduplication kept each raw row and, if not, which row was kept instead."""
    return duplicates.duplicate_audit(_read_postings(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs that refer to the same job across sources, runs and edits."""
    return duplicates.duplicate_groups(_read_postings(spark, data_dir))


def consolidate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per job from the salary, location and skills of its duplicates."""
    rates = Landing(spark, data_dir).rates()
    return consolidation.consolidate_jobs(_read_postings(spark, data_dir), rates)


def reworded_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles from the same employer that deduplication misses."""
    return duplicates.reworded_titles(read_table(spark, data_dir, "raw_postings"))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs exclusive to each source and the shared jobs first seen there."""
    return duplicates.source_overlap(_read_postings(spark, data_dir))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collected, rejected, duplicate, clean and new rows per run."""
    jobs = read_table(spark, data_dir, "warehouse_jobs")
    return intake.run_metrics(_read_postings(spark, data_dir), jobs)


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct postings and employers per collector."""
    return intake.approx_distinct_postings(read_table(spark, data_dir, "raw_postings"))


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's title, company and salary history with validity dates."""
    return history.posting_history(_read_postings(spark, data_dir))


def posting_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, relisted and removed postings in each run versus the previous run."""
    return history.posting_turnover(read_table(spark, data_dir, "raw_postings"))


def _read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "raw_postings")


def _read_cleaned_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.with_plain_description(
        transform.with_clean_names(_read_postings(spark, data_dir))
    )

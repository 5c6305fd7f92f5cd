"""Job market analytics queries on the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from vacanta.jobs.inspection import run_select
from vacanta.plans import employers, history, market, salaries, skill_aliases, skills
from vacanta.sources.landing import Landing
from vacanta.sources.tables import read_table

FLEXIBLE_DATA_JOBS_2024_SQL = """
    SELECT source,
           coalesce(location, 'unknown') AS location,
           count(*) AS jobs,
           count(salary_usd_mid) AS with_salary,
           max(published_at) AS last_published_at
    FROM jobs
    WHERE role_category IN ('Data Analyst', 'Data Engineer', 'ML Engineer')
      AND remote_type IN ('remote', 'hybrid')
      AND published_at >= TIMESTAMP '2024-01-01 00:00:00Z'
      AND published_at < TIMESTAMP '2025-01-01 00:00:00Z'
    GROUP BY ALL
"""


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a dashboard SQL query for remote and hybrid data jobs in 2024 by source and location."""
    return run_select(_read_jobs(spark, data_dir), FLEXIBLE_DATA_JOBS_2024_SQL)


def current_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored version of each posting."""
    return history.current_jobs(_read_jobs(spark, data_dir))


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of jobs, employers and median salary by role, seniority and work mode."""
    return market.market_cube(_read_jobs(spark, data_dir))


def work_mode_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count remote, hybrid and on-site jobs per role and week."""
    return market.work_mode_trend(_read_jobs(spark, data_dir))


def salaries_kzt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored USD salaries to tenge (KZT)."""
    return salaries.salaries_kzt(
        _read_jobs(spark, data_dir), Landing(spark, data_dir).rates()
    )


def reprice_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice salaries at the latest non-fallback exchange rate as of their publication date."""
    documents = read_table(spark, data_dir, "rate_documents")
    return salaries.reprice_salaries(_read_jobs(spark, data_dir), documents)


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary ranges and disclosure rates by role, seniority and city."""
    return salaries.salary_benchmarks(_read_jobs(spark, data_dir))


def approx_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly salary quartiles per role."""
    return salaries.approx_salary_trend(_read_jobs(spark, data_dir))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested skills for each role and seniority."""
    return skills.top_skills(_read_jobs(spark, data_dir))


def skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's monthly share of postings."""
    return skills.skill_trends(_read_jobs(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs and their lift."""
    return skills.skill_pairs(_read_jobs(spark, data_dir))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common technology stacks as frequent itemsets of up to five skills."""
    return skills.skill_bundles(_read_jobs(spark, data_dir))


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's centrality in the skill co-occurrence graph."""
    return skills.skill_centrality(_read_jobs(spark, data_dir))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's salary premium over other jobs with the same role and seniority."""
    return skills.skill_salary_premium(_read_jobs(spark, data_dir))


def skill_alias_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new skill aliases with supporting evidence."""
    return skill_aliases.skill_alias_discovery(_read_jobs(spark, data_dir))


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job count, cities, main role, remote share, salary and top skills per employer."""
    return employers.employer_profiles(_read_jobs(spark, data_dir))


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten employers by job count per city and quarter, with their market share."""
    return employers.top_employers(_read_jobs(spark, data_dir))


def employer_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map employer names that differ by case, legal form or a typo to a canonical name."""
    return employers.employer_aliases(_read_jobs(spark, data_dir))


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_jobs")

"""Market-wide aggregates: daily summaries, dashboard totals and trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta import vocabulary
from vacanta.functions.dates import to_utc_date, utc_period_start
from vacanta.functions.labels import or_unknown
from vacanta.functions.money import valid_salary_or_null
from vacanta.functions.skills import skills_or_empty
from vacanta.operators.quantiles import exact_quantiles
from vacanta.operators.ranking import most_frequent_per_group
from vacanta.plans.skills import explode_skills

CUBE_DIMENSIONS = ("role_category", "seniority", "remote_type")
ALL = "(all)"


def daily_summaries(jobs: DataFrame, top_skills: int = 5) -> DataFrame:
    """Build one market summary per UTC collection date (``report_date``)."""
    dated = jobs.filter(F.isnotnull("collected_at")).withColumn(
        "report_date", to_utc_date("collected_at")
    )
    role = F.col("role_category")
    keys = ["report_date"]
    counts = dated.groupBy(*keys).agg(
        F.count("*").alias("new_jobs"),
        F.count_distinct("company").alias("employers"),
        F.count_if(role == vocabulary.ANALYST).alias("analyst_jobs"),
        F.count_if(role == vocabulary.ENGINEER).alias("engineer_jobs"),
        F.count_if(role == vocabulary.ML_ENGINEER).alias("ml_jobs"),
        F.count_if(role.isNull() | ~role.isin(*vocabulary.DATA_ROLES)).alias(
            "other_jobs"
        ),
        F.count_if(F.col("remote_type") == "remote").alias("remote_jobs"),
    )
    medians = exact_quantiles(dated, keys, valid_salary_or_null(), {"median_usd": 0.5})
    skills = most_frequent_per_group(
        explode_skills(dated), keys, "skill", top_skills, "top_skills"
    )
    summaries = counts.join(medians, keys, "left").join(skills, keys, "left")
    return summaries.withColumn("top_skills", skills_or_empty("top_skills"))


def market_cube(jobs: DataFrame) -> DataFrame:
    """Build a cube of job count, employer count and median salary by role, seniority and work mode.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, whose values are shown as "(all)".
    """
    labelled = jobs.select(
        *map(or_unknown, CUBE_DIMENSIONS),
        "company",
        valid_salary_or_null().alias("salary")
    )
    cell_keys = ["rolled_up", *CUBE_DIMENSIONS]
    counts = (
        _count_per_grouping_set(labelled, "company")
        .groupBy(*cell_keys)
        .agg(
            F.sum("count").alias("jobs"), F.count_distinct("company").alias("employers")
        )
    )
    medians = exact_quantiles(
        _count_per_grouping_set(labelled, "salary"),
        cell_keys,
        "salary",
        {"median_usd": 0.5},
        weight="count",
        count_as="salaries",
    )
    cube = counts.join(medians, cell_keys, "left").fillna({"salaries": 0})
    return cube.select(*cell_keys, "jobs", "employers", "salaries", "median_usd")


def _count_per_grouping_set(df: DataFrame, value_col: str) -> DataFrame:
    """Pre-aggregate at the finest grain, so only value counts are replicated to each grouping set.

    Partitioning by ``value_col`` co-locates each value's counts, so summing them needs no shuffle.
    """
    grouping_ids = F.sequence(F.lit(0), F.lit(2 ** len(CUBE_DIMENSIONS) - 1))
    dimension_exprs = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 1, ALL).otherwise(
            F.col(name)
        )
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    base_counts = df.groupBy(*CUBE_DIMENSIONS, value_col).count().repartition(value_col)
    return base_counts.withColumn("rolled_up", F.explode(grouping_ids)).withColumns(
        dimension_exprs
    )


def work_mode_trend(jobs: DataFrame) -> DataFrame:
    """Count jobs per publication week and role, split by work mode."""
    mode = F.col("remote_type")
    n_remote = F.count_if(mode == "remote")
    n_known = F.count_if(mode.isin(*vocabulary.WORK_MODES))
    return (
        jobs.filter(F.isnotnull("published_at"))
        .groupBy(
            utc_period_start("published_at", "week").alias("week_start"),
            or_unknown("role_category"),
        )
        .agg(
            F.count("*").alias("jobs"),
            n_remote.alias("remote_jobs"),
            F.count_if(mode == "hybrid").alias("hybrid_jobs"),
            F.count_if(mode == "on-site").alias("onsite_jobs"),
            (F.count("*") - n_known).alias("unknown_jobs"),
            F.try_divide(n_remote, n_known).alias("remote_share"),
        )
    )

"""Consolidation of duplicate postings into one golden record per job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.functions.money import finite_or_null
from vacanta.operators.joins import materialize_for_join
from vacanta.plans import transform
from vacanta.plans.duplicates import duplicate_groups
from vacanta.schemas import STATED_SALARY_COLUMNS
from vacanta.sources.rates import RateTable
from vacanta.vocabulary import BOARD_COLLECTOR

_NAME_COLUMNS = ("title", "company", "location")


def consolidate_jobs(raw: DataFrame, rates: RateTable) -> DataFrame:
    """Merge each group from ``duplicate_groups`` into a single record.

    Rows are prioritized by collector (board first), then by recency. Title, company and location
    each take the highest-priority non-empty value. All salary fields come from the highest-priority
    row with a positive, finite USD salary. Skills and sources are the union across all rows.
    """
    groups = materialize_for_join(duplicate_groups(raw), "groups")
    postings = transform.with_clean_names(raw.join(groups, "external_id"))
    priority = F.struct(F.col("collector") == BOARD_COLLECTOR, "run_date", "seq")

    def select_by_priority(value: Column, is_valid: Column) -> Column:
        return F.max_by(value, F.when(is_valid, priority))

    salary = F.struct(
        F.col("seq").alias("salary_seq"), *STATED_SALARY_COLUMNS, "salary_usd_mid"
    )
    records = (
        transform.with_usd_salaries(transform.with_exchange_rate(postings, rates))
        .groupBy("group_id", "group_size", "first_run_date")
        .agg(
            *[
                select_by_priority(F.col(name), F.col(name) != "").alias(name)
                for name in _NAME_COLUMNS
            ],
            select_by_priority(
                salary, finite_or_null(F.col("salary_usd_mid")) > 0
            ).alias("salary"),
            F.sort_array(F.collect_set("source")).alias("sources"),
            F.max("run_date").alias("last_run_date"),
        )
    )
    skills = (
        transform.with_skills(transform.with_plain_description(postings))
        .select("group_id", F.explode_outer("skills").alias("skill"))
        .distinct()
        .groupBy("group_id")
        .agg(F.sort_array(F.collect_list("skill")).alias("skills"))
    )
    return records.join(skills, "group_id").select(
        "group_id",
        *_NAME_COLUMNS,
        "salary.*",
        "skills",
        "sources",
        F.col("group_size").alias("postings"),
        "first_run_date",
        "last_run_date",
    )

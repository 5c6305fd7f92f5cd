"""Skill analytics: demand, co-occurrence and salary premiums.

Each skill is counted once per job, regardless of order or duplicates in the stored array.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacanta.functions.dates import utc_period_start
from vacanta.functions.labels import or_unknown
from vacanta.functions.money import valid_salary_or_null
from vacanta.functions.skills import has_skills, skill_set
from vacanta.operators.itemsets import find_frequent_itemsets, count_items
from vacanta.operators.joins import lookup_join
from vacanta.operators.pagerank import pagerank
from vacanta.operators.quantiles import exact_quantiles
from vacanta.operators.ranking import top_k_per_group
from vacanta.plans.salaries import PEER_GROUP_KEYS, with_peer_median
from vacanta.scratch import materialize


def explode_skills(jobs: DataFrame) -> DataFrame:
    """Return one row per job and distinct non-null ``skill``."""
    return jobs.withColumn("skill", F.explode(skill_set()))


def build_skill_baskets(jobs: DataFrame) -> DataFrame:
    """Return each distinct non-empty skill set (``items``) with its job count (``weight``)."""
    jobs_with_skills = jobs.filter(has_skills())
    return jobs_with_skills.groupBy(skill_set().alias("items")).agg(
        F.count("*").alias("weight")
    )


def _count_co_occurrences(baskets: DataFrame, min_jobs: int = 1) -> DataFrame:
    pair = F.col("itemset")
    return find_frequent_itemsets(baskets, min_jobs, range(2, 3)).select(
        pair[0].alias("skill_a"),
        pair[1].alias("skill_b"),
        F.col("count").alias("jobs_both"),
    )


def top_skills(jobs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` skills per role and seniority, with their share of the group's jobs."""
    labelled = jobs.select(*map(or_unknown, PEER_GROUP_KEYS), "skills")
    demand = (
        explode_skills(labelled)
        .groupBy(*PEER_GROUP_KEYS, "skill")
        .agg(F.count("*").alias("jobs"))
    )
    top_k = top_k_per_group(demand, PEER_GROUP_KEYS, [F.desc("jobs"), "skill"], k)
    return top_k.join(
        labelled.groupBy(*PEER_GROUP_KEYS).count(), list(PEER_GROUP_KEYS)
    ).select(
        *PEER_GROUP_KEYS,
        "place",
        "skill",
        "jobs",
        (F.col("jobs") / F.col("count")).alias("share"),
    )


def skill_trends(jobs: DataFrame) -> DataFrame:
    """Compute each skill's monthly share of jobs and its growth, from its first appearance."""
    dated = jobs.filter(F.isnotnull("published_at")).select(
        utc_period_start("published_at", "month").alias("month_start"), "skills"
    )
    # Both collected lists are bounded: at most one entry per month.
    monthly_counts = F.collect_list(F.struct("month_start", "count"))
    monthly_totals = dated.groupBy("month_start").count().agg(monthly_counts).scalar()
    time_series = (
        explode_skills(dated)
        .groupBy("skill", "month_start")
        .count()
        .groupBy("skill")
        .agg(
            F.min("month_start").alias("since"),
            F.map_from_entries(monthly_counts).alias("mentions"),
        )
    )
    mentions = F.coalesce(F.col("mentions")[F.col("month_start")], F.lit(0))
    previous_share = F.lag("share").over(
        Window.partitionBy("skill").orderBy("month_start")
    )
    return (
        time_series.withColumn("months", monthly_totals)
        .select("skill", "since", "mentions", F.inline("months"))
        .filter(F.col("month_start") >= F.col("since"))
        .select(
            "skill",
            "month_start",
            mentions.alias("jobs"),
            (mentions / F.col("count")).alias("share"),
        )
        .withColumn("previous_share", previous_share)
        .withColumn("growth", F.try_divide("share", "previous_share"))
    )


def skill_pairs(jobs: DataFrame, min_jobs: int = 5) -> DataFrame:
    """Compute lift and Jaccard similarity for skill pairs found in at least ``min_jobs`` jobs."""
    baskets = materialize(build_skill_baskets(jobs), "skill-sets")
    pairs = _count_co_occurrences(baskets, min_jobs)
    counts = count_items(baskets).filter(F.col("count") >= min_jobs)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, counts.toDF(f"skill_{side}", f"jobs_{side}"), [f"skill_{side}"]
        )
    n_both, n_a, n_b = (
        F.col(name).cast("double") for name in ("jobs_both", "jobs_a", "jobs_b")
    )
    total_jobs = baskets.agg(F.sum("weight")).scalar()
    return pairs.withColumns(
        {
            "lift": n_both * total_jobs / (n_a * n_b),
            "overlap": n_both / (n_a + n_b - n_both),
        }
    )


def skill_bundles(
    jobs: DataFrame, min_jobs: int = 5, min_support: float = 0.01, max_size: int = 5
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` skills.

    Support is relative to the number of jobs with at least one skill.
    """
    baskets = materialize(build_skill_baskets(jobs), "skill-sets")
    total_jobs = baskets.agg(F.sum("weight")).first()[0] or 0
    min_count = max(min_jobs, ceil(Fraction(str(min_support)) * total_jobs))
    return find_frequent_itemsets(baskets, min_count, range(2, max_size + 1)).select(
        F.col("itemset").alias("skills"),
        F.size("itemset").alias("bundle_size"),
        F.col("count").alias("jobs"),
        F.try_divide("count", F.lit(total_jobs)).alias("support"),
    )


def skill_centrality(
    jobs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the skill co-occurrence graph, with edges weighted by job count."""
    edges = _count_co_occurrences(build_skill_baskets(jobs)).toDF("a", "b", "weight")
    return pagerank(edges, iterations, damping).withColumnRenamed("node", "skill")


def skill_salary_premium(jobs: DataFrame, min_jobs: int = 10) -> DataFrame:
    """Compute each skill's median salary, in USD and relative to the peer group median.

    Controlling for role and seniority keeps a skill from showing a premium just because
    it is common in senior jobs.
    """
    salaries = jobs.withColumn("salary", valid_salary_or_null()).filter(
        F.isnotnull("salary")
    )
    ratio = F.col("salary") / F.col("peer_median_usd")
    measures = F.create_map(F.lit("median_usd"), "salary", F.lit("premium"), ratio)
    observations = explode_skills(with_peer_median(salaries)).select(
        "skill", F.explode(measures).alias("measure", "value")
    )
    medians = exact_quantiles(
        observations, ["skill", "measure"], "value", {"median": 0.5}, count_as="jobs"
    )
    return (
        medians.filter(F.col("jobs") >= min_jobs)
        .groupBy("skill", "jobs")
        .pivot("measure", ["median_usd", "premium"])
        .max("median")
    )

"""Employer profiles, rankings and name canonicalization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacanta.functions.dates import utc_period_start
from vacanta.functions.labels import or_unknown
from vacanta.functions.money import valid_salary_or_null
from vacanta.functions.skills import skills_or_empty
from vacanta.functions.text import words
from vacanta.operators.components import build_edges_by_key, with_component
from vacanta.operators.costly import repartition_if_small
from vacanta.operators.joins import lookup_join
from vacanta.operators.quantiles import exact_quantiles
from vacanta.operators.ranking import (
    first_per_group,
    most_frequent_per_group,
    top_k_per_group,
)
from vacanta.plans.skills import explode_skills
from vacanta.scratch import materialize
from vacanta.vocabulary import LEGAL_FORMS

# Shorter names are too often one edit away from a different employer's name.
MIN_LENGTH_FOR_TYPOS = 8


def _with_employer(jobs: DataFrame) -> DataFrame:
    return jobs.filter(F.col("company") != "").withColumn(
        "employer", F.lower("company")
    )


def employer_profiles(jobs: DataFrame, top_skills: int = 3) -> DataFrame:
    """Summarize each employer's volume, cities, hiring period, main role, remote share, pay and skills."""
    employer_jobs = _with_employer(jobs)
    keys = ["employer"]
    job_stats = employer_jobs.groupBy(*keys).agg(
        F.count("*").alias("jobs"),
        F.count_distinct("external_id").alias("postings"),
        F.count_distinct("location").alias("locations"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
        F.count_if(F.col("remote_type") == "remote").alias("remote_jobs"),
    )
    roles = most_frequent_per_group(employer_jobs, keys, "role_category", 1, "roles")
    salaries = exact_quantiles(
        employer_jobs, keys, valid_salary_or_null(), {"median_usd": 0.5}
    )
    skills = most_frequent_per_group(
        explode_skills(employer_jobs), keys, "skill", top_skills, "top_skills"
    )
    return (
        job_stats.join(roles, keys, "left")
        .join(salaries, keys, "left")
        .join(skills, keys, "left")
        .select(
            *job_stats.drop("remote_jobs").columns,
            F.get("roles", 0).alias("main_role"),
            (F.col("remote_jobs") / F.col("jobs")).alias("remote_share"),
            "median_usd",
            skills_or_empty("top_skills").alias("top_skills"),
        )
    )


def top_employers(jobs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` employers by posting count per city and quarter, with market shares."""
    market_keys = ["location", "quarter_start"]
    posting_counts = (
        _with_employer(jobs.filter(F.isnotnull("published_at")))
        .groupBy(
            or_unknown("location"),
            utc_period_start("published_at", "quarter").alias("quarter_start"),
            "employer",
        )
        .agg(F.count_distinct("external_id").alias("postings"))
    )
    market_sizes = posting_counts.groupBy(*market_keys).agg(
        F.sum("postings").alias("market_size")
    )
    running_total = F.sum("postings").over(
        Window.partitionBy(*market_keys).orderBy("place")
    )
    return (
        top_k_per_group(
            posting_counts, market_keys, [F.desc("postings"), "employer"], k
        )
        .join(market_sizes, market_keys)
        .select(
            *market_keys,
            "place",
            "employer",
            "postings",
            (F.col("postings") / F.col("market_size")).alias("share"),
            (running_total / F.col("market_size")).alias("running_share"),
        )
    )


def employer_aliases(jobs: DataFrame) -> DataFrame:
    """Map each spelling to a canonical name, returning (company, jobs, canonical, group_jobs).

    Spellings are linked if, ignoring case, punctuation and legal forms, they are equal or one edit
    apart. Each group is a connected component, and its most frequent spelling is the canonical name.
    """
    name_tokens = F.filter(
        words(F.col("company")), lambda word: ~word.isin(*LEGAL_FORMS)
    )
    spellings = materialize(
        jobs.filter(F.isnotnull("company"))
        .groupBy("company")
        .agg(F.count("*").alias("jobs"))
        .withColumns(
            {
                "core": F.array_join(name_tokens, " "),
                "number": F.monotonically_increasing_id(),
            }
        ),
        "spellings",
    )
    non_empty_names = spellings.filter(F.col("core") != "")
    is_long = F.length("core") >= MIN_LENGTH_FOR_TYPOS
    long_names = first_per_group(non_empty_names.filter(is_long), ["core"], ["number"])
    exact_match_keys = non_empty_names.select("number", _hash_128(F.col("core")))
    edges = build_edges_by_key(
        exact_match_keys.union(_typo_patterns(long_names)), "number", "digest"
    )
    members = materialize(with_component(spellings, "number", edges), "spelling-groups")
    groups = members.groupBy("component").agg(
        F.min(F.struct(-F.col("jobs"), "company"))["company"].alias("canonical"),
        F.sum("jobs").alias("group_jobs"),
    )
    return lookup_join(members, groups, ["component"]).drop(
        "number", "core", "component"
    )


def _typo_patterns(normalized_names: DataFrame) -> DataFrame:
    """Return hashed wildcard patterns (number, digest) for matching names at edit distance 1.

    A wildcard is substituted for each character in turn, and inserted at each position. Names that
    differ by a substitution share a substitution pattern. For names that differ by an insertion, an
    insertion pattern of the shorter equals a substitution pattern of the longer.
    """
    step = F.col("step")
    prefix_length = F.shiftright(step, 1)
    prefix = F.left("core", prefix_length)
    suffix = F.substr("core", prefix_length + step % 2 + 1)
    steps = F.explode(F.sequence(F.lit(0), 2 * F.length("core")))
    patterns = repartition_if_small(normalized_names).withColumn("step", steps)
    return patterns.select("number", _hash_128(prefix, suffix))


def _hash_128(*cols: Column) -> Column:
    """Return a 128-bit hash of the columns; 64 bits would collide over billions of patterns."""
    return F.struct(*[F.xxhash64(F.lit(seed), *cols) for seed in (1, 2)]).alias(
        "digest"
    )

"""Deduplication auditing and detection of the duplicates that remain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.functions.identity import dedup_key, has_required_fields
from vacanta.functions.labels import normalize_for_matching
from vacanta.functions.text import words
from vacanta.operators.components import build_edges_by_key, with_component
from vacanta.operators.costly import filter_without_pushdown
from vacanta.operators.joins import lookup_join
from vacanta.operators.similarity import find_similar_sets
from vacanta.plans.transform import (
    deduplicate_by_id,
    filter_identifiable,
    with_clean_names,
)
from vacanta.schemas import REQUIRED_RAW_COLUMNS
from vacanta.scratch import materialize
from vacanta.vocabulary import BOARD_COLLECTOR


def duplicate_audit(raw: DataFrame) -> DataFrame:
    """Return the deduplication result (seq, run_date, outcome, kept_seq) for each raw row.

    The outcome is "rejected", "same_id", "same_title" or "kept", and ``kept_seq`` identifies the
    retained row. Retained rows are found by aggregation and joined back, so a posting with millions
    of duplicates is never processed by a single task.
    """
    first_per_id = deduplicate_by_id(with_clean_names(filter_identifiable(raw))).select(
        "run_date",
        "external_id",
        F.col("seq").alias("first_seq"),
        dedup_key("title", "company").alias("job"),
    )
    first_per_job = first_per_id.groupBy("run_date", "job").agg(
        F.min("first_seq").alias("kept_seq")
    )
    dedup_mapping = lookup_join(first_per_id, first_per_job, ["run_date", "job"])
    seq = F.col("seq")
    outcome = (
        F.when(seq != F.col("first_seq"), "same_id")
        .when(seq != F.col("kept_seq"), "same_title")
        .otherwise("kept")
    )
    audited = lookup_join(
        filter_identifiable(raw), dedup_mapping, ["run_date", "external_id"]
    )
    rejected = raw.filter(~has_required_fields(REQUIRED_RAW_COLUMNS))
    return audited.select(
        "seq", "run_date", outcome.alias("outcome"), "kept_seq"
    ).unionByName(
        rejected.select("seq", "run_date", F.lit("rejected").alias("outcome")),
        allowMissingColumns=True,
    )


def _with_job_key(df: DataFrame) -> DataFrame:
    """Normalize title and company, and add the ``job`` key. Empty values become null."""
    normalized_cols = {
        name: F.nullif(normalize_for_matching(F.col(name)), F.lit(""))
        for name in ("title", "company")
    }
    return df.withColumns(normalized_cols).withColumn(
        "job", F.concat("title", F.lit("|"), "company")
    )


def get_keyed_jobs(df: DataFrame) -> DataFrame:
    """Add the ``job`` key shared by duplicates, dropping rows that lack a title or a company."""
    return filter_without_pushdown(_with_job_key(df), F.isnotnull("job"))


def source_overlap(raw: DataFrame) -> DataFrame:
    """Count each source's jobs: total, exclusive, also on the board, and listed before other sources."""
    job_sources = (
        get_keyed_jobs(raw.filter(F.isnotnull("source")))
        .groupBy("job", "source")
        .agg(F.min("run_date").alias("first_day"))
    )
    is_board = F.col("source") == BOARD_COLLECTOR
    first_seen_counts = job_sources.groupBy("job", "first_day").agg(
        F.count("*").alias("sources"), F.bool_or(is_board).alias("on_board")
    )
    job_stats = first_seen_counts.groupBy("job").agg(
        (F.sum("sources") > 1).alias("shared"),
        F.bool_or("on_board").alias("on_board"),
        F.when(F.min_by("sources", "first_day") == 1, F.min("first_day")).alias(
            "lead_day"
        ),
    )
    is_shared = F.col("shared")
    return (
        lookup_join(job_sources, job_stats, ["job"])
        .groupBy("source")
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(~is_shared).alias("exclusive_jobs"),
            F.count_if(F.col("on_board") & ~is_board).alias("also_on_board"),
            F.count_if(is_shared & (F.col("first_day") == F.col("lead_day"))).alias(
                "led_jobs"
            ),
        )
    )


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Cluster posting ids by job, returning (external_id, group_id, group_size, first_run_date).

    Ids are linked if they share a title and company, within or across runs. An edited posting has
    several such keys, so links are transitive and each group is a connected component.
    """
    versions = materialize(
        _with_job_key(raw.filter(F.isnotnull("external_id")))
        .groupBy("external_id", "job")
        .agg(F.min("run_date").alias("run_date")),
        "posting-names",
    )
    edges = build_edges_by_key(
        versions.filter(F.isnotnull("job")), "external_id", "job"
    )
    postings = versions.groupBy("external_id").agg(F.min("run_date").alias("run_date"))
    members = materialize(
        with_component(postings, "external_id", edges), "posting-groups"
    )
    groups = members.groupBy("component").agg(
        F.min("external_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.min("run_date").alias("first_run_date"),
    )
    return lookup_join(members, groups, ["component"]).drop("component", "run_date")


def reworded_titles(raw: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Return (company, title, match_title, similarity) for near-duplicate titles within a company.

    Two titles match if the Jaccard similarity of their word sets is at least ``threshold``.
    Similarities are exact, and every title with a match gets a row.
    """
    raw_titles = raw.select("company", "title").distinct()
    titles = get_keyed_jobs(raw_titles).select("company", "title").distinct()
    word_sets = titles.toDF("group", "name").withColumn(
        "words", F.array_distinct(words(F.col("name")))
    )
    return find_similar_sets(word_sets, threshold).toDF(
        "company", "title", "match_title", "similarity"
    )

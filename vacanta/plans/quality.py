"""Data quality checks for landing and warehouse tables, and diagnostics for the role rules."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta import vocabulary
from vacanta.functions import labels
from vacanta.functions.documents import HTTP_OK, parse_array, parse_json_object
from vacanta.functions.identity import (
    fingerprint,
    has_required_fields,
    missing_field_reason,
)
from vacanta.functions.skills import skill_set
from vacanta.functions.text import unigrams_and_bigrams, words
from vacanta.operators.costly import filter_without_pushdown
from vacanta.schemas import (
    LONG,
    REQUIRED_RAW_COLUMNS,
    STRING,
    conform_keeping_extras,
    build_schema,
)
from vacanta.scratch import materialize
from vacanta.storage.quarantine import to_rejected_records
from vacanta.vocabulary import UNKNOWN


def warehouse_quality(jobs: DataFrame) -> DataFrame:
    """Run nine checks on ``jobs`` in one pass; return (check_name, violations, total_jobs, passed)."""

    def is_invalid(col_name: str, *allowed: str) -> Column:
        return F.isnull(col_name) | ~F.col(col_name).isin(*allowed)

    has_usd_bound = F.isnotnull("salary_usd_from") | F.isnotnull("salary_usd_to")
    violation_conditions = {
        "remote_type": is_invalid("remote_type", *vocabulary.WORK_MODES, UNKNOWN),
        "seniority": is_invalid("seniority", *vocabulary.SENIORITIES, UNKNOWN),
        "role_category": is_invalid(
            "role_category", *vocabulary.DATA_ROLES, vocabulary.OTHER_ROLE
        ),
        "fingerprint": F.col("fingerprint")
        != fingerprint("external_id", "title", "company"),
        "skills": F.isnull("skills") | (F.size("skills") != F.size(skill_set())),
        "salary_order": F.col("salary_from") > F.col("salary_to"),
        "salary_mid": F.isnull("salary_usd_mid") & has_usd_bound,
        "time_order": F.col("published_at") > F.col("collected_at"),
    }
    counts = jobs.agg(
        F.count("*").alias("total_jobs"),
        (F.count("*") == 0).cast("long").alias("not_empty"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        ],
    )
    return counts.unpivot("total_jobs", None, "check_name", "violations").select(
        "check_name",
        "violations",
        "total_jobs",
        (F.col("violations") == 0).alias("passed"),
    )


def rejected_postings(raw: DataFrame) -> DataFrame:
    """Return quarantine records for raw rows that are malformed or lack an ID or source."""
    conformed = conform_keeping_extras(raw, build_schema(seq=LONG, unreadable=STRING))
    invalid = conformed.filter(~has_required_fields(REQUIRED_RAW_COLUMNS))
    missing_reason = missing_field_reason(REQUIRED_RAW_COLUMNS)
    reason = F.when(F.isnotnull("unreadable"), "malformed").otherwise(missing_reason)
    return to_rejected_records(invalid, "raw_postings", F.col("seq"), reason)


def rejected_responses(
    pages: DataFrame,
    details: DataFrame,
    rate_documents: DataFrame,
    feed_files: DataFrame,
) -> DataFrame:
    """Return quarantine records for landed responses and files that failed or are malformed."""
    http_error = F.when(~F.col("status").eqNullSafe(HTTP_OK), "failed")
    object_error = http_error.when(
        parse_json_object(F.col("body")).isNull(), "malformed"
    )
    array_error = F.when(parse_array(F.col("body")).isNull(), "malformed")
    checks = [
        (pages, "search_pages", F.concat_ws("/", "search_id", "page"), object_error),
        (details, "vacancy_details", F.col("fetch_id"), http_error),
        (rate_documents, "rate_documents", F.col("document_id"), object_error),
        (feed_files, "feed_files", F.col("file_id"), array_error),
    ]
    rejected_dfs = [
        to_rejected_records(df.filter(reason.isNotNull()), origin, record_id, reason)
        for df, origin, record_id, reason in checks
    ]
    return reduce(DataFrame.unionByName, rejected_dfs)


def frequent_unclassified_terms(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return (term, estimated_rows) for frequent unigrams and bigrams in titles with no role match.

    Counts are exact. Rows are grouped by title first, so the rules run once per distinct title.
    """
    titles = raw.filter(F.isnotnull("title")).groupBy("title").count()
    normalized = titles.withColumn(
        "comparable", labels.normalize_for_matching(F.col("title"))
    )
    is_unclassified = labels.role_category(F.col("comparable")) == vocabulary.OTHER_ROLE
    # Add an empty sentinel term to every title so that its count gives the total.
    terms = F.array_append(unigrams_and_bigrams(F.col("words")), "")
    counts = materialize(
        filter_without_pushdown(normalized, is_unclassified)
        .withColumn("words", words(F.col("title")))
        .select(F.explode(terms).alias("term"), "count")
        .groupBy("term")
        .agg(F.sum("count").alias("estimated_rows")),
        "terms",
    )
    total = counts.agg(F.max("estimated_rows")).scalar()
    return counts.filter(
        (F.col("term") != "") & (F.col("estimated_rows") / total >= min_share)
    )

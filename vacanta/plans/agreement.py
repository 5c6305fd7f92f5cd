"""Accuracy of the free-text parser, using the board's record of the same job as ground truth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.operators.joins import lookup_join
from vacanta.operators.ranking import first_per_group
from vacanta.plans.duplicates import get_keyed_jobs
from vacanta.schemas import STATED_SALARY_COLUMNS
from vacanta.sources.board import ITEM_KEY
from vacanta.vocabulary import ENTRY_LEVEL, UNKNOWN

PARSED_FIELDS = (*STATED_SALARY_COLUMNS, "remote_type", "seniority")

_AMOUNT_FIELDS = ("salary_from", "salary_to")


def parser_agreement(posts: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Return (field, pairs, agreed, differed, missed, extra, agreement) for each parsed field.

    The latest version of each channel post is joined to the latest record of the board vacancy
    with the same title and company. Posts that match several vacancies are ambiguous and are
    excluded. A value is ``missed`` if only the board has it, and ``extra`` if only the post does.
    ``agreement`` is the fraction of the board's values that were parsed correctly, or null if
    the board has none.
    """
    field_values = F.struct(
        *[_normalize_field(field).alias(field) for field in PARSED_FIELDS]
    )
    versions = posts.select(
        "external_id", "run_date", "title", "company", field_values.alias("read")
    )
    latest_posts = get_keyed_jobs(
        first_per_group(versions, ["external_id"], [F.desc("run_date")])
    )
    ground_truth = (
        get_keyed_jobs(vacancies)
        .groupBy("job")
        .agg(
            (F.min("vacancy_id") == F.max("vacancy_id")).alias("is_unique"),
            F.max_by(field_values, F.struct(*ITEM_KEY)).alias("stated"),
        )
        .filter("is_unique")
    )
    pairs = lookup_join(latest_posts, ground_truth, ["job"], "inner")
    counts = pairs.agg(
        F.array(*map(_count_field_agreement, PARSED_FIELDS)).alias("fields")
    )
    expected_count = F.col("agreed") + F.col("differed") + F.col("missed")
    return counts.select(F.inline("fields")).withColumn(
        "agreement", F.try_divide("agreed", expected_count)
    )


def _normalize_field(field: str) -> Column:
    value = F.col(field)
    if field in _AMOUNT_FIELDS:
        return value
    return F.when(value == ENTRY_LEVEL, "junior").when(value != UNKNOWN, value)


def _count_field_agreement(field: str) -> Column:
    parsed = F.col("read")[field]
    expected = F.col("stated")[field]
    return F.struct(
        F.lit(field).alias("field"),
        F.count("*").alias("pairs"),
        F.count_if(parsed == expected).alias("agreed"),
        F.count_if(parsed != expected).alias("differed"),
        F.count_if(parsed.isNull() & expected.isNotNull()).alias("missed"),
        F.count_if(parsed.isNotNull() & expected.isNull()).alias("extra"),
    )

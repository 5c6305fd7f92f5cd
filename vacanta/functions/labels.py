"""Derive the labels used as dashboard filters: work mode, seniority and role."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacanta import vocabulary
from vacanta.functions.matching import classify, translate
from vacanta.functions.text import clean_field, trim
from vacanta.vocabulary import UNKNOWN, KeywordRule


def normalize_for_matching(text: Column) -> Column:
    """Clean and lowercase a title or company for rule matching and deduplication."""
    return F.lower(clean_field(text))


def work_mode(stated: Column) -> Column:
    """Normalize the source's work mode to remote, hybrid, on-site or unknown."""
    return translate(trim(F.lower(stated)), vocabulary.WORK_MODE_ALIASES)


def infer_seniority(
    stated: Column,
    title: Column,
    rules: Sequence[KeywordRule] = vocabulary.TITLE_SENIORITY_RULES,
) -> Column:
    """Return the source's seniority, or infer it from the title if missing or unknown.

    The title must already be normalized with ``normalize_for_matching``.
    """
    return (
        F.when(stated == vocabulary.ENTRY_LEVEL, "junior")
        .when(~stated.isin("", UNKNOWN), stated)
        .otherwise(classify(title, rules))
    )


def role_category(
    title: Column, rules: Sequence[KeywordRule] = vocabulary.ROLE_RULES
) -> Column:
    """Return the role category for a title, or "Other" if no rule matches.

    The title must already be normalized with ``normalize_for_matching``.
    """
    return classify(title, rules, vocabulary.OTHER_ROLE)


def or_unknown(name: str) -> Column:
    """Replace nulls in the named column with "unknown" so that reports can group by it."""
    return F.coalesce(name, F.lit(UNKNOWN)).alias(name)

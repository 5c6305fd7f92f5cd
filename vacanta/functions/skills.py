"""Normalize and inspect skill arrays."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacanta.functions.constants import string_array_literal, map_literal
from vacanta.functions.text import trim
from vacanta.vocabulary import SKILL_ALIASES

MIN_SKILL_LENGTH = 2


def skills_or_empty(skills: Column | str) -> Column:
    """Return the skills array, or an empty array if it is null."""
    return F.coalesce(skills, string_array_literal())


def canonicalize_skills(
    skills: Column, aliases: Mapping[str, str] = SKILL_ALIASES
) -> Column:
    """Map skills to canonical lowercase names, dropping nulls, too-short names and duplicates."""
    normalized = F.transform(
        skills_or_empty(skills), lambda skill: trim(F.lower(skill))
    )
    canonical = F.transform(
        normalized, lambda skill: F.coalesce(map_literal(aliases)[skill], skill)
    )
    return F.array_distinct(
        F.filter(canonical, lambda skill: F.length(skill) >= MIN_SKILL_LENGTH)
    )


def skill_set(skills: Column | str = "skills") -> Column:
    """Return the distinct non-null skills as a sorted array, which is empty for null input."""
    return F.sort_array(
        F.array_except(skills_or_empty(skills), F.array(F.lit(None).cast("string")))
    )


def has_skills(skills: Column | str = "skills") -> Column:
    """Check whether the array contains at least one non-null skill."""
    return F.array_max(skills).isNotNull()

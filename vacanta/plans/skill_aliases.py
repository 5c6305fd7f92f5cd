"""Discover likely aliases of known skills from co-occurrence statistics.

A skill's context vector holds its co-occurrence count with each known skill. An alias and its
skill have similar context vectors but co-occur far less often than expected, because employers
use one spelling or the other. Related skills from the same stack meet only the first condition.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacanta import vocabulary
from vacanta.functions.constants import string_array_literal
from vacanta.operators.itemsets import count_items
from vacanta.operators.joins import broadcast_if_small, lookup_join
from vacanta.operators.ranking import first_per_group
from vacanta.plans.skills import build_skill_baskets
from vacanta.scratch import materialize

KNOWN_SKILLS = frozenset(vocabulary.POSTING_SKILLS) | frozenset(
    vocabulary.SKILL_ALIASES.values()
)


def skill_alias_discovery(
    jobs: DataFrame,
    known_skills: Collection[str] = KNOWN_SKILLS,
    known_aliases: Collection[str] = frozenset(vocabulary.SKILL_ALIASES),
    min_similarity: float = 0.95,
    max_p_value: float = 0.01,
    max_co_occurrence_ratio: float = 0.2,
) -> DataFrame:
    """Return the best-matching ``skill`` for each candidate ``alias``, with supporting statistics.

    Names in ``known_skills`` or ``known_aliases`` are not candidates. A match requires a cosine
    similarity of at least ``min_similarity`` between context vectors and an observed-to-expected
    co-occurrence ratio of at most ``max_co_occurrence_ratio``. The sample must also be large enough
    that the probability of such a low count is at most ``max_p_value``.
    """
    skill_names = sorted(known_skills)
    baskets = materialize(build_skill_baskets(jobs), "skill-sets")
    contexts = materialize(
        _count_skill_contexts(baskets, skill_names), "skill-contexts"
    )
    is_known = F.col("skill").isin(*skill_names)
    is_new = ~is_known & ~F.col("skill").isin(*sorted(known_aliases))
    scores = _compare_contexts(
        contexts.filter(is_new), _build_skill_profiles(contexts.filter(is_known))
    )

    observed = F.col("jobs_together")
    expected = F.col("expected_together")
    # Chernoff bound on the lower tail of a Poisson distribution.
    p_value = F.exp(
        observed
        - expected
        + observed * F.zeroifnull(F.log(F.try_divide(expected, observed)))
    )
    matches = (
        scores.filter(F.col("similarity") >= min_similarity)
        .join(count_items(baskets).toDF("alias", "alias_jobs"), "alias")
        .withColumn("expected_together", F.col("expected_share") * F.col("alias_jobs"))
        .filter(
            (observed <= max_co_occurrence_ratio * expected) & (p_value <= max_p_value)
        )
    )
    best_matches = first_per_group(matches, ["alias"], [F.desc("similarity"), "skill"])
    return best_matches.withColumn(
        "similarity", F.least("similarity", F.lit(1.0))
    ).select(
        "alias",
        "skill",
        "alias_jobs",
        "similarity",
        "jobs_together",
        "expected_together",
    )


def _count_skill_contexts(baskets: DataFrame, known_skills: Sequence[str]) -> DataFrame:
    """Count co-occurrences with known skills as (skill, beside, together), including self-pairs.

    Jobs with no other known skill also count towards the context, under an empty ``beside``.
    """
    known_items = F.array_intersect("items", string_array_literal(known_skills))
    is_isolated = F.size(F.array_remove(known_items, F.col("skill"))) == 0
    context_skills = F.when(is_isolated, F.array_append(known_items, "")).otherwise(
        known_items
    )
    return (
        baskets.withColumn("skill", F.explode("items"))
        .withColumn("beside", F.explode(context_skills))
        .groupBy("skill", "beside")
        .agg(F.sum("weight").cast("double").alias("together"))
    )


def _unbiased_square(count: Column) -> Column:
    """Estimate a count's squared mean without the bias that understates small-sample similarity."""
    return count * (count - 1)


def _build_skill_profiles(known_contexts: DataFrame) -> DataFrame:
    """Compute each known skill's unit context vector, and P(skill | beside) as ``chance``."""
    pair_count = F.col("together")
    is_self = F.col("skill") == F.col("beside")
    squared_norm = F.sum(F.when(~is_self, _unbiased_square(pair_count))).over(
        Window.partitionBy("skill")
    )
    marginal_count = F.max(F.when(is_self, pair_count)).over(
        Window.partitionBy("beside")
    )
    return known_contexts.select(
        "skill",
        "beside",
        F.try_divide(pair_count, F.sqrt(squared_norm)).alias("direction"),
        (pair_count / marginal_count).alias("chance"),
    )


def _compare_contexts(candidate_contexts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score each candidate against each known skill, excluding that skill from both contexts."""
    pair_count = F.col("together")
    is_self = F.col("skill") == F.col("beside")
    alias_window = Window.partitionBy("alias")
    candidates = candidate_contexts.withColumnRenamed("skill", "alias").withColumns(
        {
            "total": F.sum(pair_count).over(alias_window),
            "squares": F.sum(_unbiased_square(pair_count)).over(alias_window),
        }
    )
    other_count = F.when(~is_self, pair_count)
    joint_count = F.coalesce(F.max(F.when(is_self, pair_count)), F.lit(0.0))
    norm = F.sqrt(F.max("squares") - _unbiased_square(joint_count))
    expected_share = F.try_divide(
        F.sum(other_count * F.col("chance")), F.max("total") - joint_count
    )
    return (
        lookup_join(candidates, broadcast_if_small(profiles), ["beside"], "inner")
        .groupBy("alias", "skill")
        .agg(
            F.try_divide(F.sum(other_count * F.col("direction")), norm).alias(
                "similarity"
            ),
            expected_share.alias("expected_share"),
            joint_count.cast("long").alias("jobs_together"),
        )
    )

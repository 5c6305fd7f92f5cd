"""Classifiers trained on postings, for cases that the keyword rules do not cover."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta import vocabulary
from vacanta.functions.dates import to_utc_date
from vacanta.functions.skills import canonicalize_skills, has_skills, skill_set
from vacanta.functions.text import strip_html, unigrams_and_bigrams, words
from vacanta.models.training import (
    assign_fold,
    prefix_tokens,
    with_prediction,
    with_probabilities,
)
from vacanta.operators.ranking import first_per_group
from vacanta.scratch import materialize
from vacanta.sources.channels import MESSAGE_KEY


def seniority_model(raw_postings: DataFrame, test_from: date) -> DataFrame:
    """Predict seniority from the text of each posting.

    Returns (external_id, fold, label, predicted, confidence), using the first archived version of
    each posting. Bigrams let the model capture years of experience.
    """
    seniority = F.col("seniority")
    label = F.when(seniority == vocabulary.ENTRY_LEVEL, "junior").when(
        seniority.isin(*vocabulary.SENIORITIES), seniority
    )
    tokens = F.concat(
        prefix_tokens("title", F.array_distinct(words(F.col("title")))),
        prefix_tokens("skill", canonicalize_skills(F.col("skills"))),
        unigrams_and_bigrams(F.col("words")),
    )
    examples = (
        first_per_group(
            raw_postings.filter(F.isnotnull("external_id")), ["external_id"], ["seq"]
        )
        .withColumns({"label": label, "words": words(strip_html(F.col("description")))})
        .withColumns(
            {
                "fold": assign_fold("label", F.col("run_date") < test_from),
                "tokens": tokens,
            }
        )
        .select("external_id", "fold", "label", "tokens")
    )
    return with_prediction(materialize(examples, "examples"), vocabulary.SENIORITIES)


def role_model(jobs: DataFrame, test_from: date) -> DataFrame:
    """Predict data roles from skills, returning (job_id, fold, label, predicted, confidence)."""
    role = F.col("role_category")
    examples = (
        jobs.filter(has_skills())
        .withColumn("tokens", skill_set())
        .withColumn("label", F.when(role.isin(*vocabulary.DATA_ROLES), role))
        .withColumn(
            "fold", assign_fold("label", to_utc_date("collected_at") < test_from)
        )
        .select("job_id", "fold", "label", "tokens")
    )
    return with_prediction(examples, vocabulary.DATA_ROLES)


def vacancy_message_model(
    messages: DataFrame, labels: DataFrame, test_from: date
) -> DataFrame:
    """Predict whether each message advertises a job.

    Returns (channel, message_id, fold, label, score, predicted), using the earliest version of
    each message. ``labels`` holds manual labels for a subset of the messages.
    """
    examples = (
        first_per_group(messages, MESSAGE_KEY, ["run_date"])
        .filter(F.col("text") != "")
        .join(
            labels.withColumnRenamed("is_vacancy", "label"), list(MESSAGE_KEY), "left"
        )
        .withColumn("words", words(F.col("text")))
        .withColumn("tokens", unigrams_and_bigrams(F.col("words")))
        .withColumn("fold", assign_fold("label", F.col("run_date") < test_from))
        .select(*MESSAGE_KEY, "fold", "label", "tokens")
    )
    scored = with_probabilities(materialize(examples, "examples"), [False, True])
    return scored.select(
        *MESSAGE_KEY, "fold", "label", F.col("probabilities")[1].alias("score")
    ).withColumn("predicted", F.col("score") >= 0.5)

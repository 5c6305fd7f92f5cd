"""Salary estimates for all jobs, particularly those that do not list a salary."""

from datetime import date
from math import log, sqrt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.functions.dates import to_utc_date
from vacanta.functions.skills import skill_set
from vacanta.functions.text import words
from vacanta.models.training import (
    assign_fold,
    prefix_tokens,
    build_token_encoder,
    filter_training_rows,
)
from vacanta.scratch import ScratchSpace

# Monthly USD amounts outside this range are parsing errors, such as years or phone numbers.
LOWEST_SALARY, HIGHEST_SALARY = 100.0, 50_000.0
CATEGORIES = ("role_category", "seniority", "location", "remote_type")

# Each token's coefficient is shrunk as if this many additional jobs had shown no effect.
RIDGE_PRIOR_JOBS = 10
ITERATIONS = 25


def salary_model(jobs: DataFrame, test_from: date) -> DataFrame:
    """Predict every job's salary, returning (job_id, fold, actual_usd, predicted_usd).

    Fits a ridge regression on log salary, so role, seniority, location, remote type, each skill
    and each title word contribute their own multiplicative factor.
    """
    salary = F.col("salary_usd_mid")
    tokens = F.concat(
        F.array(*[F.concat_ws(":", F.lit(name), name) for name in CATEGORIES]),
        prefix_tokens("skill", skill_set()),
        prefix_tokens("title", F.array_distinct(words(F.col("title")))),
    )
    examples = (
        jobs.withColumn(
            "actual_usd", F.when(salary.between(LOWEST_SALARY, HIGHEST_SALARY), salary)
        )
        .withColumn(
            "fold", assign_fold("actual_usd", to_utc_date("collected_at") < test_from)
        )
        .withColumn("tokens", tokens)
    )
    estimate = F.greatest(
        F.lit(LOWEST_SALARY), F.least(F.lit(HIGHEST_SALARY), F.exp("prediction"))
    )
    return _with_log_prediction(examples).select(
        "job_id", "fold", "actual_usd", F.round(estimate, 2).alias("predicted_usd")
    )


def _with_log_prediction(examples: DataFrame) -> DataFrame:
    with ScratchSpace() as scratch:
        labelled = filter_training_rows(examples).select(
            "tokens", F.log("actual_usd").alias("label")
        )
        train = scratch.table(labelled, "examples")
        num_jobs = train.count()
        if not num_jobs:
            log_midpoint = log(sqrt(LOWEST_SALARY * HIGHEST_SALARY))
            return examples.withColumn("prediction", F.lit(log_midpoint))
        encoder = build_token_encoder(train)
        regression = LinearRegression(
            solver="l-bfgs",
            regParam=RIDGE_PRIOR_JOBS / num_jobs,
            standardization=False,
            maxIter=ITERATIONS,
        )
        model = regression.fit(encoder.transform(train))
    return model.transform(encoder.transform(examples))

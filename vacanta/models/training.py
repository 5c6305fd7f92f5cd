"""Shared training utilities: a time-based split, token features and a naive Bayes classifier."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.functions.constants import string_array_literal
from vacanta.operators.joins import skew_aware_lookup_join
from vacanta.scratch import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_HASH_BUCKETS_PER_TOKEN = 8
_MAX_HASH_BUCKETS = 2**20
_SMOOTHING = 0.3

# Log probabilities are summed as integer multiples of this unit, so the sum is order-independent.
_LOG_UNIT = 2.0**-32


def assign_fold(label_col: str, is_train_period: Column) -> Column:
    """Assign folds by time, not randomly, since models score postings newer than they train on."""
    return (
        F.when(F.isnull(label_col), UNLABELLED)
        .when(is_train_period, TRAIN)
        .otherwise(TEST)
    )


def filter_training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(F.col("fold") == TRAIN)


def prefix_tokens(prefix: str, tokens: Column) -> Column:
    """Prefix tokens with their source field to distinguish the same word in different fields."""
    return F.transform(
        F.coalesce(tokens, string_array_literal()),
        lambda token: F.concat(F.lit(f"{prefix}:"), token),
    )


def build_token_encoder(df: DataFrame) -> HashingTF:
    """Build an encoder that hashes ``tokens`` to binary ``features``, sized generously for ``df``.

    No token is dropped. The bucket count is capped at about a million, beyond which hash
    collisions become more frequent.
    """
    tokens = df.select(F.explode("tokens").alias("token"))
    target_buckets = (
        _HASH_BUCKETS_PER_TOKEN
        * tokens.agg(F.approx_count_distinct("token")).first()[0]
    )
    num_buckets = min(2 ** max(target_buckets, 1024).bit_length(), _MAX_HASH_BUCKETS)
    return HashingTF(
        numFeatures=num_buckets, binary=True, inputCol="tokens", outputCol="features"
    )


def with_probabilities(examples: DataFrame, classes: Sequence) -> DataFrame:
    """Fit naive Bayes on the training rows and replace ``tokens`` with ``label`` probabilities.

    ``probabilities`` has one entry per class, in the order given; the other columns must uniquely
    identify a row. Token counts are kept in a DataFrame and joined to the tokens, so the
    vocabulary can be any size, and the result does not depend on partitioning. Unseen tokens are
    ignored. If there are no training rows, all classes are equally likely.
    """
    train = filter_training_rows(examples)
    class_indices = range(len(classes))
    count_exprs = [
        F.count_if(F.col("label") == classes[i]).alias(f"n{i}") for i in class_indices
    ]
    class_counts = train.agg(*count_exprs).first()
    train_tokens = train.select(
        "label", F.explode(F.array_distinct("tokens")).alias("token")
    )
    token_counts = materialize(
        train_tokens.dropna().groupBy("token").agg(*count_exprs), "token-counts"
    )
    vocab_size, *totals = token_counts.agg(
        F.count("*"), *[F.sum(f"n{i}") for i in class_indices]
    ).first()

    def log_score(i: int) -> Column:
        if not class_counts[i]:
            return F.lit(-math.inf if any(class_counts) else 0.0)
        token_prob = (F.col(f"n{i}") + _SMOOTHING) / (
            (totals[i] or 1) + _SMOOTHING * vocab_size
        )
        log_likelihood = F.sum((F.log(token_prob) / _LOG_UNIT).cast("long"))
        return math.log(class_counts[i]) + F.zeroifnull(log_likelihood) * _LOG_UNIT

    key_cols = examples.drop("tokens").columns
    tokens = examples.select(
        *key_cols, F.explode_outer(F.array_distinct("tokens")).alias("token")
    )
    scored = (
        skew_aware_lookup_join(
            tokens, token_counts, ["token"], sum(F.col(f"n{i}") for i in class_indices)
        )
        .groupBy(*key_cols)
        .agg(F.array(*map(log_score, class_indices)).alias("logs"))
    )
    exp_scores = [F.exp(F.col("logs")[i] - F.array_max("logs")) for i in class_indices]
    probabilities = F.array(*[score / sum(exp_scores) for score in exp_scores])
    return scored.select(*key_cols, probabilities.alias("probabilities"))


def with_prediction(examples: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Like ``with_probabilities``, but return the ``predicted`` class and its ``confidence``."""
    confidence = F.array_max("probabilities")
    class_position = F.array_position("probabilities", confidence).cast("int")
    return (
        with_probabilities(examples, classes)
        .withColumn("predicted", F.element_at(F.lit(list(classes)), class_position))
        .withColumn("confidence", confidence)
        .drop("probabilities")
    )

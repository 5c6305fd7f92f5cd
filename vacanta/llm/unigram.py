"""Unigram baseline language model: exact word counts with add-one smoothing.

Tokens are a text's ASCII-lowercased words, followed by an end token. The vocabulary grows with the
corpus, so it is kept as a DataFrame. Frequent tokens are broadcast and only the rest are joined.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.llm.texts import (
    CHUNK_BYTES,
    Columns,
    TokenizedChunk,
    count_keys,
    hash_strings,
    apply_text_udf,
    split_words,
)
from vacanta.scratch import materialize


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return (token, count) across all texts, identifying each token by its 64-bit hash."""

    def hash_tokens(texts: pa.Array) -> np.ndarray:
        tokens = _tokenize(texts)
        return hash_strings(tokens.vocabulary)[tokens.codes]

    return materialize(count_keys(docs, hash_tokens, "token"), "vocabulary")


def with_unigram_score(
    docs: DataFrame,
    counts: DataFrame,
    broadcast_limit: int = 2**20,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Replace ``text`` with n_tokens, n_known, train_tokens and ``base_score`` (log10 probability).

    At most ``broadcast_limit`` tokens are broadcast; the limit does not affect the result. A null
    or empty text consists of only the end token. Each row is scored independently and keeps its
    other columns. The struct columns in ``also`` are evaluated by the same Python worker, and
    their fields are added to the output.
    """
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    total = sum(count * num_tokens for count, num_tokens in histogram)
    vocab_sizes = np.cumsum([0, *(num_tokens for _, num_tokens in histogram)])
    max_rare_count = max(
        (c for (c, _), n in zip(histogram, vocab_sizes[1:]) if n > broadcast_limit),
        default=0,
    )

    frequent_counts = (
        counts.filter(F.col("count") > max_rare_count).toArrow().sort_by("token")
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        list(map(np.array, frequent_counts.columns))
    )
    partial_score = apply_text_udf(
        lambda texts: _score_frequent_tokens(texts, *broadcast_counts.value),
        "tokens long, known long, logs double, others array<long>",
        max_bytes=4 * CHUNK_BYTES,
    )
    passthrough = (
        F.struct("*").withField("n_tokens", F.lit(0)).dropFields("text").alias("row")
    )
    extra_cols = {f"also_{i}": column for i, column in enumerate(also)}
    scored = docs.select(passthrough, "text").withColumns(
        {"partial": partial_score, **extra_cols}
    )
    row_id = F.monotonically_increasing_id().alias("number")
    frequent_scores = materialize(
        scored.select(row_id, "row", "partial.*", *extra_cols), "scores"
    )
    rare_scores = (
        frequent_scores.select("number", F.explode("others").alias("token"))
        .join(counts.filter(F.col("count") <= max_rare_count), "token")
        .groupBy("number")
        .agg(
            F.count("*").alias("rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    log_count_sum = F.col("logs") + F.zeroifnull("rare_logs")
    result_row = (
        F.col("row")
        .withField("n_tokens", F.col("tokens"))
        .withField("n_known", F.col("known") + F.zeroifnull("rare"))
        .withField("train_tokens", F.lit(total).cast("long"))
        .withField(
            "base_score",
            log_count_sum - F.col("tokens") * math.log10(total + vocab_sizes[-1] + 1),
        )
    )
    joined = frequent_scores.join(rare_scores, "number", "left").withColumn(
        "row", result_row
    )
    return joined.select(*[f"{name}.*" for name in ("row", *extra_cols)])


def _tokenize(texts: pa.Array) -> TokenizedChunk:
    """Split each text into words and append the empty string as an end token."""
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    return TokenizedChunk(
        pa.concat_arrays([vocabulary, pa.array([""], vocabulary.type)]),
        np.insert(codes, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def _score_frequent_tokens(
    texts: pa.Array, known_hashes: np.ndarray, known_counts: np.ndarray
) -> Columns:
    tokens = _tokenize(texts)
    hashes = hash_strings(tokens.vocabulary).view(np.int64)
    counts = np.zeros(len(hashes), np.int64)
    if len(known_hashes):
        order = np.argsort(hashes)
        indices = np.searchsorted(known_hashes, hashes[order]) % len(known_hashes)
        counts[order] = np.where(
            known_hashes[indices] == hashes[order], known_counts[indices], 0
        )
    unmatched = np.flatnonzero((counts == 0)[tokens.codes])
    offsets = np.searchsorted(unmatched, tokens.bounds)
    return {
        "tokens": tokens.counts,
        "known": tokens.counts - np.diff(offsets),
        "logs": tokens.sums(np.log10(counts + 1)[tokens.codes]),
        "others": pa.LargeListArray.from_arrays(
            offsets, hashes[tokens.codes[unmatched]]
        ),
    }

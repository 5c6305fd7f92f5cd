"""Jaccard similarity search: match each word set to a similar one in its group, if one exists.

MinHash LSH assigns similar sets to the same buckets. Each set is first compared with two pivots
per bucket. These are the bucket's smallest sets, since for the same overlap the smallest set is the
most likely match. This resolves large clusters of near-duplicates in linear time.

Unmatched sets then go through an exact search using prefix filtering (Xiao et al., 2008): with
words sorted by ascending frequency, the prefixes of two similar sets must overlap. This is
quadratic only where even the rarest words are common, and that work is split across tasks.

Every join has an explicit strategy hint. Spark estimates the size of exploded words and bands from
their compressed source file, and would otherwise try to broadcast arbitrarily large tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.operators.joins import broadcast_if_small, lookup_join
from vacanta.operators.ranking import first_per_group, top_k_per_group
from vacanta.scratch import ScratchSpace, materialize

_BANDS, _ROWS = 32, 6
_PIVOTS = 2

# Sets that share a word are split into chunks of about this size, to be searched in parallel.
_SETS_PER_PART = 1024

# Prevents floating-point error from excluding a pair that is exactly at the threshold.
_TOLERANCE = 1e-6


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return (group, name, partner, similarity) for each set with a match at or above ``threshold``.

    ``sets`` has one row per ``group`` and ``name``, with ``words``, an array of distinct values.
    ``threshold`` must be positive. Similarities are exact, but the match may not be the closest one.
    """
    sets_with_ids = sets.filter(F.size("words") > 0).withColumn(
        "id", F.xxhash64("group", "name")
    )
    with ScratchSpace() as scratch:
        sets = scratch.table(sets_with_ids, "word-sets")
        lsh_pairs = generate_candidate_pairs(sets, scratch)
        lsh_matches = materialize(
            _select_best_matches(lsh_pairs, sets, threshold), "pivot-matches"
        )
        prefix_pairs = _generate_remaining_pairs(
            sets, lsh_matches.select("id"), threshold, scratch
        )
        prefix_matches = materialize(
            _select_best_matches(prefix_pairs, sets, threshold), "prefix-matches"
        )
    return first_per_group(
        lsh_matches.union(prefix_matches), ["id"], [F.desc("similarity"), "partner"]
    ).drop("id")


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    # The data is small but expensive to process, so fix the partition count to prevent AQE coalescing.
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _select_best_matches(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return each set's best match among candidate id pairs as (group, id, name, partner, similarity)."""
    right_sets = sets.select("id", "name", "words").toDF(
        "other", "partner", "partner_words"
    )
    left_sets = lookup_join(
        candidates.toDF("id", "other"), sets.hint("merge"), ["id"], "inner"
    )
    pairs = lookup_join(left_sets, right_sets.hint("merge"), ["other"], "inner")

    overlap = F.col("shared")
    similarity = overlap / (F.size("words") + F.size("partner_words") - overlap)
    swapped_cols = {"id": "other", "name": "partner", "partner": "name"}
    both_directions = F.array(
        F.struct(*swapped_cols),
        F.struct(*[F.col(old).alias(new) for new, old in swapped_cols.items()]),
    )
    exploded_matches = F.inline(F.when(similarity >= threshold, both_directions))
    pair_overlaps = pairs.withColumn(
        "shared", F.size(F.array_intersect("words", "partner_words"))
    )
    matches = pair_overlaps.select(
        "group", exploded_matches, similarity.alias("similarity")
    )
    return first_per_group(matches, ["id"], [F.desc("similarity"), "partner"])


def generate_candidate_pairs(sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return LSH candidate pairs (id, pivot) for ``sets`` (id, group, words), at most 64 per set."""
    signatures = scratch.table(_compute_lsh_signatures(sets), "signatures")
    entries = signatures.select(F.explode("buckets").alias("bucket"), "id", "size")
    bucket_counts = entries.groupBy("bucket").count()
    shared_buckets = scratch.table(
        bucket_counts.filter(F.col("count") > 1).select("bucket"), "buckets"
    )
    collisions = lookup_join(
        entries, broadcast_if_small(shared_buckets), ["bucket"], "left_semi"
    )
    members = scratch.table(collisions, "members")
    scratch.free(signatures, shared_buckets)

    # Break ties with a per-bucket hash, so that different bands select different pivots.
    smallest_sets = top_k_per_group(
        members, ["bucket"], ["size", F.xxhash64("bucket", "id")], _PIVOTS
    )
    pivots = smallest_sets.select("bucket", F.col("id").alias("pivot"))
    pairs = lookup_join(members, pivots.hint("merge"), ["bucket"], "inner")
    return pairs.filter(F.col("id") != F.col("pivot")).select("id", "pivot").distinct()


def _compute_lsh_signatures(sets: DataFrame) -> DataFrame:
    """Return (id, size, buckets) for each set, with one bucket hash per MinHash band."""

    def build_band_hash_sql(band: int) -> str:
        minhashes = ", ".join(
            f"min(xxhash64(word, {band}, {row}))" for row in range(_ROWS)
        )
        return f"xxhash64(`group`, {minhashes})"

    buckets = F.expr(
        f"array({', '.join(map(build_band_hash_sql, range(1, _BANDS + 1)))})"
    )
    return (
        _repartition_by_keys(sets, "id")
        .select(
            "id",
            F.xxhash64("group").alias("group"),
            F.size("words").alias("size"),
            F.explode("words").alias("word"),
        )
        .withColumn("word", F.xxhash64("word"))
        .groupBy("id", "group", "size")
        .agg(buckets.alias("buckets"))
        .drop("group")
    )


def _generate_remaining_pairs(
    sets: DataFrame, matched_ids: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return candidate id pairs covering every similar pair whose first id is not in ``matched_ids``."""
    prefixes = scratch.table(_build_prefix_index(sets, threshold), "word-prefixes")
    shared_words = prefixes.groupBy("word").count().filter(F.col("count") > 1)
    entries = lookup_join(prefixes, shared_words.hint("merge"), ["word"], "inner")
    num_chunks = F.ceil(F.col("count") / _SETS_PER_PART)
    probes = entries.join(matched_ids.hint("merge"), "id", "left_anti").select(
        "word",
        F.explode(F.sequence(F.lit(0), num_chunks - 1)).alias("part"),
        *[
            F.col(name).alias(f"own_{name}")
            for name in ("id", "size", "left", "parity")
        ],
    )
    salted_entries = _repartition_by_keys(
        entries.withColumn("part", F.pmod("id", num_chunks)), "word", "part"
    )

    total_size = F.col("own_size") + F.col("size")
    min_overlap = total_size * (threshold / (1 + threshold)) - _TOLERANCE
    # The Hamming distance of the parity bitmaps is a lower bound on the number of differing words.
    max_overlap = (total_size - F.expr("bit_count(own_parity ^ parity)")) / 2
    return (
        probes.join(salted_entries.hint("merge"), ["word", "part"])
        .filter(
            (max_overlap >= min_overlap) & (F.least("own_left", "left") >= min_overlap)
        )
        .filter(F.col("own_id") != F.col("id"))
        .select("own_id", "id")
        .distinct()
    )


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Return (id, size, parity, word, left) for each word in a set's prefix.

    The prefix contains every word that could be the rarest one shared with a match. ``left`` counts
    the set's remaining words, including this one. ``parity`` is a bitmap where each word flips one bit.
    """
    words = sets.select("id", "group", F.explode("words").alias("word")).select(
        "id", F.xxhash64("group", "word").alias("word")
    )
    sorted_sets = (
        lookup_join(
            words, words.groupBy("word").count().hint("merge"), ["word"], "inner"
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("size"),
            F.expr("bit_xor(shiftleft(1L, int(word & 63)))").alias("parity"),
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "words"
            ),
        )
    )
    return (
        sorted_sets.select(
            "id", "size", "parity", F.posexplode("words").alias("place", "word")
        )
        .withColumn("left", F.col("size") - F.col("place"))
        .filter(F.col("left") >= F.col("size") * threshold - _TOLERANCE)
        .drop("place")
    )

"""Assess document quality by comparing character and word distributions to language profiles.

A profile holds a language's mean relative frequencies of character classes and common words,
computed over the whole corpus. Low-quality text deviates in one of the two: symbols and all-caps
text skew the character distribution, while lists and repetition skew the word distribution. The
metric is the Jensen-Shannon distance, from 0 to 1. Short texts have more sampling noise, so the
shortest are rejected and the threshold is relaxed for the rest.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.llm.texts import (
    CHUNK_BYTES,
    Columns,
    TokenizedChunk,
    normalize_words,
    chunks,
    map_partitions,
    offsets_to_parent_indices,
    apply_text_udf,
    split_words,
    sanitize_text,
)
from vacanta.operators.ranking import top_k_per_group

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

CHARACTER_CLASSES = "lower upper letter digit space stop mark symbol other".split()
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "mark",
    "S": "symbol",
}

_MAX_LANGUAGES = 10_000

# Cap the combined profile weight of identical texts at this fraction of the corpus row count.
_MAX_COPY_SHARE = 0.001


class LanguageProfile(NamedTuple):
    """Mean relative frequencies for a language. The last ``word_shares`` entry covers all other words."""

    lang: str | None
    character_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class DivergenceLimits:
    """Distance thresholds for long texts. ``chance`` scales the added allowance for sampling noise."""

    characters: float = 0.3
    words: float = 0.28
    chance: float = 1.5


def build_language_profiles(
    docs: DataFrame, num_common_words: int = 12, min_documents: int = 3
) -> list[LanguageProfile]:
    """Build a profile for each ``lang`` in ``docs`` with at least ``min_documents`` valid texts.

    Every text that passes the base rules has equal weight, regardless of length. Heavily duplicated
    texts are downweighted so that they cannot dominate a profile. Texts with no language label are
    often low quality, so their profile is used only when no other is available.
    """
    texts = docs.select(F.col("lang").cast("string"), sanitize_text()).withColumn(
        "hash", F.xxhash64("text")
    )
    max_copies = max(1.0, _MAX_COPY_SHARE * docs.count())
    # Safe to broadcast: fewer than 1 / _MAX_COPY_SHARE distinct texts can exceed the cap.
    frequent_hashes = F.broadcast(
        texts.groupBy("hash").count().filter(F.col("count") > max_copies)
    )
    weighted_df = texts.join(frequent_hashes, "hash", "left").select(
        "lang",
        "text",
        F.coalesce(max_copies / F.col("count"), F.lit(1.0)).alias("weight"),
    )
    class_table = _build_char_class_table()
    partial_sums = map_partitions(
        weighted_df,
        lambda batches: _sum_weighted_frequencies(batches, class_table),
        "lang string, kind string, item string, weight double",
    )
    totals = partial_sums.groupBy("lang", "kind", "item").agg(
        F.round(F.sum("weight"), 9).alias("weight")
    )
    top_k = max(num_common_words, len(CHARACTER_CLASSES))
    top_items = top_k_per_group(
        totals, ["lang", "kind"], [F.desc("weight"), "item"], top_k
    )
    entries = F.sort_array(F.collect_list(F.struct("kind", "place", "item", "weight")))
    languages = (
        top_items.groupBy("lang").agg(entries).orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")

    profiles = []
    for lang, rows in languages:
        doc_weights, char_weights, word_weights = (
            {row.item: row.weight for row in rows if row.kind == kind}
            for kind in ("documents", "characters", "words")
        )
        if doc_weights[""] >= min_documents:
            common_words = list(word_weights)[:num_common_words]
            word_shares = (
                np.array([word_weights[word] for word in common_words])
                / doc_weights[""]
            )
            profiles.append(
                LanguageProfile(
                    lang,
                    np.array([char_weights[name] for name in CHARACTER_CLASSES])
                    / doc_weights[""],
                    common_words,
                    np.append(word_shares, max(0.0, 1 - word_shares.sum())),
                )
            )
    return [profile for profile in profiles if profile.lang is not None] or profiles


def assess_quality(
    profiles: Sequence[LanguageProfile],
    limits: DivergenceLimits = DivergenceLimits(),
    text_col: str = "text",
) -> Column:
    """Return a struct column of text statistics, the ``kept`` flag and the nearest profile.

    The base rules reject texts with fewer than 50 words (including null and empty texts) or with
    more than half their words in repeated trigrams. Any other text is kept if both distances to
    at least one profile are within ``limits``, so no language label is required. If ``profiles`` is
    empty, only the base rules apply and the distances are null.
    """
    class_table = _build_char_class_table()

    def compute_metrics(texts: pa.Array) -> Columns:
        words = split_words(texts)
        base_metrics = {**_apply_base_rules(words), **_compute_text_stats(texts, words)}
        nearest = _find_nearest_profile(
            profiles, _count_char_classes(texts, class_table), words, limits
        )
        return {
            **base_metrics,
            **nearest,
            "kept": ~base_metrics["base_failed"] & nearest["is_within"],
        }

    schema = """
        n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
        base_failed boolean, kept boolean,
        nearest_lang string, character_distance double, word_distance double
    """
    return apply_text_udf(compute_metrics, schema, text_col)


def js_divergence(counts: np.ndarray, reference_probs: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon divergence, in bits, of each row's histogram from ``reference_probs``."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    totals = counts.sum(axis=1)
    observed_probs = counts / np.maximum(totals, 1)[:, None]
    divergence = (
        entropy((observed_probs + reference_probs) / 2)
        - (entropy(observed_probs) + entropy(reference_probs)) / 2
    )
    return np.where(totals > 0, divergence.clip(0, 1), 1.0)


def _find_nearest_profile(
    profiles: Sequence[LanguageProfile],
    char_counts: np.ndarray,
    words: TokenizedChunk,
    limits: DivergenceLimits,
) -> Columns:
    num_rows = len(char_counts)
    if not profiles:
        null_fields = ("nearest_lang", "character_distance", "word_distance")
        return {
            **dict.fromkeys(null_fields, pa.nulls(num_rows)),
            "is_within": np.ones(num_rows, bool),
        }

    common_words = pc.unique(
        pa.array([word for profile in profiles for word in profile.words])
    )
    word_indices = (
        pc.index_in(normalize_words(words.vocabulary), common_words)
        .fill_null(len(common_words))
        .to_numpy()
    )
    flat_indices = (
        offsets_to_parent_indices(words.bounds) * (len(common_words) + 1)
        + word_indices[words.codes]
    )
    word_counts = np.bincount(
        flat_indices, minlength=num_rows * (len(common_words) + 1)
    ).reshape(num_rows, -1)

    def compare_distributions(
        counts: np.ndarray, reference_probs: np.ndarray, limit: float
    ) -> tuple:
        # Expected divergence of a sample of the same size drawn from the profile itself.
        sampling_noise = (len(reference_probs) - 1) / (
            8 * np.log(2) * np.maximum(counts.sum(axis=1), 1)
        )
        divergence = js_divergence(counts, reference_probs)
        return np.sqrt(divergence), divergence / (
            limit**2 + limits.chance * sampling_noise
        )

    results = []
    for profile in profiles:
        profile_word_counts = word_counts[
            :, pc.index_in(profile.words, common_words).to_numpy()
        ]
        histogram = np.column_stack(
            [profile_word_counts, words.counts - profile_word_counts.sum(axis=1)]
        )
        char_scores = compare_distributions(
            char_counts, profile.character_shares, limits.characters
        )
        word_scores = compare_distributions(
            histogram, profile.word_shares, limits.words
        )
        results.append(
            (char_scores[0], word_scores[0], np.maximum(char_scores[1], word_scores[1]))
        )
    scores = np.array(results)
    nearest_indices = scores[:, 2].argmin(axis=0)
    character_distance, word_distance, limit_ratio = scores[
        nearest_indices, :, np.arange(num_rows)
    ].T
    return {
        "nearest_lang": pa.array([p.lang for p in profiles], pa.string()).take(
            nearest_indices
        ),
        "character_distance": character_distance,
        "word_distance": word_distance,
        "is_within": limit_ratio <= 1,
    }


def _apply_base_rules(words: TokenizedChunk) -> Columns:
    starts, hashes = words.windows(3)
    text_indices = offsets_to_parent_indices(words.bounds)[starts].astype(np.uint64)
    trigram_codes = (
        pa.array(hashes + text_indices).dictionary_encode().indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    in_repeated_trigram = np.zeros(len(words.codes), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True
    repeat_counts = words.sums(in_repeated_trigram).astype(np.int64)
    failed = (words.counts < MIN_WORDS) | (
        100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts
    )
    return {
        "n_words": words.counts,
        "n_repeat_words": repeat_counts,
        "base_failed": failed,
    }


def _compute_text_stats(texts: pa.Array, words: TokenizedChunk) -> Columns:
    symbol_counts, duplicate_line_counts = [], []
    for text in texts.cast(pa.large_binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        duplicate_line_counts.append(len(lines) - len(set(lines)))
        symbol_counts.append(len(text) - len(text.translate(None, SYMBOLS)))
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return {
        "word_chars": words.sums(word_lengths).astype(np.int64),
        "n_symbols": symbol_counts,
        "n_dup_lines": duplicate_line_counts,
    }


def _sum_weighted_frequencies(
    batches: Iterator[pa.RecordBatch], class_table: np.ndarray
) -> Iterator[Columns]:
    """Yield the total weight and weighted relative frequencies of valid texts per chunk and language."""
    for chunk in chunks(batches, 8 * CHUNK_BYTES):
        langs = chunk["lang"].dictionary_encode("encode")
        for lang_index, lang in enumerate(langs.dictionary.to_pylist()):
            lang_batch = chunk.filter(pc.equal(langs.indices, lang_index))
            words = split_words(lang_batch["text"])
            weights = (
                lang_batch["weight"].to_numpy()
                * ~_apply_base_rules(words)["base_failed"]
            )
            char_counts = _count_char_classes(lang_batch["text"], class_table)
            char_weights = (
                weights / np.maximum(char_counts.sum(axis=1), 1) @ char_counts
            )
            normalized_vocab = normalize_words(words.vocabulary).dictionary_encode()
            occurrence_weights = np.repeat(
                weights / np.maximum(words.counts, 1), words.counts
            )
            word_weights = np.bincount(
                normalized_vocab.indices.to_numpy()[words.codes], occurrence_weights
            )
            for kind, items, totals in (
                ("documents", [""], [weights.sum()]),
                ("characters", CHARACTER_CLASSES, char_weights),
                ("words", normalized_vocab.dictionary, word_weights),
            ):
                yield {
                    "lang": pa.repeat(lang, len(items)),
                    "kind": pa.repeat(kind, len(items)),
                    "item": items,
                    "weight": totals,
                }


def _build_char_class_table() -> np.ndarray:
    """Map code points to character classes. Those above the first two Unicode planes share one entry."""

    def classify_char(character: str) -> str:
        if character.isspace():
            return "space"
        if character in ".,":
            return "stop"
        category = unicodedata.category(character)
        return _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
            category[0], "other"
        )

    return np.array(
        [CHARACTER_CLASSES.index(classify_char(chr(c))) for c in range(0x20001)],
        np.uint8,
    )


def _count_char_classes(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    counts = np.empty((len(texts), len(CHARACTER_CLASSES)), np.int64)
    for row_index, text in enumerate(texts.to_pylist()):
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        counts[row_index] = np.bincount(
            class_table.take(code_points, mode="clip"), minlength=counts.shape[1]
        )
    return counts

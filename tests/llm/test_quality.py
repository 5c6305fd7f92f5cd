"""Tests for quality verdicts against reference counts. The low-quality texts are synthetic."""

from collections import Counter
from math import log2
from random import Random
from statistics import mean

import numpy as np
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    make_document,
    make_documents,
    generate_text,
    words_of,
    write_corpus,
)
from tests.support import collect_dicts, collect_tuples
from vacanta.llm import queries
from vacanta.llm.quality import assess_quality, build_language_profiles, js_divergence
from vacanta.sources.tables import table_path


def expected_base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated_indices) > len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_indices),
        failed,
    )


def test_base_counts_match_reference_on_edge_case_documents(spark, tmp_path, odd_rows):
    rng = Random(14)
    random_texts = (
        "".join(rng.choices("ab#é  \n\n\r\u00a0", k=size)) for size in range(0, 400, 3)
    )
    rows = odd_rows + make_documents(random_texts)
    actual = collect_tuples(
        queries.quality_verdicts(spark, write_corpus(tmp_path, rows))
    )
    expected = Counter(
        (row["doc_id"], *expected_base_counts(row["text"])) for row in rows
    )
    assert Counter(row[:7] for row in actual) == expected
    assert not any(row[6] and row[7] for row in actual)


def test_jensen_shannon_divergence_matches_known_values():
    partial_overlap_divergence = (log2(4 / 3) + log2(2 / 3) / 2 + 1 / 2) / 2
    counts = np.array([[3, 3, 0], [5, 0, 0], [0, 0, 1], [0, 0, 0]])
    assert js_divergence(counts, np.array([0.5, 0.5, 0])) == pytest.approx(
        [0, partial_overlap_divergence, 1, 1]
    )


def test_rejects_low_quality_text_and_keeps_prose_with_contaminated_reference_corpus(
    spark,
):
    rng = Random(15)
    words = generate_text(rng, 300).split()
    low_quality_texts = [
        " ".join(f"{word}###" for word in words),
        " ".join(words).upper(),
        " ".join(word for word in words if len(word) > 4),
        " ".join(str(rng.randrange(10**6)) for _ in words),
    ]
    langs = ["north", "east"] * 20
    rows = [
        make_document(0, generate_text(rng, 200, lang), lang=lang) for lang in langs
    ]
    rows += [make_document(1, low_quality_texts[0])] * 22 + [
        make_document(2, text, lang=None) for text in low_quality_texts
    ]
    profiles = build_language_profiles(create_corpus_df(spark, rows))
    assert [profile.lang for profile in profiles] == ["east", "north"]

    clean_texts = [
        generate_text(rng, size, lang) for lang in langs for size in (50, 900)
    ]
    docs_df = create_corpus_df(
        spark,
        make_documents([*low_quality_texts, generate_text(rng, 49), *clean_texts]),
    )
    kept_col = assess_quality(profiles)["kept"].alias("kept")
    verdicts = collect_tuples(
        docs_df.select("doc_id", kept_col, assess_quality([])["kept"])
    )
    assert [row[1] for row in verdicts] == [False] * 5 + [True] * len(clean_texts)
    assert [
        doc_id for doc_id, _, passes_base_rules in verdicts if not passes_base_rules
    ] == [4]


def test_verdicts_agree_with_manual_labels(spark, sample_dir):
    labels_df = spark.read.parquet(table_path(sample_dir, "labels"))
    verdicts_df = queries.quality_verdicts(spark, sample_dir).filter("n_words >= 50")
    result = collect_dicts(verdicts_df.join(labels_df, "doc_id"))
    assert mean(row["kept"] == row["quality"] for row in result) > 0.99

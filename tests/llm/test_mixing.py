"""Test source mixing against manually calculated targets."""

from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_document,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df, collect_dicts, collect_tuples
from vacanta.llm import queries
from vacanta.llm.mixing import Mixture, cyclic_weights, stated_weights


@pytest.fixture(scope="module")
def rows():
    rng = Random(2)
    source_sizes = {"Z": 3000, "a": 100, "é": 600, None: 300}
    doc_specs = [
        (source, n)
        for source, size in source_sizes.items()
        for n in [7, 0, 13] * (size // 20)
    ]
    return [
        make_document(doc_id, generate_text(rng, n), source=source)
        for doc_id, (source, n) in enumerate(doc_specs)
    ]


def count_words_by_source(rows, count_words):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += count_words(row)
    return totals


def test_redistributes_excess_from_capped_sources_and_meets_targets(spark, rows):
    # Redistributing the excess budget of "a" caps "é"; the remainder then caps the null source.
    targets = {"Z": 1000, "a": 300, "é": 1800, None: 900}
    shares_df = Mixture(
        create_corpus_df(spark, rows), cyclic_weights([1, 2, 3])
    ).shares()
    assert dict(collect_tuples(shares_df, "source", "target")) == pytest.approx(targets)
    shares = collect_dicts(shares_df)
    assert count_words_by_source(shares, lambda row: row["taken"]) == targets


def test_mixed_corpus_matches_allocated_word_counts_regardless_of_partitioning(
    spark, rows
):
    weights = stated_weights(
        create_df(spark, [("Z", 1), (None, 2), ("absent", 9)], "source", "weight")
    )
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    mixed_df = Mixture(docs, weights, volume=0.3).documents()
    assert mixed_df.columns == docs.columns

    mixed_rows = collect_dicts(mixed_df)
    words_by_source = count_words_by_source(
        mixed_rows, lambda row: len(words_of(row["text"]))
    )
    assert words_by_source == {"Z": 400, None: 800}
    assert all(
        rows[row["doc_id"]]["text"].startswith(row["text"]) for row in mixed_rows
    )
    assert sum(row["text"] != rows[row["doc_id"]]["text"] for row in mixed_rows) <= 2
    assert all(
        row[name] == f"my {name}" for row in mixed_rows for name in CONFLICTING_COLUMNS
    )

    words_by_doc = Counter()
    for row in mixed_rows:
        words_by_doc[row["doc_id"]] += len(words_of(row["text"]))
    shares_df = Mixture(docs.repartition(7), weights, volume=0.3).shares()
    assert (
        dict(collect_tuples(shares_df.filter("taken > 0"), "doc_id", "taken"))
        == words_by_doc
    )


def test_rows_tied_at_cutoff_split_remaining_budget_evenly(spark):
    docs = create_corpus_df(spark, [make_document(1, "a b c d e f g h i j")] * 4)
    shares_df = Mixture(docs, cyclic_weights([1]), volume=1.55).shares()
    assert collect_tuples(shares_df, "target", "taken") == [(62.0, 15)] * 4


def test_allocates_share_to_every_edge_case_document(spark, odd_rows, odd_corpus_dir):
    shares = collect_dicts(queries.source_mix(spark, odd_corpus_dir))
    expected_sizes = Counter(
        (row["doc_id"], len(words_of(row["text"]))) for row in odd_rows
    )
    assert Counter((row["doc_id"], row["size"]) for row in shares) == expected_sizes
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in shares)
    assert sum(row["taken"] - row["size"] for row in shares) == 0

"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from math import prod
from random import Random

import pytest

from tests.llm.corpora import (
    create_corpus_df,
    jaccard,
    make_documents,
    generate_text,
    find_component_roots,
    words_of,
)
from tests.support import collect_tuples
from vacanta.llm import queries
from vacanta.llm.jaccard_join import JaccardJoin
from vacanta.llm.lsh_forest import LshForest
from vacanta.sources.tables import table_path

# Use a small block size so that near-duplicate clusters are split across many tiles.
TILED_JOIN = JaccardJoin(block_texts=8)


@pytest.fixture(scope="module")
def texts():
    """Generate clusters of exact and near duplicates, plus texts that only share a passage."""
    rng = Random(7)
    passage = generate_text(rng, 60)
    corpus = [
        f"{passage} {generate_text(rng, rng.randrange(5, 30))}" for _ in range(90)
    ]
    for size in (2, 3, 10, 100):
        variants = [generate_text(rng, 120).split()]
        for _ in range(size):
            variants.append(list(rng.choice(variants)))
            variants[-1][rng.randrange(120)] = generate_text(rng, 1)
        corpus += map(" ".join, rng.choices(variants, k=size))
    return [*corpus, "Two words", "two\tWORDS", "two", None, None]


@pytest.fixture(scope="module")
def links(texts):
    def get_shingles(text):
        words = words_of((text or "").lower())
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = list(enumerate(map(get_shingles, texts)))
    similarities = {
        (a, b): jaccard(left, right)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def test_classes_and_link_counts_match_brute_force(spark, texts, links):
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    roots = find_component_roots(range(len(texts)), links)
    expected = [
        (doc_id, roots[doc_id], degrees[doc_id]) for doc_id in range(len(texts))
    ]
    assert (
        collect_tuples(
            TILED_JOIN.classes(create_corpus_df(spark, make_documents(texts)))
        )
        == expected
    )


def test_returns_each_similar_pair_of_distinct_texts_once(spark, texts, links):
    canonical_ids = {texts.index(text) for text in texts}
    expected = [
        (*pair, similarity)
        for pair, similarity in links.items()
        if canonical_ids.issuperset(pair)
    ]
    assert (
        collect_tuples(
            JaccardJoin().pairs(create_corpus_df(spark, make_documents(texts)))
        )
        == expected
    )


def test_prefix_shortening_reaches_target_recall_while_avoiding_hot_buckets():
    forest = LshForest()
    depths = forest.shortened(0.8, {(0, 7): 1e9, (1, 6): 1e9})
    assert depths[:2] == [8, 7] and min(depths) >= forest.shortest
    assert 0.8 < prod(1 - 0.8**depth for depth in depths) / (1 - forest.recall) <= 1
    with pytest.raises(ValueError, match="cannot reach"):
        forest.shortened(0.3, {})


def test_assigns_class_to_every_edge_case_document(spark, odd_rows, odd_corpus_dir):
    classes = collect_tuples(queries.similarity_classes(spark, odd_corpus_dir))
    assert [row for row in classes if row[2]] == [
        (6, 6, 1),
        (7, 6, 1),
        *[(20, 20, 2)] * 3,
    ]
    assert all(
        doc_id == class_id for doc_id, class_id, link_count in classes if not link_count
    )
    assert len(classes) == len(odd_rows)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(
    spark, odd_corpus_dir
):
    docs = spark.read.parquet(table_path(odd_corpus_dir, "documents"))
    before = Counter(collect_tuples(docs))
    after = Counter(collect_tuples(JaccardJoin().without_duplicates(docs)))
    assert after <= before and [row[0] for row in (before - after).elements()] == [
        7,
        20,
        20,
    ]

"""Test graph-based approximate nearest neighbour search against brute-force search."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, collect_tuples
from vacanta.llm.neighbours import NNDescentConfig, build_index


@pytest.fixture(scope="module")
def vectors():
    """Generate random vectors of varying norm, with clusters of near and exact duplicates."""
    rng = np.random.default_rng(8)
    embeddings = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 1.5, size=(3000, 1))
    embeddings[:300] = embeddings[0] + rng.normal(scale=0.01, size=(300, 24))
    embeddings[300:900] = embeddings[300]
    return rng.permutation(embeddings).astype(np.float32)


def test_search_has_high_recall_and_exact_scores(spark, vectors):
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    embeddings = spark.createDataFrame(table)
    index = build_index(
        embeddings, k=10, descent=NNDescentConfig(degree=10, shard_size=1500)
    )
    queries = embeddings.filter("vec_id % 20 = 0")

    vectors_f64 = vectors.astype(np.float64)
    scores = {
        query_id: (vectors_f64 * vectors_f64[query_id]).sum(axis=1)
        for query_id in range(0, len(vectors), 20)
    }
    expected = []
    for query_id, query_scores in scores.items():
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-query_scores, kind="stable")[:11]
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, query_scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids[:10], 1)
        ]

    assert collect_tuples(index.search_exactly(queries)) == expected
    actual = collect_tuples(index.search(queries, beam=32))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == scores[query_id][vec_id] for query_id, _, vec_id, score in actual
    )
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert index.recall(queries, beam=32) == pytest.approx(len(hits) / len(expected))
    assert len(hits) >= 0.95 * len(expected)


def test_search_ignores_invalid_vectors_and_breaks_ties_by_id(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0]),
        (4, [-1e150, 5.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    embeddings = with_conflicting_columns(create_df(spark, rows, "vec_id", "embedding"))
    result = build_index(embeddings, k=20).search(
        embeddings.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert collect_tuples(result) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e150)]


def test_single_vector_has_no_neighbours(spark):
    embeddings = create_df(spark, [(0, [1.0])], "vec_id", "embedding")
    assert build_index(embeddings, k=1).search(embeddings).isEmpty()

"""Tests for the corpus pipeline stages, and for all corpus queries on empty and blank inputs."""

import inspect
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_document,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_dicts
from vacanta.llm import queries
from vacanta.scratch import materialize

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]


def test_each_stage_transforms_previous_stage_output(spark, odd_rows):
    rng = Random(20)
    words = generate_text(rng, 200).split()
    footer = generate_text(rng, 12)
    rows = [
        *(row for row in odd_rows if row["doc_id"] != 9),
        make_document(30, f"{' '.join(words)}\n{footer}", source="books"),
        # The same words with different line breaks are not caught by line-level deduplication.
        make_document(
            31, "\n".join(" ".join(words[i : i + 20]) for i in range(0, 200, 20))
        ),
        make_document(32, f"{generate_text(rng, 40)}\n{footer}", source="books"),
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows)).withColumn(
        "n_chars", F.length("text")
    )
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "not read"), "test")
        results.append(collect_dicts(docs_df))

    identified, deduplicated, distinct, mixed, pieces = results
    input_ids, *stage_ids = (
        Counter(row["doc_id"] for row in stage_rows)
        for stage_rows in [rows, *results[:3]]
    )
    assert input_ids - stage_ids[0] == dict.fromkeys([0, 1, 2, 3, None], 1)
    assert stage_ids[0] - stage_ids[1] == {7: 1, 20: 2}
    assert [row["doc_id"] for row in deduplicated if footer in row["text"]] == [30]
    assert stage_ids[1] - stage_ids[2] == {31: 1}

    assert sum(len(words_of(row["text"])) for row in mixed) == sum(
        len(words_of(row["text"])) for row in distinct
    )
    sample_counts = Counter(row["doc_id"] for row in mixed)
    assert sample_counts[30] == sample_counts[32] == 3
    assert all(
        row["n_chars"] == len(row["text"]) for row in identified + deduplicated + mixed
    )
    assert all(
        row[name] == f"my {name}" for row in mixed for name in CONFLICTING_COLUMNS
    )
    assert (
        Counter(row["doc_id"] for row in pieces if row["piece"] == 0) == sample_counts
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if query is not queries.nearest_neighbours]
)
def test_blank_corpus_returns_one_row_per_document(spark, blank_corpus_dir, query):
    assert sorted(row.doc_id for row in query(spark, blank_corpus_dir).collect()) == [
        0,
        1,
    ]

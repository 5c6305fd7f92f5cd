"""Tests for toxicity scoring on held-out texts and for the label model on simulated votes.

The insults are synthetic test data.
"""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    make_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_dicts, collect_tuples
from vacanta.llm import queries
from vacanta.llm.label_model import fit_label_model
from vacanta.llm.toxicity import train_toxicity_model
from vacanta.sources.tables import table_path


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(11)
    true_labels = rng.random(40_000) < 0.2
    vote_probs = np.array([[0.02, 0.05, 0.1, 0.01, 0.2], [0.8, 0.7, 0.9, 0.5, 0.6]])
    votes = (
        rng.random((len(true_labels), 5)) < vote_probs[true_labels.astype(int)]
    ).astype(np.int8)
    # The last labeling function duplicates the least accurate one.
    votes = np.column_stack([votes, votes[:, -1]])

    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        votes[true_labels].sum(axis=0) / votes.sum(axis=0), abs=0.04
    )
    assert (model.correlations[:, 4, 5] > 0.99).all()
    assert (abs(model.correlations[:, 0, 1]) < 0.1).all()
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.96


def test_held_out_f1_score_meets_threshold(spark, sample_dir):
    labels_df = spark.read.parquet(table_path(sample_dir, "labels"))
    held_out_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    result = collect_dicts(held_out_df.join(labels_df, "doc_id"))
    true_positives = sum(row["predicted"] and row["toxic"] for row in result)
    assert (
        2 * true_positives / sum(row["predicted"] + row["toxic"] for row in result)
        >= 0.75
    )


def test_predefined_labeling_functions_suffice_without_manual_labels(spark):
    rng = Random(12)
    insults = [
        "",
        "",
        "",
        "Shut up, you stupid idiot.",
        "what a pathetic, worthless clown",
    ]
    docs_df = create_corpus_df(
        spark,
        make_documents(
            f"{generate_text(rng, 50)} {insults[i % 5]}" for i in range(200)
        ),
    )
    model = train_toxicity_model(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    scores = collect_tuples(docs_df.select("doc_id", model.score()))
    assert [score >= 0.5 for _, score in scores] == list(map(bool, insults)) * 40


def test_unknown_insults_are_mined_from_training_labels_only(spark, tmp_path):
    rng = Random(13)
    true_labels = [int(doc_id % 4 == 0) for doc_id in range(300)]
    suffixes_per_doc = (
        [rng.choice("abcdefgh") * 2 for _ in range(3 * label)] for label in true_labels
    )
    texts = [
        generate_text(rng, 60, "south")
        + "".join(f" grawl{suffix}" for suffix in suffixes)
        for suffixes in suffixes_per_doc
    ]
    # Flip every held-out label so that any label leakage shows up in the scores.
    input_labels = [
        label ^ (crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, label in enumerate(true_labels)
    ]
    labels = pa.table({"doc_id": range(300), "toxic": input_labels})
    result_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, make_documents(texts), labels=labels)
    )
    scores = collect_tuples(result_df, "doc_id", "score")
    assert [score for _, score in scores] == pytest.approx(true_labels, abs=0.05)


def test_scores_every_row_with_edge_case_documents_and_labels(
    spark, odd_rows, odd_corpus_dir
):
    result = collect_dicts(queries.toxicity_scores(spark, odd_corpus_dir))
    assert len(result) == len(odd_rows)
    assert all(0 <= row["score"] <= 1 for row in result)
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in result)

"""Test language identification on held-out texts, and its error-correcting output codes."""

from itertools import combinations
from random import Random
from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    create_corpus_df,
    make_document,
    make_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_dicts, collect_tuples
from vacanta.llm import queries
from vacanta.llm.language import (
    LanguageModel,
    codewords,
    filter_identified,
    train_language_model,
)
from vacanta.llm.learning import bounded_sample
from vacanta.sources.tables import table_path


@pytest.fixture(scope="module")
def rows():
    rng, langs = Random(9), list(SYLLABLES) * 30
    return [
        make_document(doc_id, generate_text(rng, 40, lang), lang=lang)
        for doc_id, lang in enumerate(langs)
    ]


@pytest.mark.parametrize("count", [2, 3, 5, 6, 40])
def test_codewords_differ_in_at_least_half_their_bits(count):
    assert all((a != b).mean() >= 0.5 for a, b in combinations(codewords(count), 2))


def test_decoding_corrects_bit_errors():
    codebook = codewords(12)
    model = LanguageModel(
        tuple("abcdefghijkl"),
        codebook,
        None,
        np.full(codebook.shape, 1 / codebook.shape[1]),
    )
    logits = 4.0 * codebook
    logits[:, :3] *= -1
    assert model.decode(logits).argmax(axis=1).tolist() == list(range(12))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(table_path(sample_dir, "documents"))
    predictions = collect_dicts(
        queries.predicted_languages(spark, sample_dir).join(docs, "doc_id")
    )
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    assert (
        mean(row["lang_pred"] == row["lang"] for row in predictions if row["held_out"])
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, rows):
    relabelled = [
        row | {"lang": "other"} if crc32(b"%d" % row["doc_id"]) % 4 == 2 else row
        for row in rows
    ]
    before, after = (
        collect_tuples(
            queries.predicted_languages(
                spark, write_corpus(tmp_path / name, corpus_rows)
            )
        )
        for name, corpus_rows in {"before": rows, "after": relabelled}.items()
    )
    assert before == after


def test_predicts_from_full_text_and_filters_only_ambiguous_documents(spark, rows):
    rng = Random(10)
    model = train_language_model(create_corpus_df(spark, rows))
    mostly_south_text = (
        f"{generate_text(rng, 2000, 'north')} {generate_text(rng, 20_000, 'south')}"
    )
    north_text = generate_text(rng, 200, "north")
    south_text = generate_text(rng, 200, "south")
    mixed_texts = [
        north_text[: 12 * step] + " " + south_text[12 * step :] for step in range(100)
    ]
    docs = create_corpus_df(
        spark, make_documents([mostly_south_text, "12 34", *mixed_texts])
    )

    predictions = collect_tuples(
        docs.select("doc_id", model.predict().alias("v")), "doc_id", "v.*"
    )
    assert [row[1] for row in predictions[:3]] == ["south", "und", "south"]
    ambiguous_ids = [doc_id for doc_id, *_, ambiguous in predictions if ambiguous]
    assert len(ambiguous_ids) > 1 and all(
        25 < doc_id < 65 for doc_id in ambiguous_ids[1:]
    )
    identified_ids = {
        doc_id for (doc_id,) in collect_tuples(filter_identified(docs, model), "doc_id")
    }
    assert identified_ids == set(range(len(predictions))) - set(ambiguous_ids)


def test_bounded_sample_caps_large_strata_and_preserves_small_strata(spark):
    df = spark.range(5000).selectExpr("id", "least(id div 7, 1) AS stratum")
    sample_df = bounded_sample(df, "stratum", 200)
    assert collect_tuples(sample_df.groupBy("stratum").count()) == [(0, 7), (1, 100)]


def test_edge_case_documents_without_letters_are_undetermined(
    spark, odd_rows, odd_corpus_dir
):
    predictions = collect_tuples(queries.predicted_languages(spark, odd_corpus_dir))
    assert [row[0] for row in predictions if row[2] == "und"] == [None, 0, 1, 2, 3]
    assert len(predictions) == len(odd_rows) and all(
        0 <= row[3] <= 1 for row in predictions
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("north", ("north", 1.0))]
)
def test_predicts_with_zero_or_one_training_language(spark, lang, expected):
    docs = create_corpus_df(spark, [make_document(1, "some text", lang=lang)])
    predictions_df = docs.select(train_language_model(docs).predict().alias("v"))
    assert collect_tuples(predictions_df, "v.lang_pred", "v.score") == [expected]

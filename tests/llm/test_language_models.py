"""Test unigram scores against a Python reference, and context mixing on held-out texts."""

from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import create_corpus_df, make_documents, generate_text, words_of
from tests.support import assert_same_rows, collect_dicts, collect_tuples
from vacanta.llm import queries
from vacanta.llm.context_mixing import train_context_model
from vacanta.llm.unigram import count_tokens, with_unigram_score


def unigram_scores(train_texts, texts):
    def tokenize(text):
        return [word.encode().lower() for word in words_of(text)] + [None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    for tokens in map(tokenize, texts):
        yield {
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
            ),
        }


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(16)
    docs = create_corpus_df(
        spark, make_documents(generate_text(rng, 200) for _ in range(100))
    )
    return train_context_model(docs, table_bits=18)


def bits_per_byte(spark, model, texts):
    scored_df = create_corpus_df(spark, make_documents(texts)).select(
        "doc_id", model.score()["bits_per_byte"]
    )
    return [bits for _, bits in collect_tuples(scored_df)]


@pytest.mark.parametrize("frequent", [0, 10])
def test_unigram_scores_match_reference_regardless_of_broadcast_size(spark, frequent):
    rng = Random(17)
    texts = [
        None,
        "É é A a",
        *(generate_text(rng, num_words).title() for num_words in range(60)),
    ]
    docs = create_corpus_df(spark, make_documents(texts))
    counts = count_tokens(docs.filter("doc_id < 40"))
    scored_df = with_unigram_score(docs.select("text"), counts, frequent)
    assert_same_rows(collect_dicts(scored_df), list(unigram_scores(texts[:40], texts)))


def test_scores_every_edge_case_document(spark, odd_rows, odd_corpus_dir):
    doc_ids = [row["doc_id"] for row in odd_rows]
    held_out_mask = [
        doc_id is not None and crc32(b"%d" % doc_id) % 7 == 2 for doc_id in doc_ids
    ]
    texts = [row["text"] for row in odd_rows]
    base_scores = unigram_scores(
        [text for text, is_held_out in zip(texts, held_out_mask) if not is_held_out],
        texts,
    )
    expected = [
        {"doc_id": row["doc_id"], "held_out": is_held_out, **scores}
        for row, is_held_out, scores in zip(odd_rows, held_out_mask, base_scores)
    ]
    scored_df = queries.language_model_scores(spark, odd_corpus_dir)
    valid_df = scored_df.filter("score < 0 AND bits_per_byte < 20")
    assert_same_rows(collect_dicts(valid_df.drop("score", "bits_per_byte")), expected)


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b"", b"vor", b"skul ei", b"never seen"):
        probabilities = model.next_byte(context)
        assert (
            probabilities.sum() == pytest.approx(1, abs=1e-4)
            and probabilities.min() > 0
        )
    assert model.next_byte(b"skul ei")[ord("m")] > 0.95


def test_in_domain_text_has_lower_bits_per_byte_than_shuffled_or_foreign_text(
    spark, model
):
    rng = Random(18)
    unseen_text = generate_text(rng, 300)
    texts = [
        unseen_text,
        "".join(rng.sample(unseen_text, len(unseen_text))),
        generate_text(rng, 300, "south"),
    ]
    in_domain_bpb, shuffled_bpb, foreign_bpb = bits_per_byte(spark, model, texts)
    assert in_domain_bpb < 1.7 and 2 * in_domain_bpb < min(shuffled_bpb, foreign_bpb)


def test_mixer_adapts_within_document_and_resets_between_documents(spark, model):
    foreign_text = generate_text(Random(19), 50, "south")
    first_bpb, repeated_bpb, last_bpb = bits_per_byte(
        spark, model, [foreign_text, f"{foreign_text} " * 40, foreign_text]
    )
    assert repeated_bpb < 0.9 * first_bpb and last_bpb == first_bpb


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = train_context_model(create_corpus_df(spark, []), table_bits=8)
    assert np.allclose(bits_per_byte(spark, untrained_model, [None, "any text"]), 8)

"""Tests for repeated passage removal against a brute-force reference implementation."""

import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_documents,
    generate_text,
    words_of,
    write_corpus,
)
from tests.support import get_physical_plan, collect_dicts, collect_tuples
from vacanta.llm.passages import (
    PassageUnit,
    _find_duplicate_units,
    remove_repeated_passages,
)
from vacanta.llm.queries import passages_deduplicated
from vacanta.operators.joins import BROADCAST_LIMIT_SETTING
from vacanta.session import overridden
from vacanta.sources.tables import table_path

UNIT_DELIMITERS = {
    PassageUnit.PARAGRAPH: r"\n\s*\n",
    PassageUnit.LINE: r"\n",
    PassageUnit.CLAUSE: r"\n|[.,;:!?]\s",
}


def expected_removed_offsets(texts, unit, min_chars):
    """For each text, yield the offsets covered by repeated unit sequences that meet min_chars."""
    seen = set()
    for text in texts:
        words = list(re.finditer(r"\S+\s*", text))
        ends = [
            word.end()
            for word in words[:-1]
            if re.search(UNIT_DELIMITERS[unit], word[0])
        ]
        boundaries = [words[0].start(), *ends, len(text)] if words else []
        offsets = set()
        for i, start in enumerate(boundaries):
            passage = ()
            for previous, end in pairwise(boundaries[i:]):
                passage += (" ".join(words_of(text[previous:end].lower())),)
                if (
                    passage in seen
                    and len("".join(passage).replace(" ", "")) >= min_chars
                ):
                    offsets.update(range(start, end))
                seen.add(passage)
        yield offsets


@pytest.mark.parametrize(
    ("unit", "min_chars"),
    [(PassageUnit.LINE, 1), (PassageUnit.PARAGRAPH, 1), (PassageUnit.CLAUSE, 12)],
)
def test_removes_all_but_first_occurrence(spark, unit, min_chars):
    rng = Random(5)
    clauses = ["Один два,", "один  ДВА,", "🐍 three four.", "five;", "six seven eight!"]
    parts = [
        separator + clause for separator in (" ", "\n", "\r\n \n") for clause in clauses
    ]
    texts = ["".join(rng.choices(parts, k=i % 9)) for i in range(60)]
    result = collect_dicts(
        remove_repeated_passages(
            create_corpus_df(spark, make_documents(texts)), unit, min_chars
        )
    )
    result.sort(key=lambda row: row["doc_id"])
    expected = expected_removed_offsets(texts, unit, min_chars)
    for row, text, offsets in zip(result, texts, expected, strict=True):
        spans = [range(span["start"], span["end"]) for span in row["removed_spans"]]
        assert [i for span in spans for i in span] == sorted(offsets)
        assert row["text"] == "".join(
            char for i, char in enumerate(text) if i not in offsets
        )
        assert row["removed_chars"] == len(offsets)


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_duplicate_detection_sorts_once_and_is_independent_of_block_size(
    spark, monkeypatch, block
):
    monkeypatch.setattr("vacanta.llm.passages._UNITS_PER_BLOCK", block)
    digests_by_document = {
        (3, 1): [7, 8, 9],
        (None, 5): [8, 6, 6],
        (3, -1): [9, 5],
        (-2, 0): [7],
        (4, 0): [],
    }
    rows = [
        (document, digests, [*range(len(digests))], [*range(1, len(digests) + 1)])
        for document, digests in digests_by_document.items()
    ]
    array_fields = "digest array<long>, start array<int>, end array<int>"
    units_df = spark.createDataFrame(
        rows * 2, f"document struct<doc_id: long, hash: long>, {array_fields}"
    )
    duplicates_df = _find_duplicate_units(units_df.coalesce(1))
    assert get_physical_plan(duplicates_df).count("Sort [") == 1
    actual = set(collect_tuples(duplicates_df, "document.*", "start", "end"))
    assert actual == {(None, 5, 2, 3), (3, 1, 0, 1), (3, 1, 1, 2), (3, 1, 2, 3)}


def test_removes_embedded_passage_and_preserves_unique_texts(spark):
    rng = Random(6)
    passage = generate_text(rng, 60)
    texts = [
        f"{generate_text(rng, 30)} {passage * (i % 2)} {generate_text(rng, 30)}"
        for i in range(40)
    ]
    result_df = remove_repeated_passages(
        create_corpus_df(spark, make_documents(texts)), PassageUnit.CLAUSE, 100
    )
    removed_chars = dict(
        collect_tuples(result_df.filter("removed_chars > 0"), "doc_id", "removed_chars")
    )
    assert list(removed_chars) == list(range(3, 40, 2))
    assert all(
        len(passage) / 2 < count <= len(passage) + 1 for count in removed_chars.values()
    )


def test_fully_removes_repeated_mid_clause_passages_short_lines_and_short_documents(
    spark, tmp_path
):
    words = [f"word{i}" + "," * (i in (20, 28)) for i in range(50)]
    passage = " ".join(words)
    shorter_passage = " ".join(words[:49])
    cases = [
        (f"one {passage} two\nShort line.", f"one {passage} two\nShort line."),
        (f"three {passage} four", "three four"),
        (f"five {shorter_passage} six", f"five {shorter_passage} six"),
        ("seven\nshort  line.\neight. Short line.", "seven\neight. Short line."),
        ("A tiny text", "A tiny text"),
        ("A tiny text", ""),
    ]
    texts, expected = zip(*cases)
    result_df = passages_deduplicated(
        spark, write_corpus(tmp_path, make_documents(texts))
    )
    assert collect_tuples(result_df, "doc_id", "text") == list(enumerate(expected))


@pytest.mark.parametrize("window", [1, 9])
def test_removes_only_repeated_ngrams_with_broadcast_disabled(spark, window):
    rng = Random(7)
    texts = ["again " * (window + 1), "tick tock " * window]
    texts += [
        "".join(rng.choices(["Да ", "да,\n", "ДА  ", "🐍 "], k=n % 40))
        for n in range(120)
    ]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        words, removed_indices = re.findall(r"\S+\s*", text), set()
        for i in range(len(words) - window + 1):
            ngram = tuple(word.strip().lower() for word in words[i : i + window])
            if ngram in seen:
                removed_indices.update(range(i, i + window))
            seen.add(ngram)
        expected.append(
            (
                doc_id,
                "".join(w for i, w in enumerate(words) if i not in removed_indices),
            )
        )

    rows = make_documents(texts)
    docs_df = create_corpus_df(spark, [*rows, rows[-1]])
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        result_df = remove_repeated_passages(docs_df, min_chars=1000, window=window)
    assert collect_tuples(result_df, "doc_id", "text") == sorted(
        [*expected, (len(rows) - 1, "")]
    )


def test_deduplicates_common_line_across_partitions_and_batches(spark):
    rows = make_documents(f"common line\nown line {i}" for i in range(50))
    docs_df = create_corpus_df(spark, [*rows, rows[0], rows[0]]).repartition(5)
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.execution.arrow.maxBytesPerBatch": "128",
    }
    with overridden(spark, small_batch_conf):
        actual = collect_tuples(remove_repeated_passages(docs_df), "doc_id", "text")
    other_rows = [(i, f"own line {i}") for i in range(1, 50)]
    assert actual == [(0, ""), (0, ""), (0, rows[0]["text"]), *other_rows]


def test_preserves_rows_and_columns_of_edge_case_documents(
    spark, odd_rows, odd_corpus_dir
):
    docs_df = spark.read.parquet(table_path(odd_corpus_dir, "documents"))
    result = collect_dicts(remove_repeated_passages(docs_df, PassageUnit.CLAUSE, 100))
    shortened = Counter(
        (row["doc_id"], row["text"]) for row in result if row["removed_spans"]
    )
    first_half = odd_rows[10]["text"].partition("\n\n")[0] + "\n\n"
    assert shortened == {(7, ""): 1, (10, first_half): 1, (20, ""): 2}

    unchanged = Counter((row["doc_id"], row["text"]) for row in result) - shortened
    assert unchanged <= Counter((row["doc_id"], row["text"]) for row in odd_rows)
    assert len(result) == len(odd_rows)
    assert all(
        row[name] == f"my {name}" for row in result for name in CONFLICTING_COLUMNS
    )

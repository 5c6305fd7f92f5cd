"""Tests for array-based text utilities and prefix sums."""

import os
from collections import Counter
from itertools import accumulate, pairwise
from subprocess import check_output

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import create_corpus_df, make_documents, words_of
from tests.support import collect_tuples
from vacanta.llm.prefix_sums import with_row_index, with_prefix_sum
from vacanta.llm.texts import (
    chunks,
    count_keys,
    hash_strings,
    map_partitions,
    split_words,
)
from vacanta.session import overridden

TEXTS = st.lists(st.text("ab \t\n\v\u00a0\x1cé🐍", max_size=20), min_size=1, max_size=6)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_window_hashes_match_iff_words_match(texts, width):
    words = split_words(pa.array(["left out", *texts])[1:])
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    assert [decoded_words[start:end] for start, end in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )

    expected = [
        tuple(doc_words[start : start + width])
        for doc_words in filter(None, map(words_of, texts))
        for start in range(max(len(doc_words) - width + 1, 1))
    ]
    _, hashes = words.windows(width)
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_chunks_are_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["abc", "de", "x" * 50, "", "fghij", "k"]})
    assert [len(chunk) for chunk in chunks([batch, batch[:0]], max_bytes=5)] == [
        2,
        1,
        2,
        1,
    ]


def test_key_counts_are_independent_of_flush_frequency(spark):
    texts = ["a", "b", "a", None, ""] * 3000
    counts_df = count_keys(
        create_corpus_df(spark, make_documents(texts)), hash_strings, "key", held=1
    )
    assert Counter(count for _, count in collect_tuples(counts_df)) == {
        3000: 1,
        6000: 2,
    }


def test_worker_releases_memory_after_task(spark):
    def get_rss_mb(pid):
        return int(check_output(["ps", "-o", "rss=", "-p", str(pid)])) // 1024

    def allocate_memory(batches):
        arrays = [pa.repeat(1, 2**17) for batch in batches for _ in range(len(batch))]
        yield {
            "worker": [os.getpid()],
            "busy_mb": [get_rss_mb(os.getpid())],
            "mb": [len(arrays)],
        }

    df = spark.range(200, numPartitions=1)
    [task] = map_partitions(
        df, allocate_memory, "worker long, busy_mb long, mb long"
    ).collect()
    assert task.busy_mb - get_rss_mb(task.worker) > 0.75 * task.mb


def test_prefix_sums_carry_across_ranges_of_skewed_group(spark):
    group = F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("group")
    df = spark.range(3000).select(group, F.xxhash64("id").alias("key"), "id")
    result = collect_tuples(
        with_prefix_sum(df, "group", ["key"], F.col("id"), "before")
    )
    for group in (None, *range(7)):
        weights, prefix_sums = zip(*[row[2:] for row in result if row[0] == group])
        assert list(prefix_sums) == list(accumulate(weights[:-1], initial=0))


def test_row_index_is_contiguous_across_partitions(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = with_row_index(spark.range(100), [F.desc("id")], "position")
    assert collect_tuples(indexed_df) == [(i, 99 - i) for i in range(100)]

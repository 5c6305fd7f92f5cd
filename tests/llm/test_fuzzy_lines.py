"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random
from string import ascii_letters

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    jaccard,
    make_documents,
    generate_text,
    find_component_roots,
)
from tests.support import create_df, get_physical_plan, collect_dicts, collect_tuples
from vacanta.llm.fuzzy_lines import (
    LineSimilarity,
    _compare_with_pivots,
    _select_pivots,
    _find_shared_buckets,
    _compute_signatures,
    remove_similar_lines,
)
from vacanta.operators.joins import BROADCAST_LIMIT_SETTING
from vacanta.scratch import ScratchSpace
from vacanta.session import overridden
from vacanta.sources.tables import table_path


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def replace_random_char(rng, line):
    index = rng.randrange(len(line))
    return line[:index] + rng.choice("XYZ") + line[index + 1 :]


def count_shuffle_records(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffle_records(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffle_records(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_records = sum(
        count_shuffle_records(children.apply(i)) for i in range(children.size())
    )
    return child_records + (metric.get().value() if metric.isDefined() else 0)


# Narrow bands produce large buckets with lines that the pivot comparison alone cannot resolve.
@pytest.mark.parametrize(
    "similarity", [LineSimilarity(), LineSimilarity(bands=16, rows=2)]
)
def test_keeps_first_line_per_component_with_broadcast_disabled(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr("vacanta.llm.fuzzy_lines._LINES_PER_PART", 4)
    rng, lines = Random(3), ["ab", "ab", "ab ", "abc", ""]
    for lang in ("north", "south", "east") * 2:
        variants = [generate_text(rng, rng.randrange(20, 40), lang)]
        for _ in range(25):
            variants.append(
                replace_random_char(rng, replace_random_char(rng, rng.choice(variants)))
            )
        lines += rng.choices(variants, k=30)
    rng.shuffle(lines)

    shingle_sets = {i: shingles(line.strip()) for i, line in enumerate(lines) if line}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    duplicate_indices = {
        i for i, root in find_component_roots(shingle_sets, edges).items() if i != root
    }
    line_ranges = [range(start, start + 5) for start in range(0, len(lines), 5)]
    expected = [
        (
            doc_id,
            "\n".join(lines[i] for i in line_range if i not in duplicate_indices),
            [i - line_range.start for i in line_range if i in duplicate_indices],
        )
        for doc_id, line_range in enumerate(line_ranges)
    ]

    docs = create_corpus_df(
        spark,
        make_documents(
            "\n".join(lines[i] for i in line_range) for line_range in line_ranges
        ),
    )
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        result = remove_similar_lines(docs, similarity)
    assert collect_tuples(result, "doc_id", "text", "removed_lines") == expected
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result)
    )


def test_default_bands_have_high_recall_and_no_false_positives_near_threshold(spark):
    rng = Random(4)
    originals = [
        generate_text(rng, 30)[: rng.randrange(16, 110)].strip() for _ in range(1500)
    ]
    pairs = [(line, replace_random_char(rng, line)) for line in originals]
    expected_ids = {
        i for i, pair in enumerate(pairs) if jaccard(*map(shingles, pair)) >= 0.8
    }
    result = remove_similar_lines(
        create_corpus_df(spark, make_documents(map("\n".join, pairs)))
    )
    actual_ids = {
        doc_id
        for doc_id, removed in collect_tuples(result, "doc_id", "removed_lines")
        if removed
    }
    assert (
        actual_ids <= expected_ids and len(actual_ids) >= 0.98 * len(expected_ids) > 500
    )


def test_recall_at_threshold_is_high_for_short_and_long_lines(spark):
    rng = Random(5)
    lengths = [(11, 12), (15, 17), (87, 107)]
    texts = []
    for prefix_length, line_length in lengths * 2000:
        line = "".join(rng.choices(ascii_letters, k=line_length))
        assert jaccard(shingles(line), shingles(line[:prefix_length])) == 0.8
        texts.append(f"{line}\n{line[:prefix_length]}")
    result = collect_tuples(
        remove_similar_lines(create_corpus_df(spark, make_documents(texts))),
        "doc_id",
        "removed_lines",
    )
    false_negatives = Counter(
        lengths[doc_id % 3] for doc_id, removed in result if removed != [1]
    )
    assert (
        len(result) == len(texts) and false_negatives.total() <= len(texts) / 1000
    ), false_negatives


@pytest.mark.parametrize("bands", [16, 20])
def test_signatures_use_filtered_aggregates_and_depend_only_on_shingle_set(
    spark, bands
):
    # Each line is a rotation of one string, doubled, so the same shingles land in different strides.
    base_text = "".join(Random(7).choices(ascii_letters, k=70))
    rows = [(shift, (base_text[shift:] + base_text[:shift]) * 2) for shift in range(20)]
    signatures_df = _compute_signatures(
        create_df(spark, rows, "line", "content"), LineSimilarity(bands=bands)
    )
    assert "FILTER (WHERE" in get_physical_plan(signatures_df)
    (buckets,) = {tuple(row["buckets"]) for row in collect_dicts(signatures_df)}
    assert len(set(buckets)) == bands


def test_partial_and_final_signature_aggregates_fit_jit_method_size_limit(
    spark, capsys
):
    lines_df = create_df(spark, [(1, "a line of a few words")], "line", "content")
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        _compute_signatures(lines_df.repartition(2), LineSimilarity()).explain(
            "codegen"
        )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert len(method_sizes) >= 2 and max(map(int, method_sizes)) <= 8000, method_sizes


def test_select_pivots_deduplicates_only_small_identical_buckets(spark):
    rng = Random(8)
    line_ids = [rng.getrandbits(63) for _ in range(40)]
    buckets = [
        line_ids[:3],
        line_ids[:3],
        line_ids[:2],
        line_ids[:2],
        line_ids[1:4],
        line_ids,
        line_ids,
    ]
    rows = [(bucket, line, 1) for bucket, lines in enumerate(buckets) for line in lines]
    pivots = collect_dicts(
        _select_pivots(create_df(spark, rows, "bucket", "line", "copies"))
    )
    assert sorted(row["bucket"] for row in pivots) == [0, 2, 4, 5, 6]
    assert all(row["pivot"] in buckets[row["bucket"]] for row in pivots)
    assert all(row["lines"] == len(buckets[row["bucket"]]) for row in pivots)


def test_dissimilar_lines_are_not_shuffled_per_band(spark, monkeypatch):
    shuffle_counts = []
    original_table = ScratchSpace.table

    def table_spy(scratch, df, purpose):
        df.collect()
        shuffle_counts.append(
            count_shuffle_records(df._jdf.queryExecution().executedPlan())
        )
        return original_table(scratch, df, purpose)

    monkeypatch.setattr(ScratchSpace, "table", table_spy)
    rng = Random(10)
    lines = ["".join(rng.choices(ascii_letters, k=60)) for _ in range(1000)]
    result = remove_similar_lines(create_corpus_df(spark, make_documents(lines)))
    assert collect_tuples(result, "doc_id", "text") == list(enumerate(lines))
    assert len(lines) <= sum(shuffle_counts) < 2 * len(lines)


def test_finds_all_shared_buckets_for_probed_and_unprobed_lines(spark):
    # The four bands contain one large bucket, pairs, triples and singletons, respectively.
    rows = [
        (line, 1, -1, -2 - line // 2, line // 3, 1000 + line) for line in range(601)
    ]
    bucket_sizes = Counter(bucket for row in rows for bucket in row[2:])
    expected = sorted(
        (bucket, row[0])
        for row in rows
        for bucket in row[2:]
        if bucket_sizes[bucket] > 1
    )
    signatures_df = create_df(
        spark, rows, "line", "copies", *[f"band_{band}" for band in range(4)]
    )
    with ScratchSpace() as scratch:
        assert (
            sorted(
                collect_tuples(
                    _find_shared_buckets(signatures_df, scratch), "bucket", "line"
                )
            )
            == expected
        )


def test_pivot_comparisons_count_each_distinct_shingle_once(spark):
    lines = [
        "abcdefghij" * 3,
        "abcdefghij" * 2,
        "abcdefghij" * 3 + "k",
        "abcdefghi",
        "z" * 20,
        "a",
    ]
    pairs = [(a, b) for a in range(len(lines)) for b in range(len(lines)) if a != b]
    candidates_df = create_df(
        spark, [(a, b, 3) for a, b in pairs], "line", "pivot", "lines"
    )
    lines_df = create_df(spark, list(enumerate(lines)), "line", "content")
    actual = {
        (row["line"], row["pivot"]): (row["size"], len(row["changes"]), row["is_near"])
        for row in collect_dicts(
            _compare_with_pivots(candidates_df, lines_df, LineSimilarity())
        )
    }
    shingle_sets = list(map(shingles, lines))
    assert actual == {
        (a, b): (
            len(shingle_sets[a]),
            len(shingle_sets[a] ^ shingle_sets[b]),
            jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8,
        )
        for a, b in pairs
    }


def test_deduplicates_lines_with_invalid_utf8(spark):
    # The invalid bytes are synthetic test data.
    line = generate_text(Random(9), 30).encode() + b" \xff\xed\xa0\x80 end"
    raw_df = spark.createDataFrame(
        [(1, line), (2, line + b"s")], "doc_id long, text binary"
    )
    result = remove_similar_lines(
        raw_df.withColumn("text", raw_df["text"].cast("string"))
    )
    assert collect_tuples(result, "doc_id", "removed_lines") == [(1, []), (2, [0])]


def test_preserves_rows_and_columns_of_edge_case_documents(
    spark, odd_rows, odd_corpus_dir
):
    docs = spark.read.parquet(table_path(odd_corpus_dir, "documents"))
    result = collect_dicts(remove_similar_lines(docs))
    removal_counts = Counter(
        (row["doc_id"], line_index)
        for row in result
        for line_index in row["removed_lines"]
    )
    assert removal_counts == {(7, 0): 1, (10, 2): 1, (20, 0): 2}

    unchanged_docs = Counter(
        (row["doc_id"], row["text"]) for row in result if not row["removed_lines"]
    )
    assert unchanged_docs <= Counter((row["doc_id"], row["text"]) for row in odd_rows)
    assert len(result) == len(odd_rows)
    passthrough_columns = set(CONFLICTING_COLUMNS) - {"removed_lines"}
    assert all(
        row[name] == f"my {name}" for row in result for name in passthrough_columns
    )

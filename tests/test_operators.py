"""Test the generic operators against brute-force reference implementations."""

from collections import Counter
from datetime import timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    day,
    create_df,
    utc_timestamp,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)
from vacanta import scratch
from vacanta.operators import joins
from vacanta.operators.calendar import forward_fill, fill_missing_days
from vacanta.operators.components import build_edges_by_key, with_component
from vacanta.operators.itemsets import find_frequent_itemsets
from vacanta.operators.pagerank import pagerank
from vacanta.operators.quantiles import exact_quantiles
from vacanta.operators.range_max import with_range_max
from vacanta.operators.ranking import most_frequent_per_group
from vacanta.operators.similarity import find_similar_sets
from vacanta.session import overridden


def test_exact_quantiles_match_numpy_across_distributions(spark):
    rng = Random(0)
    groups = {
        "one": [7.0],
        "two": [1.0, 1e9],
        "ties": [5.0] * 300 + [1.0, 9.0],
        "one bucket": [1000 + step * 1e-9 for step in range(200)],
        "extremes": [-1e308, -1.0, -5e-324, 0.0, 5e-324, 1e308],
        None: [rng.gauss(0, 100) for _ in range(1001)],
    }
    rows = [(key, value, rng.randint(1, 3)) for key in groups for value in groups[key]]
    quantiles = {f"q{i}": p for i, p in enumerate([0, 0.1, 0.5, 0.95, 1])}
    values_df = create_df(
        spark, [*rows, ("no values", None, 1)], "key", "value", "weight"
    )
    result = collect_dicts(
        exact_quantiles(values_df, ["key"], "value", quantiles, "weight", count_as="n")
    )

    assert {row["key"] for row in result} == set(groups)
    for row in result:
        expanded_values = [
            v for key, v, weight in rows if key == row["key"] for _ in range(weight)
        ]
        expected = np.quantile(expanded_values, list(quantiles.values()))
        assert row["n"] == len(expanded_values)
        assert [row[name] for name in quantiles] == pytest.approx(expected, rel=1e-14)


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    chain = [(f"c{i + offset:04}", f"link{i}") for i in range(600) for offset in (0, 1)]
    star = [(f"s{i}", "hub") for i in range(2000)]
    node_keys_df = create_df(
        spark, [*chain, *star, ("alone", "own"), ("alone", "own")], "node", "key"
    )
    edges_df = build_edges_by_key(node_keys_df, "node", "key")
    assert edges_df.count() == 600 + 1999

    assignments = collect_tuples(
        with_component(node_keys_df.select("node").distinct(), "node", edges_df)
    )
    component_sizes = Counter((node[0], component) for node, component in assignments)
    assert sorted(component_sizes.values()) == [1, 601, 2000]
    assert len({component for _, component in component_sizes}) == 3


def test_connected_components_of_random_graph(spark):
    rng = Random(1)
    edges = [tuple(rng.sample(range(400), 2)) for _ in range(260)]
    component_by_node = {node: {node} for node in range(400)}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    assignments_df = with_component(
        spark.range(400), "id", create_df(spark, edges, "a", "b")
    )
    actual = (
        assignments_df.groupBy("component")
        .agg(F.collect_set("id").alias("ids"))
        .collect()
    )
    assert {frozenset(row.ids) for row in actual} == set(
        map(frozenset, component_by_node.values())
    )


def test_pagerank_matches_power_iteration(spark):
    rng = Random(2)
    edges = [
        (a, b, rng.randint(1, 9))
        for a, b in combinations(range(12), 2)
        if a == 0 or b % 3
    ]
    weights = np.zeros((12, 12))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.full(12, 1 / 12)
    for _ in range(7):
        expected = 0.2 / 12 + 0.8 * weights @ (expected / weights.sum(axis=0))

    scores_df = pagerank(
        create_df(spark, edges, "a", "b", "weight"), iterations=7, damping=0.8
    )
    assert [
        score for _, score in collect_tuples(scores_df, "node", "score")
    ] == pytest.approx(expected)


@pytest.mark.parametrize("min_count", [1, 12])
def test_frequent_itemsets_match_brute_force_enumeration(spark, min_count):
    rng = Random(3)
    baskets = [
        (sorted(rng.sample("abcdefghij", rng.randint(1, 8))), rng.randint(1, 3))
        for _ in range(40)
    ]
    counts = Counter()
    for items, weight in baskets:
        for size in (2, 3, 4):
            counts.update(dict.fromkeys(combinations(items, size), weight))

    itemsets_df = find_frequent_itemsets(
        create_df(spark, baskets, "items", "weight"), min_count, range(2, 5)
    )
    assert collect_tuples(itemsets_df) == sorted(
        (list(s), n) for s, n in counts.items() if n >= min_count
    )


@pytest.mark.parametrize("threshold", [0.7, 0.75, 0.9])
def test_similarity_search_has_high_recall_and_no_false_positives(spark, threshold):
    rng, word_sets = Random(4), {}
    vocabulary = [f"w{i}" for i in range(60)]
    for i in range(0, 600, 2):
        group, words = rng.choice("aab"), rng.sample(vocabulary, rng.randrange(30))
        edited_words = words[rng.randrange(5) :] + rng.sample(
            vocabulary, rng.randrange(4)
        )
        word_sets[group, i], word_sets[group, i + 1] = set(words), set(edited_words)

    def jaccard(a, b):
        return len(word_sets[a] & word_sets[b]) / max(
            len(word_sets[a] | word_sets[b]), 1
        )

    def has_match(a):
        return any(
            a != b and a[0] == b[0] and jaccard(a, b) >= threshold for b in word_sets
        )

    rows = [(*key, list(words)) for key, words in word_sets.items()]
    matches = collect_tuples(
        find_similar_sets(create_df(spark, rows, "group", "name", "words"), threshold)
    )
    assert (
        len({row[:2] for row in matches})
        == len(matches)
        >= 0.98 * sum(map(has_match, word_sets))
    )
    for group, name, match_name, similarity in matches:
        assert (
            name != match_name
            and similarity == jaccard((group, name), (group, match_name)) >= threshold
        )


def test_similarity_search_maintains_recall_with_many_long_sets_and_variants(spark):
    rng = Random(6)
    vocabulary = [f"w{i}" for i in range(60)]
    word_sets = [["senior", "data", "engineer"]]
    for i in range(1000):
        # Each pair is exactly at the threshold, and each variant matches only the base title.
        words = rng.sample(vocabulary, 16)
        word_sets += [words[:14], words[2:], [*word_sets[0], f"team{i}"]]
    rows = [("one employer", name, words) for name, words in enumerate(word_sets)]
    matches_df = find_similar_sets(
        create_df(spark, rows, "group", "name", "words"), 0.75
    )
    assert matches_df.count() >= 0.98 * len(word_sets)


@pytest.mark.parametrize(("stock", "own"), [(11, 2), (17, 3)])
def test_similarity_search_finds_all_templated_pairs_despite_bucket_collisions(
    spark, monkeypatch, stock, own
):
    monkeypatch.setattr("vacanta.operators.similarity._SETS_PER_PART", 1)
    template = [f"stock{i}" for i in range(stock)]
    # Each pair is exactly at the threshold. Other sets fall below it but hash to the same buckets.
    rows = [
        (
            "employer",
            name,
            [*template, f"pair{name // 2}", *(f"{name}-{n}" for n in range(own))],
        )
        for name in range(2001)
    ]
    matches = collect_tuples(
        find_similar_sets(create_df(spark, rows, "group", "name", "words"), 0.75)
    )
    assert len(matches) == 2000
    assert matches == [("employer", name, name ^ 1, 0.75) for name in range(2000)]


def test_similarity_search_never_broadcasts_without_size_check(spark, monkeypatch):
    plans, original_write = [], scratch._written

    def capture_plan_and_write(df, folder):
        plans.append(get_physical_plan(df))
        return original_write(df, folder)

    monkeypatch.setattr(scratch, "_written", capture_plan_and_write)
    rows = [("employer", name, list(name)) for name in ("abc", "abcd", "xyz")]
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        joins.BROADCAST_LIMIT_SETTING: "0",
    }
    with overridden(spark, broadcast_conf):
        matches = collect_tuples(
            find_similar_sets(create_df(spark, rows, "group", "name", "words"), 0.75)
        )
    assert matches == [
        ("employer", "abc", "abcd", 0.75),
        ("employer", "abcd", "abc", 0.75),
    ]
    assert plans and not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("minutes", [1, 3])
def test_range_max_matches_range_join(spark, minutes):
    rng = Random(5)

    def sample_timestamp():
        return utc_timestamp(
            seconds=20 * rng.randrange(150), microseconds=rng.randint(-1, 1)
        )

    probes = [(rng.choice("abc"), sample_timestamp()) for _ in range(400)]
    events = [(rng.choice("ab"), sample_timestamp(), value) for value in range(70)]

    def get_expected_max(key, timestamp):
        tolerance = timedelta(minutes=minutes)
        return max(
            (v for k, t, v in events if k == key and abs(t - timestamp) <= tolerance),
            default=None,
        )

    result_df = with_range_max(
        create_df(spark, probes, "k", "t"),
        create_df(spark, events, "k", "t", "v"),
        "k",
        "t",
        "v",
        minutes,
    )
    assert collect_tuples(result_df) == [
        (*probe, get_expected_max(*probe)) for probe in sorted(probes)
    ]


def test_most_frequent_breaks_ties_by_code_point(spark):
    items = ["b", "b", "😀", "\uffee", "a", None, None, None]
    df = create_df(spark, [("g", item) for item in items], "key", "item")
    assert collect_tuples(most_frequent_per_group(df, ["key"], "item", 3, "top")) == [
        ("g", ["b", "a", "\uffee"])
    ]


def test_calendar_gaps_are_filled(spark):
    daily_df = create_df(
        spark, [("a", day(1)), ("a", day(3)), ("b", day(4))], "key", "day"
    )
    assert [key for _, key in collect_tuples(fill_missing_days(daily_df, "day"))] == [
        "a",
        None,
        "a",
        "b",
    ]
    assert collect_tuples(forward_fill(daily_df, ["key"], "day", "on")) == [
        ("a", day(1), day(1)),
        ("a", day(1), day(2)),
        ("a", day(3), day(3)),
        ("a", day(3), day(4)),
        ("b", day(4), day(4)),
    ]


@pytest.mark.parametrize("max_bytes", [0, 1000])
def test_prefilter_by_batch_keys_preserves_join_result(spark, max_bytes):
    batch_df = spark.range(8, 12)
    with overridden(spark, {joins.BROADCAST_LIMIT_SETTING: str(max_bytes)}):
        prefiltered_df = joins.prefilter_by_batch_keys(
            spark.range(10), batch_df, ["id"]
        )
    assert collect_tuples(batch_df.join(prefiltered_df, "id", "left_anti")) == [
        (10,),
        (11,),
    ]

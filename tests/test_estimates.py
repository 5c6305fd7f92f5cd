"""Validate approximate query results against exact counts and brute-force references."""

import re
from collections import defaultdict
from math import ceil, floor
from pathlib import Path
from random import Random

import pytest

from tests.builders import job
from tests.support import collect_dicts, run_sql, table, collect_tuples
from vacanta.plans import intake, skill_aliases
from vacanta.queries import analytics, postings
from vacanta.queries.sql import statement


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    raw_rows = run_sql("FROM raw_postings", data_dir).to_pylist()
    estimates = collect_dicts(postings.approx_distinct_postings(spark, data_dir))
    assert len(estimates) == len(
        {(row["collector"], row["run_date"]) for row in raw_rows}
    )
    assert sum(row["raw_rows"] for row in estimates) == len(raw_rows)

    metric_windows = {
        "postings_day": ("external_id", 1),
        "postings_7d": ("external_id", 7),
        "postings_total": ("external_id", 10_000),
        "employers_7d": ("company", 7),
    }
    for run in estimates:
        collector_rows = [
            row for row in raw_rows if row["collector"] == run["collector"]
        ]
        for metric, (column, days) in metric_windows.items():
            values = {
                r[column]
                for r in collector_rows
                if 0 <= (run["run_date"] - r["run_date"]).days < days
            }
            assert run[metric] == pytest.approx(len(values - {None}), rel=0.05, abs=2)


def test_distinct_counts_stay_accurate_at_high_cardinality(spark):
    raw_df = spark.range(900_000).selectExpr(
        "'board' AS collector",
        "DATE '2025-01-01' + int(id div 100000) AS run_date",
        "string(id div 2) AS external_id",
        "string(NULL) AS company",
    )
    last_run = collect_tuples(intake.approx_distinct_postings(raw_df))[-1]
    assert last_run[2:] == pytest.approx(
        (100_000, 50_000, 350_000, 450_000, 0), rel=0.05
    )


def test_quartile_rank_error_is_within_one_percent(spark, data_dir):
    exact = run_sql(
        f"""SELECT date_trunc('month', published_on)::DATE AS month, role_category,
                   list(salary ORDER BY salary) AS salaries
            FROM ({statement("labelled_jobs")})
            WHERE published_on IS NOT NULL AND salary IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    groups = {
        (row["month"], row["role_category"]): row["salaries"]
        for row in exact.to_pylist()
    }
    estimates = collect_tuples(analytics.approx_salary_trend(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(groups)
    for month, role, count, *quartiles in estimates:
        salaries = groups[month, role]
        assert count == len(salaries) and quartiles == sorted(quartiles)
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = max(floor((p - 0.01) * count), 1)
            max_rank = min(ceil((p + 0.01) * count) + 1, count)
            assert salaries[min_rank - 1] <= estimate <= salaries[max_rank - 1]


def test_reworded_titles_match_pairwise_jaccard_similarity(spark, data_dir):
    titles_by_company = defaultdict(dict)
    for row in run_sql(statement("clean_posting_text"), data_dir).to_pylist():
        if row["company"] and row["title"]:
            title = row["title"].lower()
            titles_by_company[row["company"].lower()][title] = set(
                re.findall(r"[^\W_]+", title)
            )
    expected = {
        (company, a, b): len(words[a] & words[b]) / len(words[a] | words[b])
        for company, words in titles_by_company.items()
        for a in words
        for b in words
        if a != b
        and words[a]
        and 4 * len(words[a] & words[b]) >= 3 * len(words[a] | words[b])
    }
    actual = collect_tuples(postings.reworded_titles(spark, data_dir))
    assert len({row[:2] for row in actual}) == len(actual)
    assert len(actual) >= 0.98 * len({match[:2] for match in expected})
    assert all(expected[row[:3]] == row[3] for row in actual)


def test_alias_discovery_excludes_cooccurring_and_unrelated_skills(spark):
    rng = Random(0)

    def sample_skills():
        if rng.random() < 0.4:
            return ["tableau", "sql", "presenting", None]
        platform_skills = [
            "docker",
            "linux",
            "aws",
            "helm",
            rng.choice(["kubernetes"] * 3 + ["kube"]),
        ]
        return rng.sample(platform_skills, 4)

    rows = [job(i, skills=sample_skills()) for i in range(400)] + [
        job(400, skills=None)
    ]
    proposals_df = skill_aliases.skill_alias_discovery(
        table(spark, "warehouse_jobs", rows)
    )
    assert collect_tuples(proposals_df, "alias", "skill", "jobs_together") == [
        ("kube", "kubernetes", 0)
    ]


@pytest.mark.parametrize(
    ("sample", "proven"), [("sf0.001", 0), ("sf0.01", 2), ("sf0.1", 3)]
)
def test_larger_samples_yield_more_aliases_without_false_positives(
    spark, sample_dir, sample, proven
):
    proposals_df = analytics.skill_alias_discovery(
        spark, str(Path(sample_dir).with_name(sample))
    )
    expected_aliases = [
        ("k8s", "kubernetes"),
        ("powerbi", "power bi"),
        ("pyspark", "spark"),
    ]
    assert collect_tuples(proposals_df, "alias", "skill") == expected_aliases[:proven]


def test_injected_aliases_are_proposed_unless_already_known(spark, sample_dir):
    new_aliases = {
        "docker": "dockr",
        "kafka": "kafka mq",
        "pytorch": "torch",
        "tableau": "tablo",
    }
    injected_aliases = new_aliases | {"tensorflow": "tf"}
    jobs = run_sql(
        "FROM warehouse_jobs", str(Path(sample_dir).with_name("sf0.1"))
    ).to_pylist()
    for row in Random(1).sample(jobs, len(jobs) // 4):
        row["skills"] = [
            injected_aliases.get(skill, skill) for skill in row["skills"] or []
        ]
    proposals_df = skill_aliases.skill_alias_discovery(
        table(spark, "warehouse_jobs", jobs)
    )
    actual = collect_tuples(
        proposals_df.filter(proposals_df.skill.isin(*injected_aliases)),
        "skill",
        "alias",
    )
    assert dict(actual) == new_aliases

"""Test the models for holdout accuracy, data leakage and edge-case handling."""

from collections import Counter, defaultdict
from datetime import date
from math import isfinite, log
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tests.builders import job
from tests.support import (
    day,
    create_df,
    utc_timestamp,
    collect_dicts,
    count_shuffled_rows,
    table,
    collect_tuples,
)
from vacanta.functions.dates import to_utc_date
from vacanta.models import classifiers, forecast, salary, segments
from vacanta.models.training import TRAIN, with_probabilities
from vacanta.operators.joins import BROADCAST_LIMIT_SETTING
from vacanta.queries import learning
from vacanta.session import overridden
from vacanta.sources.tables import read_table
from vacanta.vocabulary import DATA_ROLES, SENIORITIES

SPLIT_DATE = day(4)


def filter_by_fold(rows, fold):
    return [row for row in rows if row["fold"] == fold]


def replace_values_from_split(df, date_col, column_name, value):
    return df.withColumn(
        column_name, F.when(date_col < SPLIT_DATE, F.col(column_name)).otherwise(value)
    )


def test_salary_model_beats_median_baseline_on_test_set(spark, sample_dir):
    rows = collect_dicts(learning.salary_model(spark, sample_dir))
    train_median = median(row["actual_usd"] for row in filter_by_fold(rows, "train"))
    test_rows = filter_by_fold(rows, "test")
    model_error = mean(
        abs(log(row["predicted_usd"] / row["actual_usd"])) for row in test_rows
    )
    assert model_error <= 0.8 * mean(
        abs(log(train_median / row["actual_usd"])) for row in test_rows
    )


@pytest.mark.parametrize(
    ("model", "accuracy"),
    [
        (learning.seniority_model, 0.7),
        (learning.role_model, 0.8),
        (learning.vacancy_message_model, 0.8),
    ],
)
def test_classifiers_meet_accuracy_threshold_on_test_set(
    spark, sample_dir, model, accuracy
):
    test_rows = filter_by_fold(collect_dicts(model(spark, sample_dir)), "test")
    assert mean(row["predicted"] == row["label"] for row in test_rows) >= accuracy


def test_segments_explain_at_least_30_percent_of_skill_variance(spark, sample_dir):
    def sum_squared_deviations(skill_sets):
        counts = Counter(skill for skills in skill_sets for skill in skills)
        return sum(count - count**2 / len(skill_sets) for count in counts.values())

    jobs_df = read_table(spark, sample_dir, "warehouse_jobs")
    sets_by_segment = defaultdict(list)
    for row in collect_dicts(
        learning.skill_segments(spark, sample_dir).join(jobs_df, "job_id")
    ):
        skills = frozenset(row["skills"]) - {None}
        assert row["skill_count"] == len(skills) and row["segment"] in range(12)
        sets_by_segment[row["segment"]].append(skills)
    all_skill_sets = [
        skills for skill_sets in sets_by_segment.values() for skills in skill_sets
    ]
    assert sum(
        map(sum_squared_deviations, sets_by_segment.values())
    ) <= 0.7 * sum_squared_deviations(all_skill_sets)
    assert sum(len(set(skill_sets)) for skill_sets in sets_by_segment.values()) == len(
        set(all_skill_sets)
    )


def test_disjoint_skill_sets_form_separate_segments(spark):
    skill_sets = [[f"skill {group}.{i}" for i in range(64)] for group in range(12)]
    rows = [job(i, skills=skill_sets[i % 12][i // 12 :]) for i in range(24)]
    assignments = collect_tuples(
        segments.skill_segments(table(spark, "warehouse_jobs", rows))
    )
    assert len({(job_id % 12, segment) for job_id, _, segment in assignments}) == 12
    assert len({segment for *_, segment in assignments}) == 12


def test_role_and_salary_models_learn_from_thousands_of_rare_skills(spark):
    rows = [
        job(
            6000 * repetition + i,
            skills=[f"skill {i}"],
            role_category=DATA_ROLES[i % 3],
            salary_usd_mid=[500.0, 2000.0][i % 2],
            collected_at=utc_timestamp(1 + 2 * repetition),
        )
        for repetition in range(3)
        for i in range(6000)
    ]
    jobs_df = table(spark, "warehouse_jobs", rows)
    role_predictions = filter_by_fold(
        collect_dicts(classifiers.role_model(jobs_df, SPLIT_DATE)), "test"
    )
    assert len(role_predictions) == 6000 and all(
        row["predicted"] == row["label"] for row in role_predictions
    )
    salary_predictions = filter_by_fold(
        collect_dicts(salary.salary_model(jobs_df, SPLIT_DATE)), "test"
    )
    assert (
        mean(
            (row["predicted_usd"] > 1000) == (row["actual_usd"] > 1000)
            for row in salary_predictions
        )
        > 0.95
    )


def test_forecast_beats_recent_mean_baseline(spark, sample_dir):
    rows = collect_dicts(learning.demand_forecast(spark, sample_dir))

    def sum_absolute_errors(column):
        return sum(abs(row[column] - row["actual_jobs"]) for row in rows)

    assert sum_absolute_errors("forecast_jobs") <= sum_absolute_errors("baseline_jobs")


def test_holdout_salaries_do_not_affect_predictions(spark, odd_dir):
    jobs_df = read_table(spark, odd_dir, "warehouse_jobs")
    modified_df = replace_values_from_split(
        jobs_df, to_utc_date("collected_at"), "salary_usd_mid", 123.0
    )
    before, after = (
        collect_tuples(salary.salary_model(df, SPLIT_DATE), "job_id", "predicted_usd")
        for df in (jobs_df, modified_df)
    )
    assert before == after and len(before) == jobs_df.count()
    assert all(isfinite(prediction) and prediction > 0 for _, prediction in before)


def test_holdout_roles_and_skill_order_do_not_affect_predictions(spark, odd_dir):
    jobs_df = read_table(spark, odd_dir, "warehouse_jobs")
    modified_df = replace_values_from_split(
        jobs_df, to_utc_date("collected_at"), "role_category", DATA_ROLES[0]
    )
    modified_df = modified_df.withColumn(
        "skills", F.concat(F.reverse("skills"), "skills")
    )
    before, after = (
        collect_tuples(
            classifiers.role_model(df, SPLIT_DATE), "job_id", "predicted", "confidence"
        )
        for df in (jobs_df, modified_df)
    )
    assert before == after
    assert all(
        role in DATA_ROLES and 0 <= confidence <= 1 for _, role, confidence in before
    )


def test_holdout_seniorities_do_not_affect_predictions(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "raw_postings")
    modified_df = replace_values_from_split(
        raw_df, F.col("run_date"), "seniority", "mid"
    )
    before, after = (
        collect_tuples(
            classifiers.seniority_model(df, SPLIT_DATE),
            "external_id",
            "predicted",
            "confidence",
        )
        for df in (raw_df, modified_df)
    )
    assert before == after
    assert [row[:1] for row in before] == collect_tuples(
        raw_df.select("external_id").dropna().distinct()
    )
    assert all(
        level in SENIORITIES and 0 <= confidence <= 1 for _, level, confidence in before
    )


def test_holdout_message_labels_do_not_affect_scores(spark, odd_dir):
    messages_df = read_table(spark, odd_dir, "channel_messages")
    labels_df = read_table(spark, odd_dir, "message_labels")
    scored_df = classifiers.vacancy_message_model(messages_df, labels_df, day(3))
    flipped_labels_df = scored_df.filter("label IS NOT NULL").selectExpr(
        "channel", "message_id", "label = (fold = 'train') AS is_vacancy"
    )
    rescored_df = classifiers.vacancy_message_model(
        messages_df, flipped_labels_df, day(3)
    )
    assert collect_tuples(scored_df.drop("label")) == collect_tuples(
        rescored_df.drop("label")
    )
    assert all(
        row["predicted"] == (0.5 <= row["score"] <= 1)
        for row in collect_dicts(scored_df)
    )


def test_vocabulary_over_broadcast_limit_shuffles_only_rare_tokens(spark):
    common_tokens = [f"common{i}" for i in range(40)]
    rows = [
        (i, TRAIN, i % 3 == 0, [*common_tokens[i % 3 :], f"rare{i // 2}"])
        for i in range(400)
    ]
    edge_cases = [None, [], [None], ["unseen"], ["rare1", "common0", "unseen"]]
    rows += [(400 + i, "test", None, tokens) for i, tokens in enumerate(edge_cases)]
    examples_df = create_df(spark, rows, "id", "fold", "label", "tokens")
    expected = collect_tuples(with_probabilities(examples_df, [False, True]))
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        assert (
            collect_tuples(with_probabilities(examples_df, [False, True])) == expected
        )
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "12000"}):
        scored_df = with_probabilities(examples_df, [False, True])
    assert collect_tuples(scored_df) == expected and len(expected) == len(rows)
    assert count_shuffled_rows(scored_df) < 5 * len(rows)


def test_forecast_captures_weekly_seasonality_and_ignores_future_and_misdated_jobs(
    spark,
):
    start = date(2025, 3, 3)
    history = [
        job(0, published_at=utc_timestamp(6 + 7 * week))
        for week in range(8)
        for _ in range(70)
    ]
    history.append(job(0, published_at=utc_timestamp(-20_000)))
    future_jobs = [
        job(0, published_at=utc_timestamp(63)),
        job(0, published_at=utc_timestamp(63), role_category="New"),
    ]
    history_forecast_df, full_forecast_df = (
        forecast.demand_forecast(table(spark, "warehouse_jobs", rows), start, days=2)
        for rows in (history, history + future_jobs + [job(0)])
    )
    assert collect_tuples(history_forecast_df.drop("actual_jobs")) == collect_tuples(
        full_forecast_df.drop("actual_jobs")
    )
    assert collect_tuples(full_forecast_df) == [
        ("unknown", start, 0, 10.0, pytest.approx(70, abs=1)),
        ("unknown", day(63), 1, 10.0, pytest.approx(0, abs=1)),
    ]


@pytest.mark.parametrize("train_rows", [0, 1, 3])
def test_models_handle_empty_and_small_training_sets(spark, train_rows):
    train_fields = {
        "skills": ["sql"],
        "role_category": DATA_ROLES[2],
        "salary_usd_mid": 900.0,
    }
    rows = [
        job(i, collected_at=utc_timestamp(1), **train_fields) for i in range(train_rows)
    ]
    jobs_df = table(spark, "warehouse_jobs", [*rows, job(9, skills=["unseen"])])

    assert all(
        row.predicted_usd > 0
        for row in salary.salary_model(jobs_df, SPLIT_DATE).collect()
    )
    assert all(
        row.predicted in DATA_ROLES
        for row in classifiers.role_model(jobs_df, SPLIT_DATE).collect()
    )
    assert all(
        row.segment in range(12) for row in segments.skill_segments(jobs_df).collect()
    )

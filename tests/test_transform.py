"""End-to-end tests for the transform, using a few synthetic postings."""

import pytest

from tests.builders import posting
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    collect_dicts,
    table,
    collect_tuples,
)
from vacanta.plans.duplicates import duplicate_audit
from vacanta.plans.transform import transform
from vacanta.sources.feeds import from_records
from vacanta.sources.landing import Landing
from vacanta.sources.rates import RateTable
from vacanta.sources.tables import read_table


@pytest.fixture(scope="module")
def fallback_rates(spark):
    return RateTable(table(spark, "rate_documents", []))


def test_cleans_and_deduplicates_postings_from_python_records(spark, fallback_rates):
    records = [
        {
            "source": "board",
            "external_id": "b1",
            "title": "Senior Data Engineer",
            "company": "  Acme Systems  ",
            "salary_from": 800_000,
            "salary_to": 1_200_000,
            "salary_currency": "KZT",
            "remote_type": "remote",
            "skills": ["Python", "Spark", "python"],
            "description": "<p>Bring <b>Python</b> and Git.</p>",
            "published_at": "2025-01-01T10:00:00+00:00",
        },
        {
            "source": "feed",
            "external_id": "f2",
            "title": "junior ML engineer",
            "salary_from": 1500.0,
            "salary_currency": " usd ",
            "skills": ["TensorFlow 2", "scikit learn"],
            "description": "PyTorch helps.",
            "published_at": utc_timestamp(2),
            "unknown field": True,
        },
        {
            "source": "feed",
            "external_id": "a3",
            "title": "SENIOR DATA ENGINEER",
            "company": "Acme Systems",
        },
    ]
    clean_df = transform(
        from_records(spark, records, "manual", utc_timestamp(3).date()), fallback_rates
    )

    assert collect_tuples(
        clean_df, "external_id", "company", "description", "published_at"
    ) == [
        ("b1", "Acme Systems", "Bring Python and Git.", utc_timestamp(1, hours=10)),
        ("f2", None, "PyTorch helps.", utc_timestamp(2)),
    ]
    assert collect_tuples(
        clean_df, "role_category", "seniority", "remote_type", "skills"
    ) == [
        ("Data Engineer", "senior", "remote", ["python", "spark", "git"]),
        ("ML Engineer", "junior", "unknown", ["tensorflow", "scikit-learn", "pytorch"]),
    ]
    assert collect_tuples(
        clean_df, "salary_usd_from", "salary_usd_to", "salary_usd_mid"
    ) == [
        (1500.0, None, 1500.0),
        (1777.78, 2666.67, 2222.23),
    ]


def test_empty_input_returns_empty_df_with_output_schema(spark, fallback_rates):
    clean_df = transform(
        from_records(spark, [], "manual", utc_timestamp().date()), fallback_rates
    )
    assert clean_df.isEmpty() and "fingerprint" in clean_df.columns


def test_deduplicates_by_id_then_by_title(spark, fallback_rates):
    raw_df = table(
        spark,
        "raw_postings",
        [
            posting(1, "a", source=None, title="One"),
            posting(2, "a", title="One"),
            posting(3, "a", title="Two"),
            posting(4, "b", title="Two"),
            posting(5, "c", title=" TWO "),
            posting(6, "c", title="Three"),
            posting(7, "d", title=None, company=None),
            posting(8, "e", title="nan", company=""),
            posting(9, "a", run=2, title="One"),
        ],
    )
    assert collect_tuples(transform(raw_df, fallback_rates), "seq") == [
        (2,),
        (4,),
        (7,),
        (9,),
    ]
    assert collect_tuples(duplicate_audit(raw_df), "seq", "outcome", "kept_seq") == [
        (1, "rejected", None),
        (2, "kept", 2),
        (3, "same_id", 2),
        (4, "kept", 4),
        (5, "same_title", 4),
        (6, "same_id", 4),
        (7, "kept", 7),
        (8, "same_title", 7),
        (9, "kept", 9),
    ]


def test_output_is_independent_of_input_row_order(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "raw_postings")
    rates = Landing(spark, odd_dir).rates()
    shuffled_df = raw_df.repartition(7, "title").sortWithinPartitions("company")
    assert_same_rows(
        collect_dicts(transform(shuffled_df, rates)),
        collect_dicts(transform(raw_df, rates)),
    )

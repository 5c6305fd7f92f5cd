"""Tests for the board, channel, feed and rate sources. All test data is synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.builders import detail, make_message, make_search_page, rate_document
from tests.support import day, collect_dicts, table, collect_tuples
from vacanta.sources import board, channels
from vacanta.sources.feeds import feed_postings
from vacanta.sources.rates import RateTable, exchange_rates


def run_parse_step(spark, step, texts, *columns):
    rows = [make_message(message_id, text) for message_id, text in enumerate(texts)]
    messages = table(spark, "channel_messages", rows)
    return [row[1:] for row in collect_tuples(step(messages), "message_id", *columns)]


def test_search_pagination_stops_at_last_page_or_first_failure(spark):
    items = [{"id": "1"}]
    searches = {
        "whole": [
            make_search_page(1, 0, items, pages=2),
            make_search_page(1, 1, items, pages=2),
            make_search_page(1, 1, items, pages=2),
        ],
        "beyond its last": [
            make_search_page(2, 0, items, pages=1),
            make_search_page(2, 1, items, pages=9),
        ],
        "no page count": [
            make_search_page(3, 0, items, pages=None),
            make_search_page(3, 1, items, pages=9),
        ],
        "gap": [
            make_search_page(4, 0, items, pages=9),
            make_search_page(4, 2, items, pages=9),
        ],
        "no first page": [make_search_page(5, 1, items, pages=9)],
        "failed": [
            make_search_page(6, 0, items, pages=9) | {"status": None},
            make_search_page(6, 1, items, pages=9),
        ],
        "empty": [
            make_search_page(7, 0, [], pages=9),
            make_search_page(7, 1, items, pages=9),
        ],
        "cut off": [
            make_search_page(8, 0, items) | {"body": '{"items": [{"id": "1"}], "pag'}
        ],
        "odd items": [make_search_page(9, 0, [None, 5, {}])],
    }
    pages = table(
        spark, "search_pages", [row for rows in searches.values() for row in rows]
    )
    assert collect_tuples(board.get_search_items(pages), *board.ITEM_KEY) == [
        (1, 0, 0),
        (1, 1, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
        (9, 0, 0),
        (9, 0, 1),
        (9, 0, 2),
    ]
    assert [
        reason
        for _, reason in collect_tuples(
            board.find_search_stops(pages), "search_id", "stop"
        )
    ] == [
        *["complete"] * 3,
        "missing",
        "missing",
        "failed",
        "empty",
        "malformed",
        "complete",
    ]


def test_vacancy_uses_latest_successful_detail_from_same_run(spark):
    full_item = {
        "id": "1",
        "salary": {"from": 100, "to": "200", "currency": "KZT"},
        "schedule": {"id": "flyInFlyOut"},
        "experience": {"id": "noExperience"},
    }
    pages = table(
        spark,
        "search_pages",
        [make_search_page(1, 0, [full_item, {"id": 2, "salary": None}, {}])],
    )
    details = [
        detail(1, "1", ["early"]),
        detail(2, "1", ["SQL", None, "SQL"], description="<p>Hi</p>"),
        detail(3, "1", ["failed"], status=503),
        detail(4, "1", ["another run"], run_date=day(2)),
    ]
    postings = board.board_postings(pages, table(spark, "vacancy_details", details))
    columns = (
        "salary_from",
        "salary_to",
        "remote_type",
        "seniority",
        "skills",
        "description",
    )
    assert collect_tuples(postings, "external_id", *columns) == [
        (
            "hh_1",
            100.0,
            None,
            "on-site",
            "intern/junior",
            ["SQL", None, "SQL"],
            "<p>Hi</p>",
        ),
        ("hh_2", None, None, "unknown", "unknown", [], ""),
    ]


def test_field_type_mismatch_does_not_affect_other_item_fields(spark):
    invalid_values = ["text", "", "NaN", True, [1, {"name": "x"}], {"a": {"from": 1}}]
    items = [
        {
            "area": value,
            "salary": {"from": value, "to": 5},
            "id": "1",
            "name": "Аналитик — 🔥",
        }
        for value in invalid_values
    ]
    pages = table(spark, "search_pages", [make_search_page(1, 0, items)])
    postings = board.board_postings(pages, table(spark, "vacancy_details", []))
    actual = collect_tuples(postings, "location", "salary_from", "salary_to", "title")
    assert actual == [(None, None, 5.0, "Аналитик — 🔥")] * len(items)


@pytest.mark.parametrize("limit", [100, 1200])
def test_message_limit_applies_before_keyword_filter(spark, limit):
    rows = [make_message(i, "ETL" if i % 2 else None) for i in range(1, 1501)]
    messages = table(
        spark, "channel_messages", rows + rows[-50:] + [make_message(1, "etl", "quiet")]
    )
    relevant_df = channels.relevant_messages(
        messages, channels.ChannelSettings(limit=limit)
    )
    expected = [("jobs", i, 1501 - i) for i in range(1501 - limit, 1501, 2)]
    assert collect_tuples(relevant_df, "channel", "message_id", "recency") == [
        *expected,
        ("quiet", 1, 1),
    ]


def test_channels_keywords_and_link_base_are_configurable(spark):
    rows = [
        make_message(1, " Hiring Backend Engineer\n"),
        make_message(2, "Hiring Data Analyst"),
        make_message(3, "backend", "other"),
    ]
    settings = channels.ChannelSettings(
        ["jobs"], ["BACKEND"], link_base="https://links.example/"
    )
    postings = channels.channel_postings(
        table(spark, "channel_messages", rows), settings
    )
    assert collect_tuples(postings, "source", "external_id", "url", "description") == [
        (
            "telegram_jobs",
            "tg_jobs_1",
            "https://links.example/jobs/1",
            "Hiring Backend Engineer",
        )
    ]


def test_parses_message_headers(spark):
    cases = {
        "🔥 Senior Data Engineer\nКомпания: ACME": (
            "Senior Data Engineer",
            "ACME",
            None,
        ),
        "#job \r\n 📌#  🐍🐍🐍🐍🐍\u2028Analyst  ": ("Analyst", None, None),
        "Company: Late\nКОМПАНИЯ:\n Early \r\n": ("Company: Late", "Early", None),
        "Remote или алматы, company: ": ("Remote или алматы, company:", None, "Алматы"),
        "работодатель " + "🐍" * 200: ("работодатель " + "🐍" * 107, "🐍" * 100, None),
        None: (None, None, None),
    }
    headers = run_parse_step(
        spark, channels.with_headers, cases, "title", "company", "location"
    )
    assert headers == list(cases.values())


def test_parses_message_salaries(spark):
    cases = {
        "ЗП 800 000 - 1\xa0200\u202f000 KZT": (800_000, 1_200_000, "KZT"),
        "Salary $2000 - $4000 in ТЕНГЕ": (2000, 4000, "USD"),
        "от 500 000 тг": (500_000, None, "KZT"),
        "$900 or 1,500": (None, None, "USD"),
        "2024\n5000 neural": (2024, 5000, "EUR"),
        "1000 2000": (10_002_000, None, None),
        "0099, " + "1" * 39 + ", 0100": (100, None, None),
        None: (None, None, None),
    }
    columns = ("salary_from", "salary_to", "salary_currency")
    assert run_parse_step(spark, channels.with_salary, cases, *columns) == list(
        cases.values()
    )


def test_parses_message_tags(spark):
    cases = {
        "Офис или УДАЛЕННО, middle/senior": ("remote", "senior", []),
        "Hybrid role, стажёр": ("hybrid", "junior", []),
        "Office. AWS, Power BI, SQL, Python3": (
            "on-site",
            "unknown",
            ["sql", "aws", "power bi"],
        ),
        None: ("unknown", "unknown", []),
    }
    tags = run_parse_step(
        spark, channels.with_tags, cases, "remote_type", "seniority", "skills"
    )
    assert tags == list(cases.values())


def test_feed_nulls_invalid_fields_and_skips_malformed_files(spark):
    body = json.dumps(
        [7, {"title": "A", "company": 5, "salary_to": "9", "skills": ["x", 1]}, {}]
    )
    files = [
        {"file_id": file_id, "collector": "feed", "run_date": day(1), "body": text}
        for file_id, text in [(1, body), (1, body), (2, body[:-1]), (3, None)]
    ]
    postings = feed_postings(table(spark, "feed_files", files))
    assert collect_tuples(
        postings, "file_id", "record_no", "title", "company", "salary_to", "skills"
    ) == [
        (1, 1, "A", None, None, ["x", None]),
        (1, 2, None, None, None, []),
    ]


def test_daily_rates_never_mix_document_and_fallback_values(spark):
    documents = table(
        spark,
        "rate_documents",
        [
            rate_document(1, 1, KZT=400),
            rate_document(2, 1, KZT=500, EUR=0, RUB=None),
            rate_document(3, 1, KZT=600) | {"status": 503},
            rate_document(4, 3),
        ],
    )
    rates = collect_dicts(
        exchange_rates(documents).filter("currency IN ('KZT', 'EUR')")
    )
    assert {tuple(row.values()) for row in rates} == {
        (day(1), "KZT", 500.0, False),
        (day(2), "KZT", 450.0, True),
        (day(2), "EUR", 0.92, True),
    }
    postings = table(spark, "raw_postings", [{"run_date": day(n)} for n in range(1, 5)])
    with_rates_df = RateTable(documents).attach(
        postings, "rate", F.lit("KZT"), F.col("run_date")
    )
    assert [rate for _, rate in collect_tuples(with_rates_df, "run_date", "rate")] == [
        500.0,
        450.0,
        None,
        450.0,
    ]


def test_duplicate_json_keys_use_last_value(spark):
    body = '{"x": 1, "x": 2, "items": [], "items": [{"id": "a", "id": "b"}]}'
    pages = table(spark, "search_pages", [make_search_page(1, 0, []) | {"body": body}])
    assert collect_tuples(board.get_search_items(pages), "vacancy_id") == [("b",)]

    body = '[{"x": 1, "x": 2, "title": "old", "title": "new"}, "{}", {"title": "old", "title": 5}]'
    files = table(spark, "feed_files", [{"file_id": 1, "body": body}])
    assert collect_tuples(feed_postings(files), "record_no", "title") == [
        (0, "new"),
        (2, None),
    ]

    body = '{"conversion_rates": {"KZT": 500, "EUR": 1, "KZT": 510, "EUR": "2"}}'
    documents = table(spark, "rate_documents", [rate_document(1, 1) | {"body": body}])
    assert collect_tuples(exchange_rates(documents)) == [(day(1), "KZT", 510.0, False)]


def test_page_with_non_array_items_is_empty_not_malformed(spark):
    rows = [
        make_search_page(search_id, 0, items)
        for search_id, items in enumerate([5, "x", {"id": [1]}, None])
    ]
    stops = board.find_search_stops(table(spark, "search_pages", rows))
    assert collect_tuples(stops, "stop") == [("empty",)] * 4

"""Tests for agreement between parsed messages and job board records. The job ads are synthetic."""

from tests.builders import make_message, make_search_page
from tests.support import assert_matches_sql, collect_dicts, write_tables
from vacanta.queries.collection import parser_agreement


def make_vacancy(vacancy_id: str, title: str, salary_from: int) -> dict:
    return {
        "id": vacancy_id,
        "name": title,
        "employer": {"name": " ACME "},
        "salary": {"from": salary_from},
        "schedule": {"id": "remote"},
        "experience": {"id": "noExperience"},
    }


def make_job_ad(title: str, terms: str) -> str:
    return f"{title}\nCompany: Acme\n{terms}"


def test_compares_latest_messages_with_latest_record_of_uniquely_matched_vacancy(
    spark, tmp_path
):
    ambiguous_vacancies = [
        make_vacancy("2", "Data Engineer", 1),
        make_vacancy("3", "Data Engineer", 1),
    ]
    pages = [
        make_search_page(
            1, 0, [make_vacancy("1", "Data Analyst", 100_000), *ambiguous_vacancies]
        ),
        make_search_page(2, 0, [make_vacancy("1", "data  analyst", 500_000)]),
    ]
    messages = [
        make_message(1, make_job_ad("Data Analyst", "100000 KZT")),
        make_message(1, make_job_ad("Data Analyst", "500000 KZT, junior"), run=2),
        make_message(
            2, make_job_ad("Data Analyst", "from 300000 to 400000 KZT, remote")
        ),
        make_message(3, make_job_ad("Data Engineer", "remote")),
    ]
    data_dir = write_tables(
        tmp_path,
        search_pages=2 * pages,
        channel_messages=2 * messages,
        vacancy_details=[],
    )
    result_df = parser_agreement(spark, data_dir)
    assert {
        row.pop("field"): tuple(row.values()) for row in collect_dicts(result_df)
    } == {
        "salary_from": (2, 1, 1, 0, 0, 0.5),
        "salary_to": (2, 0, 0, 0, 1, None),
        "salary_currency": (2, 0, 0, 0, 2, None),
        "remote_type": (2, 1, 0, 1, 0, 0.5),
        "seniority": (2, 1, 0, 1, 0, 0.5),
    }
    assert_matches_sql(result_df, "parser_agreement", data_dir)

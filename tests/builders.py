"""Input row builders with defaults, so tests only specify the relevant fields."""

import json

from tests.support import day, utc_timestamp


def make_search_page(
    search_id: int, number: int, items: list, pages: int | None = 1, **columns: object
) -> dict:
    return {
        "search_id": search_id,
        "run_date": day(1),
        "phrase": "data",
        "page": number,
        "status": 200,
        "fetched_at": utc_timestamp(1, hours=3),
        "body": json.dumps({"items": items, "pages": pages}),
    } | columns


def detail(fetch_id: int, vacancy_id: str, skills: list, **columns: object) -> dict:
    return {
        "fetch_id": fetch_id,
        "run_date": day(1),
        "vacancy_id": vacancy_id,
        "status": 200,
        "fetched_at": utc_timestamp(1, hours=3),
        "key_skills": [{"name": name} for name in skills],
    } | columns


def make_message(
    message_id: int, text: str | None, channel: str = "jobs", run: int = 1
) -> dict:
    return {
        "message_id": message_id,
        "channel": channel,
        "run_date": day(run),
        "fetched_at": utc_timestamp(run, hours=3),
        "text": text,
    }


def rate_document(document_id: int, run: int, **rates: float | None) -> dict:
    body = json.dumps({"conversion_rates": rates})
    return {
        "document_id": document_id,
        "run_date": day(run),
        "status": 200,
        "body": body,
    }


def posting(seq: int, external_id: str | None, run: int = 1, **columns: object) -> dict:
    return {
        "seq": seq,
        "run_date": day(run),
        "collector": "headhunter",
        "source": "headhunter",
        "external_id": external_id,
        "title": f"Title of {external_id}",
        "company": "Acme",
    } | columns


def job(job_id: int, **columns: object) -> dict:
    return {
        "job_id": job_id,
        "external_id": f"id{job_id}",
        "fingerprint": f"key{job_id}",
        "source": "headhunter",
    } | columns


def make_staged_job(
    row_no: int, fingerprint: str | None, run: int = 1, **columns: object
) -> dict:
    return (
        job(row_no, fingerprint=fingerprint, row_no=row_no, run_date=day(run)) | columns
    )

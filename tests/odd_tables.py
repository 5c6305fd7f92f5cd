"""Small edge-case input tables with nulls, duplicates, ties, skewed keys and malformed documents.

All names, messages and corrupted texts are synthetic test data.
"""

import json
from hashlib import sha256
from random import Random

from tests.support import day, utc_timestamp

TITLES = [
    "Senior Data Engineer",
    "senior data engineer",
    " Senior\xa0 Data\tEngineer\n",
    "ETL dev",
    "Jr. Data Analyst",
    "Jrx Data Analyst",
    "Системный аналитик данных",
    "АНАЛИТИК ДАННЫХ",
    "Инженер ML (Python, R&D)",
    "Internal Auditor",
    "Middle Analytics Engineer",
    "a|b",
    "a",
    "Power BI / PostgreSQL",
    "🔥",
    "",
    " ",
    "nan",
    " None ",
    "NaN",
    None,
]
COMPANIES = [
    *["Example Holding"] * 6,
    "EXAMPLE HOLDING",
    "ТОО «Example Holding»",
    "Example Holdin",
    "Exampl Holdin LLP",
    "Exemple Holding",
    "Пример Групп",
    "пример групп",
    "Acme",
    "Acne",
    "b|c",
    "c",
    "ТОО",
    "LLC",
    "",
    "None",
    "😀",
    "\uffee",
    None,
]
LOCATIONS = ["Алматы", "Алматы", "Astana", " Astana\u2003", "unknown", "", "nan", None]
WORK_MODES = [
    "remote",
    "remote",
    " REMOTE ",
    "hybrid",
    "on-site",
    "On Site",
    "onsite",
    "(all)",
    None,
]
SENIORITIES = [
    "junior",
    "mid",
    "mid",
    "senior",
    "Senior",
    "intern/junior",
    "unknown",
    "",
    None,
]
ROLES = [
    "Data Analyst",
    "Data Engineer",
    "Data Engineer",
    "ML Engineer",
    "Other",
    "unknown",
    None,
]
SKILLS = [
    "python",
    "python",
    "sql",
    "sql",
    "spark",
    " Python3\xa0",
    "PostgreSQL",
    "r",
    "R",
    "ms  sql",
    "Apache Spark",
    "отчётность",
    "😀",
    "\uffee",
    "",
    None,
]
AMOUNTS = [
    None,
    None,
    None,
    0.0,
    -1.0,
    100.005,
    0.125,
    1500.0,
    1500.0,
    2024.0,
    2750.55,
    800000.0,
    1200000.0,
    77011234567.0,
    float("nan"),
    float("inf"),
]
CURRENCIES = ["KZT", "KZT", "USD", " usd\xa0", "eur", "RUR", "GBP", "", None]
DESCRIPTIONS = [
    "<p>We need a <b>Python</b> expert.</p>",
    "power<br>bi, scikit-learn; javascript and sql_server",
    "a <> b < c &amp; git",
    "<style\n>p {color: red}</style>R\u2028kafka",
    "питонpython aws2 (Java)",
    "",
    None,
]
MESSAGE_LINES = [
    "🔥💼 Senior Data Engineer",
    "#вакансия",
    "📌 #ETL",
    " 👉 \xa0АНАЛИТИК данных, стажёр ",
    "hi",
    "",
    "КОМПАНИЯ:\xa0Пример Групп ",
    "Company:",
    "Работодатель " + "я" * 130,
    "company's culture",
    "ЗП 650 000-900\u202f000 тг",
    "$900",
    "2024",
    "from 1,500 EUR",
    "+7 000 000 00 00",
    "0 0 7",
    "1" * 45,
    "Удалённо или офис в алматы",
    "Hybrid, Astana",
    "Stack: Python, Power BI, postgresql",
    "neural nets " * 12,
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"items": [{"id": "1"}',
    "[]",
    "{}",
    "null",
    "7",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Only keys and required columns are guaranteed valid."""
    generator = _RowGenerator(seed)
    messages = generator.channel_messages()
    return {
        "search_pages": generator.with_repeats(generator.search_pages()),
        "vacancy_details": generator.with_repeats(
            [generator.detail(number) for number in range(150)]
        ),
        "channel_messages": generator.with_repeats(messages),
        "message_labels": [
            {
                "channel": channel,
                "message_id": message_id,
                "is_vacancy": generator.random() < 0.5,
            }
            for channel, message_id in sorted(
                {(m["channel"], m["message_id"]) for m in messages}
            )[::2]
        ],
        "rate_documents": [generator.rate_document(number) for number in range(40)],
        "feed_files": generator.with_repeats(
            [generator.feed_file(number) for number in range(20)]
        ),
        "raw_postings": [
            generator.raw_posting(seq) for seq in generator.sample(range(-50, 900), 400)
        ],
        "warehouse_jobs": generator.warehouse_jobs(),
        "staged_jobs": [
            generator.staged_job(number) for number in generator.sample(range(500), 120)
        ],
        "store_objects": [generator.store_object(number) for number in range(150)],
    }


class _RowGenerator(Random):
    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.sample(rows, len(rows) // 5) + rows[:1] * 10
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def maybe(self, value: object, probability: float = 0.9) -> object:
        return value if self.random() < probability else None

    def status(self) -> int | None:
        return self.choice([200] * 10 + [503, None])

    def skills(self) -> list | None:
        return self.maybe(self.choices(SKILLS, k=self.choice([0, 1, 2, 3, 5, 12])))

    def body(self, document: object) -> str | None:
        text = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.maybe(1, 0.3)
        )
        malformed = self.choice([*MALFORMED_BODIES, text[:-1], text + "x", text + text])
        return text if self.random() < 0.85 else malformed

    def some_members(self, **fields: object) -> dict:
        return {
            name: self.maybe(value)
            for name, value in fields.items()
            if self.random() < 0.9
        }

    def written_time(self, run_day: int) -> str | None:
        timestamp = utc_timestamp(
            run_day - self.choice([-1, 0, 0, 0, 3, 7, 8, 12]),
            hours=self.choice([0, 23]),
        )
        time_format = self.choice(
            [
                "%Y-%m-%d",
                " %Y-%m-%d %H:%M:%S ",
                "%Y-%m-%dT%H:%M:%SZ",
                "%Y-%m-%dT%H:%M:%S+0300",
                "%Y-%m-%dT%H:%M:%S.0000019-05:30",
                "%Y-02-30",
                "%Y",
                "%H:%M:%S",
                "вчера",
                "",
            ]
        )
        return self.maybe(timestamp.strftime(time_format))

    def search_item(self) -> object:
        item = self.some_members(
            id=self.choice(["1", "1", "1", *map(str, range(12))]),
            name=self.choice(TITLES),
            alternate_url="https://board.example/1",
            published_at=self.written_time(5),
            salary=self.some_members(
                **{"from": self.choice([1500, 2750.55, "1500", True]), "to": 8e5},
                currency=self.choice(CURRENCIES),
            ),
            area=self.some_members(name=self.choice(LOCATIONS)),
            employer=self.some_members(name=self.choice(COMPANIES), extra=[1]),
            experience={
                "id": self.choice(
                    ["noExperience", "between1And3", "moreThan6", "other"]
                )
            },
            schedule={
                "id": self.choice(["remote", "flexible", "flyInFlyOut", "Remote"])
            },
        )
        return self.choice([item] * 12 + [None, 5])

    def search_pages(self) -> list[dict]:
        return [
            {
                "search_id": search_id,
                "run_date": day(1 + search_id // 8),
                "phrase": self.choice(
                    ["data", "data", "Data", "данные", f"rare {search_id}"]
                ),
                "page": page,
                "status": self.status(),
                "fetched_at": utc_timestamp(
                    1 + search_id // 8, hours=3, minutes=30 * self.randrange(4)
                ),
                "body": self.body(
                    {
                        "items": [
                            self.search_item()
                            for _ in range(self.choice([0, 3, 4, 5, 6, 7]))
                        ],
                        **self.some_members(pages=self.choice([0, 2, 3, 3, 9])),
                    }
                ),
            }
            for search_id in range(32)
            for page in range(-1, 4)
            if self.random() < 0.92
        ]

    def detail(self, number: int) -> dict:
        run_day = self.randint(1, 4)
        skills = self.skills()
        return {
            "fetch_id": number,
            "run_date": day(run_day),
            "vacancy_id": self.choice(["1"] * 7 + [*map(str, range(14))]),
            "status": self.status(),
            "fetched_at": utc_timestamp(
                run_day,
                minutes=30 * self.randrange(16),
                microseconds=self.randint(-1, 1),
            ),
            "description": self.choice(DESCRIPTIONS),
            "key_skills": skills and [self.maybe({"name": name}) for name in skills],
        }

    def channel_messages(self) -> list[dict]:
        def generate_message_text() -> str | None:
            lines = self.choices(MESSAGE_LINES, k=self.randrange(7))
            return self.maybe(
                self.choice(["\n", "\n", "\r\n", "\u2028", "\x1c"]).join(lines)
            )

        return [
            {
                "message_id": message_id,
                "channel": channel,
                "run_date": day(run_day),
                "fetched_at": utc_timestamp(run_day, hours=3, microseconds=message_id),
                "sent_at": self.maybe(utc_timestamp(run_day, hours=-message_id)),
                "text": generate_message_text(),
            }
            for channel, message_count in {
                "busy": 115,
                "Busy": 6,
                "чат": 12,
                "": 3,
            }.items()
            for run_day in (2, 3, 6)
            for message_id in self.sample(range(-2, message_count + 5), message_count)
        ]

    def rate_document(self, number: int) -> dict:
        rates = self.some_members(
            USD=1,
            KZT=round(self.uniform(440, 520), 4),
            EUR=self.choice([0.8, 0, "0.9"]),
            GBP=-1,
        )
        document = {"conversion_rates": self.choice([rates] * 8 + [{}, [1], None])}
        return {
            "document_id": number,
            "run_date": day(self.randint(2, 30)),
            "status": self.status(),
            "body": self.body(document),
        }

    def feed_file(self, number: int) -> dict:
        def generate_posting() -> object:
            fields = self.some_members(
                source="feed",
                external_id=self.choice(["f_1", "f_2", 3]),
                title=self.choice([*TITLES, {"text": "nested"}]),
                Company="only exact names count",
                salary_from=self.choice([1500, 1.5e3, "1500", False]),
                skills=self.choice([self.skills(), "python, sql", ["sql", 1, ["r"]]]),
                published_at=self.written_time(5),
            )
            return self.choice([fields] * 6 + [None, "text", [fields], {}])

        return {
            "file_id": number,
            "collector": self.choice(["feed", "other feed"]),
            "run_date": day(self.randint(1, 3)),
            "body": self.body([generate_posting() for _ in range(self.randrange(8))]),
        }

    def posting(self) -> dict:
        return {
            "source": self.choice(
                ["headhunter", "headhunter", "telegram_a", "telegram_b", ""]
            ),
            "external_id": self.choice(
                ["hot", "HOT", "", *[f"id{self.randrange(60)}"] * 5]
            ),
            "title": self.choice(TITLES),
            "company": self.choice(COMPANIES),
            "location": self.choice(LOCATIONS),
            "country": self.maybe("Kazakhstan"),
            "salary_from": self.choice(AMOUNTS),
            "salary_to": self.choice(AMOUNTS),
            "salary_currency": self.choice(CURRENCIES),
            "remote_type": self.choice(WORK_MODES),
            "seniority": self.choice(SENIORITIES),
            "skills": self.skills(),
            "description": self.choice(DESCRIPTIONS),
            "url": self.maybe('https://board.example/?q="\\'),
        }

    def raw_posting(self, seq: int) -> dict:
        run_day = self.choice([1, 2, 3, 5, 8, 9, 10, 16, 17, 18])
        posting = self.posting()
        if self.random() < 0.4:
            fixed_fields = {
                "title": TITLES[0],
                "company": COMPANIES[0],
                "salary_currency": "KZT",
            }
            posting |= fixed_fields | {
                "salary_from": self.maybe(8e5),
                "salary_to": None,
            }
        return posting | {
            "seq": seq,
            "run_date": day(run_day),
            "collector": self.choice(
                ["headhunter"] * 20 + ["telegram"] * 20 + ["a/b +%{я}=", ""]
            ),
            "source": self.maybe(posting["source"]),
            "external_id": self.maybe(posting["external_id"]),
            "published_at": self.written_time(run_day),
            "collected_at": self.written_time(run_day),
        }

    def job(self) -> dict:
        published_day = self.choice([-95, -1, 0, 1, 2, 5, 6, 13, 40, 68])
        typical_salary = self.randrange(900_00, 3000_00) / 100
        return self.posting() | {
            "salary_usd_from": self.choice(AMOUNTS),
            "salary_usd_to": self.choice(AMOUNTS),
            "salary_usd_mid": self.choice([self.choice(AMOUNTS), typical_salary]),
            "role_category": self.choice(ROLES),
            "published_at": self.maybe(
                utc_timestamp(published_day, microseconds=self.randint(-1, 0))
            ),
            "collected_at": self.maybe(
                utc_timestamp(published_day, hours=self.choice([-1, 0, 3, 168]))
            ),
        }

    def warehouse_jobs(self) -> list[dict]:
        jobs = {}
        for job_id in range(400):
            job = self.job()
            digest = sha256(
                "{external_id}|{title}|{company}".format(**job).encode()
            ).hexdigest()
            fingerprint = digest[:16] if job_id % 2 else f"key{job_id}"
            jobs[fingerprint] = job | {
                "job_id": job_id,
                "fingerprint": fingerprint,
                "created_at": utc_timestamp(70),
            }
        return list(jobs.values())

    def staged_job(self, number: int) -> dict:
        run_day = self.randint(1, 5)
        job = self.job() | {"fingerprint": f"key{self.randrange(50)}"}
        if run_day == 2:
            job[self.choice(["external_id", "fingerprint", "source", "title"])] = None
        return job | {"row_no": number, "run_date": day(run_day)}

    def store_object(self, number: int) -> dict:
        prefix_format = self.choice(
            [
                "raw/headhunter/%Y/%m/%d",
                "raw/telegram/%Y/%m/%d",
                "processed/%Y/%m/%d",
                "reports/%Y-%m-%d",
                "logs/%Y/%m/%d",
                "raw_old/x/%Y/%m/%d",
                "Reports/%Y-%m-%d",
                "raw//%Y/%m/%d",
                "processed/%Y/02/30",
                "reports/%Y-%m-%d/deeper",
                "raw",
            ]
        )
        return {
            "object_key": f"{day(self.randint(1, 15)).strftime(prefix_format)}/file{number}",
            "size_bytes": self.choice([0, 10, 10, 10, None]),
            "modified_at": self.maybe(
                utc_timestamp(
                    -self.choice([0, 0, 30, 365]), microseconds=self.randint(-1, 0)
                )
            ),
        }

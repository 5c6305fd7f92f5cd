"""Keyword lists and lookup tables for parsing and classification.

Terms are lower case. Order matters throughout: the first matching rule wins, and terms found
in a text are reported in the order listed here.
"""

from typing import NamedTuple


class KeywordRule(NamedTuple):
    """Assigns ``label`` to text that contains any of ``terms`` and none of ``unless``."""

    label: str
    terms: tuple[str, ...]
    unless: tuple[str, ...] = ()


BOARD_COLLECTOR = "headhunter"
CHANNEL_COLLECTOR = "telegram"
COUNTRY = "Kazakhstan"

# Allowed values for each label column.
UNKNOWN = "unknown"
ANALYST = "Data Analyst"
ENGINEER = "Data Engineer"
ML_ENGINEER = "ML Engineer"
OTHER_ROLE = "Other"
DATA_ROLES = (ANALYST, ENGINEER, ML_ENGINEER)
WORK_MODES = ("remote", "hybrid", "on-site")
SENIORITIES = ("junior", "mid", "senior")

# The job board's label for jobs that require no experience; cleaning normalizes it to "junior".
ENTRY_LEVEL = "intern/junior"

# Map the job board's schedule and experience ids to labels.
SCHEDULE_WORK_MODES = {
    "remote": "remote",
    "flexible": "hybrid",
    "fullDay": "on-site",
    "shift": "on-site",
    "flyInFlyOut": "on-site",
}
EXPERIENCE_SENIORITIES = {
    "noExperience": ENTRY_LEVEL,
    "between1And3": "mid",
    "between3And6": "senior",
    "moreThan6": "senior",
}

# Map accepted work mode spellings to canonical values.
WORK_MODE_ALIASES = {
    "remote": "remote",
    "hybrid": "hybrid",
    "on-site": "on-site",
    "on site": "on-site",
    "onsite": "on-site",
}

# Currency units per US dollar, used on days without a valid exchange-rate document.
FALLBACK_RATES = {"KZT": 450.0, "RUB": 90.0, "USD": 1.0, "EUR": 0.92, "UAH": 38.0}

# Map skill aliases to canonical names.
SKILL_ALIASES = {
    "python3": "python",
    "py": "python",
    "postgresql": "postgres",
    "postgressql": "postgres",
    "ms sql": "sql server",
    "mssql": "sql server",
    "aws s3": "s3",
    "amazon s3": "s3",
    "scikit learn": "scikit-learn",
    "sklearn": "scikit-learn",
    "tensorflow 2": "tensorflow",
    "tf": "tensorflow",
    "machine learning": "ml",
    "deep learning": "dl",
    "natural language processing": "nlp",
    "computer vision": "cv",
    "apache spark": "spark",
    "apache kafka": "kafka",
    "apache airflow": "airflow",
    "google bigquery": "bigquery",
    "microsoft azure": "azure",
    "google cloud platform": "gcp",
    "amazon web services": "aws",
}

# Skills to extract from a posting's title and description.
POSTING_SKILLS = (
    "python",
    "sql",
    "spark",
    "kafka",
    "airflow",
    "dbt",
    "docker",
    "kubernetes",
    "aws",
    "gcp",
    "azure",
    "tableau",
    "power bi",
    "looker",
    "scikit-learn",
    "tensorflow",
    "pytorch",
    "pandas",
    "numpy",
    "postgres",
    "mysql",
    "mongodb",
    "redis",
    "elasticsearch",
    "hadoop",
    "hive",
    "presto",
    "trino",
    "snowflake",
    "databricks",
    "git",
    "linux",
    "bash",
    "r",
    "scala",
    "java",
)

# Rules for inferring seniority from a job title.
TITLE_SENIORITY_RULES = (
    KeywordRule("senior", ("senior", "sr.", "lead", "principal", "staff")),
    KeywordRule("junior", ("junior", "jr.", "intern", "trainee", "entry")),
    KeywordRule("mid", ("middle", "mid")),
)

# Rules for classifying English and Russian job titles by role.
ROLE_RULES = (
    KeywordRule(
        ML_ENGINEER,
        terms=(
            "machine learning",
            "ml engineer",
            "deep learning",
            "ai engineer",
            "инженер ml",
            "инженер ai",
            "инженер машинного обучения",
        ),
    ),
    KeywordRule(
        ENGINEER,
        terms=(
            "data engineer",
            "data pipeline",
            "etl",
            "data platform",
            "инженер данных",
            "data infrastructure",
            "analytics engineer",
            "инженер аналитики",
        ),
    ),
    KeywordRule(
        ANALYST,
        terms=(
            "data analyst",
            "analytics",
            "bi analyst",
            "business analyst",
            "аналитик данных",
            "data scientist",
        ),
        unless=(
            "финансовый",
            "системный",
            "бизнес-аналитик",
            "бизнес аналитик",
            "менеджер",
            "продаж",
            "маркетолог",
            "сметчик",
            "проектировщик",
            "директор",
            "координатор",
            "инженер пто",
            "девопс",
            "devops",
            "сервисный",
        ),
    ),
)

# A channel message is relevant to data jobs if it contains any of these keywords.
RELEVANCE_KEYWORDS = (
    "data analyst",
    "data engineer",
    "machine learning",
    "ml engineer",
    "аналитик данных",
    "инженер данных",
    "data science",
    "аналитик",
    "bi analyst",
    "etl",
    "analytics",
)

# Skills to extract from a channel message.
MESSAGE_SKILLS = (
    "python",
    "sql",
    "spark",
    "kafka",
    "airflow",
    "dbt",
    "docker",
    "kubernetes",
    "aws",
    "gcp",
    "azure",
    "tableau",
    "power bi",
    "looker",
    "scikit-learn",
    "tensorflow",
    "pytorch",
    "pandas",
    "numpy",
    "postgres",
    "postgresql",
    "mysql",
    "mongodb",
    "clickhouse",
    "hadoop",
    "snowflake",
    "databricks",
    "git",
    "linux",
    "scala",
    "java",
    "powerbi",
    "superset",
)

# Headline prefix characters, company field labels, and location names as they appear in the output.
HEADLINE_MARKS = "🔥💼📌👉#"
COMPANY_LABELS = ("компания", "company", "работодатель")
MESSAGE_LOCATIONS = (
    "Алматы",
    "Астана",
    "Almaty",
    "Astana",
    "Шымкент",
    "Remote",
    "Удалённо",
    "Удаленно",
)

# Rules for inferring work mode, seniority and currency from a channel message.
MESSAGE_WORK_MODE_RULES = (
    KeywordRule("remote", ("remote", "удалённо", "удаленно", "дистанционно")),
    KeywordRule("hybrid", ("гибрид", "hybrid")),
    KeywordRule("on-site", ("офис", "office", "на месте")),
)
MESSAGE_SENIORITY_RULES = (
    KeywordRule("senior", ("senior", "lead", "principal")),
    KeywordRule("junior", ("junior", "стажёр", "intern", "trainee")),
    KeywordRule("mid", ("middle", "mid")),
)
MESSAGE_CURRENCY_RULES = (
    KeywordRule("USD", ("$", "usd")),
    KeywordRule("EUR", ("€", "eur")),
    KeywordRule("KZT", ("kzt", "тг", "тенге", "₸")),
)

# Legal entity types, which do not distinguish one employer from another.
LEGAL_FORMS = ("тоо", "ао", "llp", "llc", "jsc", "ltd")

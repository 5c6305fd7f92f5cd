"""Clean, classify, deduplicate and fingerprint raw postings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.functions import labels, money
from vacanta.functions.dates import parse_instant
from vacanta.functions.identity import dedup_key, fingerprint, has_required_fields
from vacanta.functions.matching import whole_terms
from vacanta.functions.skills import canonicalize_skills
from vacanta.functions.text import clean_field, strip_html
from vacanta.operators.ranking import Columns, first_per_group
from vacanta.schemas import REQUIRED_RAW_COLUMNS, STRING
from vacanta.sources.rates import RateTable
from vacanta.storage.archive import RUN_ORDER
from vacanta.vocabulary import POSTING_SKILLS


def transform(
    raw: DataFrame,
    rates: RateTable,
    order_by: Columns = (),
    filter_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Clean each ``run_date`` as a separate batch, keeping the first duplicate by ``order_by``.

    ``order_by`` defaults to the ``RUN_ORDER`` columns present in ``raw``. Rows without
    ``external_id`` or ``source`` are dropped. Deduplication runs first because it needs only the
    short fields, so descriptions are scanned only for retained rows. For the same reason, callers
    can pass ``filter_fn`` to filter the deduplicated, fingerprinted rows before enrichment.
    """
    order_by = order_by or [name for name in RUN_ORDER if name in raw.columns]
    deduplicated = deduplicate(with_clean_names(filter_identifiable(raw)), order_by)
    if filter_fn:
        deduplicated = filter_fn(with_fingerprint(deduplicated))
    enriched = with_skills(with_plain_description(deduplicated))
    converted = with_usd_salaries(
        with_exchange_rate(with_parsed_timestamps(enriched), rates)
    )
    labelled = with_labels(converted).drop(
        "title_skills", "description_skills", "per_usd"
    )
    return labelled if filter_fn else with_fingerprint(labelled)


def filter_identifiable(raw: DataFrame) -> DataFrame:
    """Keep rows that have both ``external_id`` and ``source``."""
    return raw.filter(has_required_fields(REQUIRED_RAW_COLUMNS))


def deduplicate_by_id(postings: DataFrame, order_by: Columns = ("seq",)) -> DataFrame:
    """Keep the first row per ``run_date`` and ``external_id``."""
    return first_per_group(postings, ["run_date", "external_id"], order_by)


def deduplicate(postings: DataFrame, order_by: Columns = ("seq",)) -> DataFrame:
    """Deduplicate each run by ID, then by title and company, keeping the first row.

    The second pass catches jobs that were cross-posted to another source or reposted.
    """
    keyed = deduplicate_by_id(postings, order_by).withColumn(
        "job", dedup_key("title", "company")
    )
    return first_per_group(keyed, ["run_date", "job"], order_by).drop("job")


def with_clean_names(postings: DataFrame) -> DataFrame:
    """Clean the ``title``, ``company`` and ``location`` columns, where present."""
    name_cols = [
        name for name in postings.columns if name in ("title", "company", "location")
    ]
    return postings.withColumns({name: clean_field(F.col(name)) for name in name_cols})


def with_plain_description(postings: DataFrame) -> DataFrame:
    """Strip HTML from ``description``."""
    return postings.withColumn("description", strip_html(F.col("description")))


def with_parsed_timestamps(postings: DataFrame) -> DataFrame:
    """Parse ``published_at`` and ``collected_at``, unless they are already timestamps."""
    schema = postings.schema
    string_cols = [
        name
        for name in ("published_at", "collected_at")
        if schema[name].dataType == STRING
    ]
    return postings.withColumns(
        {name: parse_instant(F.col(name)) for name in string_cols}
    )


def with_exchange_rate(postings: DataFrame, rates: RateTable) -> DataFrame:
    """Add ``per_usd``, the exchange rate for the posting's currency on its ``run_date``."""
    code = money.normalize_currency_code(F.col("salary_currency"))
    return rates.attach(postings, "per_usd", code, F.col("run_date"))


def with_usd_salaries(postings: DataFrame) -> DataFrame:
    """Convert the salary range to USD using ``per_usd`` and add its midpoint."""
    converted = postings.withColumns(
        {
            f"salary_usd_{bound}": money.to_usd(
                F.col(f"salary_{bound}"), F.col("per_usd")
            )
            for bound in ("from", "to")
        }
    )
    midpoint = money.midpoint(F.col("salary_usd_from"), F.col("salary_usd_to"))
    return converted.withColumn("salary_usd_mid", midpoint)


def with_skills(postings: DataFrame) -> DataFrame:
    """Extract ``title_skills`` and ``description_skills`` and append them to ``skills`` in order."""
    extracted = {
        f"{name}_skills": whole_terms(F.lower(name), POSTING_SKILLS)
        for name in ("title", "description")
    }
    merged = F.array_distinct(
        F.concat(canonicalize_skills(F.col("skills")), *extracted)
    )
    return postings.withColumns(extracted).withColumn("skills", merged)


def with_labels(postings: DataFrame) -> DataFrame:
    """Normalize ``remote_type`` and set ``seniority`` and ``role_category`` using the cleaned title."""
    title = F.col("lowered_title")
    label_exprs = {
        "remote_type": labels.work_mode(F.col("remote_type")),
        "seniority": labels.infer_seniority(F.col("seniority"), title),
        "role_category": labels.role_category(title),
    }
    lowercased = postings.withColumn("lowered_title", F.lower("title"))
    return lowercased.withColumns(label_exprs).drop("lowered_title")


def with_fingerprint(postings: DataFrame) -> DataFrame:
    """Add the warehouse key, derived from ``external_id`` and the cleaned title and company."""
    return postings.withColumn(
        "fingerprint", fingerprint("external_id", "title", "company")
    )

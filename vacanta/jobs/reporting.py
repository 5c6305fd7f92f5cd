"""Jobs that write daily market reports and rejected records to the store."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.functions.dates import is_on_utc_dates
from vacanta.plans.market import daily_summaries
from vacanta.plans.quality import rejected_postings, rejected_responses
from vacanta.sources.landing import Landing
from vacanta.storage.store import Store


def write_daily_reports(
    jobs_df: DataFrame, store: Store, dates: Sequence[date] | None = None
) -> DataFrame:
    """Write a JSON summary for each of ``dates`` (default: all) and return the stored reports."""
    if dates is not None:
        jobs_df = jobs_df.filter(is_on_utc_dates("collected_at", dates))
    summaries_df = daily_summaries(jobs_df)
    store.reports.replace_days(summaries_df)
    reports_df = store.reports.read(summaries_df.schema)
    return (
        reports_df
        if dates is None
        else reports_df.filter(F.col("report_date").isin(*dates))
    )


def quarantine_landing(landing: Landing, store: Store) -> DataFrame:
    """Quarantine failed, malformed or unidentifiable records from the landing zone.

    Returns the full quarantine table.
    """
    read_table = partial(landing.table, optional=True)
    rejected_responses_df = rejected_responses(
        read_table("search_pages"),
        read_table("vacancy_details"),
        read_table("rate_documents"),
        read_table("feed_files"),
    )
    store.quarantine.add(
        rejected_responses_df.unionByName(rejected_postings(read_table("raw_postings")))
    )
    return store.quarantine.read()

"""Run the daily job and log each run's status, duration and missing input to the store."""

import time
from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.jobs.collect import group_errors_by_source
from vacanta.jobs.etl import Outcome, run_daily
from vacanta.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, build_schema
from vacanta.sources import Source
from vacanta.sources.landing import Landing
from vacanta.storage.store import Store
from vacanta.storage.warehouse import Warehouse
from vacanta.unreadable import retry_skipping_unreadable_files
from vacanta.vocabulary import BOARD_COLLECTOR

_COUNTS_SCHEMA = build_schema(
    raw_rows=LONG, clean_rows=LONG, inserted_rows=LONG, missing_details=LONG
)
RUN_LOG_SCHEMA = build_schema(
    build_schema(run_date=DATE, outcome=STRING),
    _COUNTS_SCHEMA,
    fallback_rates=BOOLEAN,
    run_seconds=DOUBLE,
)

_JOB_NAME = "daily"


def run_daily_with_log(
    landing: Landing, sources: Mapping[str, Source], store: Store, warehouse: Warehouse
) -> Outcome:
    """Run the daily job and write a log entry for each landed or requested run, even on failure.

    In addition to the ``RUN_LOG_SCHEMA`` fields, an entry holds the start time and either the
    errors per failed source or the fatal error. Runs processed together report the same duration.
    """
    started_at = datetime.now(UTC)
    timer_start = time.monotonic()

    def write_log(
        run_date: date | None, status: str, run_seconds: float, **extra_fields: object
    ) -> None:
        base_fields = {
            "run_date": run_date,
            "outcome": status,
            "started_at": started_at.isoformat(),
        }
        entry = {
            **base_fields,
            "run_seconds": run_seconds,
            **dict.fromkeys(_COUNTS_SCHEMA.names, 0),
            **extra_fields,
        }
        store.keep_log(_JOB_NAME, entry, run_date)

    run_dates = set(landing.run_dates or ())
    rate_dates = set()
    try:
        run_dates |= _get_landed_dates(landing)
        rates = landing.rates()
        rate_dates = _days(rates.readable_part()[0].quoted_days())
        outcome = run_daily(sources, rates, store, warehouse)
    except Exception as error:
        run_seconds = time.monotonic() - timer_start
        for day in run_dates or [None]:
            write_log(
                day,
                "failed",
                run_seconds,
                fallback_rates=day not in rate_dates,
                error=str(error),
            )
        raise

    run_seconds, counts = time.monotonic() - timer_start, _count_rows_by_day(outcome)
    failed_sources = group_errors_by_source(outcome.failures)
    # If sources failed and no run date is known, write a single entry without a date.
    for day in run_dates | set(counts) or [None] * bool(failed_sources):
        status = "finished" if day in counts else "no_records"
        extra_fields = {
            "fallback_rates": day not in rate_dates,
            "failed_sources": failed_sources,
        }
        write_log(day, status, run_seconds, **counts.get(day, {}), **extra_fields)
    return outcome


def read_run_logs(store: Store) -> DataFrame:
    """Read the daily job's logs, with one row per execution and run date."""
    return store.logs(_JOB_NAME, RUN_LOG_SCHEMA)


def _days(df: DataFrame) -> set[date]:
    return set(df.agg(F.collect_set("run_date")).first()[0])


def _get_landed_dates(landing: Landing) -> set[date]:
    def read_run_dates(name: str, skipping: Collection[str]) -> set[date]:
        return _days(landing.table(name, optional=True, skipping=skipping))

    tables = ("search_pages", "channel_messages")
    return set().union(
        *(
            retry_skipping_unreadable_files(partial(read_run_dates, name))[0]
            for name in tables
        )
    )


def _count_rows_by_day(outcome: Outcome) -> dict[date, dict[str, int]]:
    is_missing_details = (F.col("collector") == BOARD_COLLECTOR) & F.isnull("fetch_id")
    stage_dfs = (
        outcome.raw,
        outcome.clean,
        outcome.inserted,
        outcome.raw.filter(is_missing_details),
    )
    counts = defaultdict(dict)
    for metric, df in zip(_COUNTS_SCHEMA.names, stage_dfs):
        dated_df = df.withColumnRenamed("loaded_on", "run_date")
        for day, count in dated_df.groupBy("run_date").count().collect():
            counts[day][metric] = count
    return counts

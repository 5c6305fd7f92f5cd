"""Command-line interface with one subcommand per job.

Each subcommand prints its report as JSON. The exit status is 0 on success, and 1 if the job or
one of its validation checks fails.
"""

import json
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.jobs import etl, inspection, load, reporting
from vacanta.jobs.collect import collect, count_by, group_errors_by_source
from vacanta.jobs.run_log import run_daily_with_log
from vacanta.operators.costly import repartition_if_small
from vacanta.plans.objects import archive_gaps
from vacanta.plans.quality import warehouse_quality
from vacanta.queries import catalogue
from vacanta.session import local_settings, start_session
from vacanta.sources import Source
from vacanta.sources.channels import DEFAULT_SETTINGS, ChannelSettings
from vacanta.sources.landing import Landing
from vacanta.sources.objects import list_objects, normalize_partition_paths
from vacanta.sources.tables import read_table, stream_table
from vacanta.storage.store import Store
from vacanta.storage.warehouse import Warehouse
from vacanta.streaming.channel_posts import ChannelPostsJob
from vacanta.streaming.counts import IntakeCountsJob, SkillDemandJob
from vacanta.streaming.detail_join import DetailJoinJob
from vacanta.streaming.ingest import IngestJob
from vacanta.streaming.postings import (
    DeduplicationJob,
    ListingSessionsJob,
    SalaryChangesJob,
)

log = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], int | None]

MAX_PRINTED_ROWS = 100_000

# Maps each stream name to its job class and input tables.
STREAMS = {
    "dedupe": (DeduplicationJob, ["raw_postings"]),
    "intake-counts": (IntakeCountsJob, ["raw_postings"]),
    "salary-changes": (SalaryChangesJob, ["raw_postings"]),
    "listing-spells": (ListingSessionsJob, ["raw_postings"]),
    "channel-posts": (ChannelPostsJob, ["channel_messages"]),
    "skill-demand": (SkillDemandJob, ["warehouse_jobs"]),
    "detail-join": (DetailJoinJob, ["search_pages", "vacancy_details"]),
}


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


OPTIONS = {
    "--input": {"help": "folder of input tables"},
    "--store": {"help": "root of the archives, reports and quarantine"},
    "--warehouse": {"help": "folder of the warehouse table"},
    "--output": {"help": "folder to write to"},
    "--inventory": {
        "help": "input folder whose store_objects spare listing a large store"
    },
    "--dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "days to cover (default: all)",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "the replay day (default: the archive's last)",
    },
    "--as-of": {
        "type": _parse_timestamp,
        "help": "the instant to count back from (default: now)",
    },
    "--since": {
        "type": _parse_timestamp,
        "help": "read only jobs published from this instant on",
    },
    "--before": {
        "type": _parse_timestamp,
        "help": "read only jobs published before this instant",
    },
    "--view": {"default": "jobs", "help": "name in the catalog (default: %(default)s)"},
    "--channels": {"nargs": "+", "help": "channels to collect (default: all)"},
    "--keywords": {
        "nargs": "+",
        "default": DEFAULT_SETTINGS.keywords,
        "help": "relevance terms",
    },
    "--limit": {
        "type": int,
        "default": DEFAULT_SETTINGS.limit,
        "help": "messages per channel",
    },
    "--link-base": {
        "default": DEFAULT_SETTINGS.link_base,
        "help": "start of links to messages",
    },
    "--with-feeds": {
        "action": "store_true",
        "help": "also take the added collectors' files",
    },
    "--every": {
        "help": "keep running, and look for new data this often, e.g. '5 minutes'"
    },
    "--finish": {
        "action": "store_true",
        "help": "the input has ended: release what still waits",
    },
    "statement": {
        "nargs": "?",
        "help": "a SELECT (default: the row count and five rows)",
    },
    "stream": {"choices": sorted(STREAMS)},
    "query": {
        "choices": sorted(catalogue()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}
CHANNEL_OPTIONS = ("--channels", "--keywords", "--limit", "--link-base")

_parser = ArgumentParser("vacanta", description=__doc__)
_parser.add_argument("--local", type=int, metavar="CORES", help="run on this machine")
_parser.add_argument(
    "--conf",
    action="append",
    default=[],
    metavar="KEY=VALUE",
    help="override a Spark setting",
)
_commands = _parser.add_subparsers(dest="command", required=True, metavar="command")


def command(
    name: str, *required: str, optional: Sequence[str] = ()
) -> Callable[[Handler], Handler]:
    """Register the decorated function as a subcommand that accepts the given ``OPTIONS``."""

    def register(handler: Handler) -> Handler:
        parser = _commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in required:
            parser.add_argument(option, **OPTIONS[option]).required = True
        for option in optional:
            parser.add_argument(option, **OPTIONS[option])
        parser.set_defaults(handler=handler)
        return handler

    return register


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit status, creating a Spark session if none is given."""
    options = _parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        return options.handler(spark or _create_session(options), options) or 0
    except Exception:
        log.exception("%s failed", options.command)
        return 1


@command("create-warehouse", "--warehouse", optional=["--input"])
def create_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Create the warehouse if it does not exist, and import warehouse_jobs if --input is set."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.create()
    if options.input:
        warehouse.import_jobs(read_table(spark, options.input, "warehouse_jobs"))
    _print_rows(
        inspection.summarize_by_month(warehouse.read()).orderBy("published_month")
    )


@command(
    "daily",
    "--input",
    "--store",
    "--warehouse",
    optional=["--dates", "--with-feeds", *CHANNEL_OPTIONS],
)
def daily(spark: SparkSession, options: Namespace) -> None:
    """Collect, archive, clean and load the landed runs, writing a log for each run."""
    start = time.monotonic()
    landing = Landing(
        spark, options.input, options.dates, _build_channel_settings(options)
    )
    sources = landing.daily_sources() | (
        {"feeds": landing.feeds} if options.with_feeds else {}
    )
    store = Store(spark, options.store)
    warehouse = Warehouse(spark, options.warehouse)
    outcome = run_daily_with_log(landing, sources, store, warehouse)
    _print_report({**outcome.report(), "run_seconds": time.monotonic() - start})


@command("collect-vacancies", "--input", "--store", optional=["--dates"])
def collect_vacancies(spark: SparkSession, options: Namespace) -> None:
    """Archive postings from the vacancy board."""
    _collect(
        spark, "board", Landing(spark, options.input, options.dates).board, options
    )


@command(
    "collect-channels", "--input", "--store", optional=["--dates", *CHANNEL_OPTIONS]
)
def collect_channels(spark: SparkSession, options: Namespace) -> None:
    """Archive relevant posts from the chat channels."""
    landing = Landing(
        spark, options.input, options.dates, _build_channel_settings(options)
    )
    _collect(spark, "channels", landing.channels, options)


@command("collect-feeds", "--input", "--store", optional=["--dates"])
def collect_feeds(spark: SparkSession, options: Namespace) -> None:
    """Archive postings from the additional collectors' feed files."""
    _collect(
        spark, "feeds", Landing(spark, options.input, options.dates).feeds, options
    )


@command("transform", "--input", "--store", optional=["--dates"])
def transform(spark: SparkSession, options: Namespace) -> None:
    """Clean the raw_postings input table and write the result to the clean archive."""
    landing = Landing(spark, options.input, options.dates)
    raw_df = repartition_if_small(landing.table("raw_postings"))
    store = Store(spark, options.store)
    _run_with_log(
        "transform", lambda: etl.clean_runs(raw_df, landing.rates(), store), store
    )


@command("replay", "--input", "--store", "--warehouse", optional=["--day"])
def replay(spark: SparkSession, options: Namespace) -> None:
    """Reprocess the entire raw archive as one batch and load jobs missing from the warehouse."""
    store = Store(spark, options.store)
    warehouse = Warehouse(spark, options.warehouse)
    rates = Landing(spark, options.input).rates()
    _run_with_log(
        "replay", lambda: etl.replay(rates, store, warehouse, options.day), store
    )


@command("load", "--input", "--warehouse", optional=["--dates"])
def load_staged(spark: SparkSession, options: Namespace) -> None:
    """Insert new jobs from the staged_jobs input table, batch by batch."""
    staged_df = Landing(spark, options.input, options.dates).table("staged_jobs")
    _print_rows(
        load.load_batches(staged_df, Warehouse(spark, options.warehouse)).orderBy(
            "run_date"
        )
    )


@command("merge", "--input", "--store", "--warehouse", optional=["--dates"])
def merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert staged jobs: insert new jobs and update changed salaries on existing ones."""
    staged_df = Landing(spark, options.input, options.dates).table("staged_jobs")
    quarantine = Store(spark, options.store).quarantine
    changes_df = load.merge_salaries(
        staged_df, Warehouse(spark, options.warehouse), quarantine
    )
    _print_report(count_by(changes_df, "outcome"))


@command("reclassify", "--warehouse")
def reclassify(spark: SparkSession, options: Namespace) -> None:
    """Update stored jobs whose labels do not match the current classification rules."""
    _print_report(
        {"corrected_rows": load.reclassify(Warehouse(spark, options.warehouse)).count()}
    )


@command("compact", "--warehouse")
def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small warehouse files and list the directories that are no longer referenced."""
    _print_report({"unused_folders": Warehouse(spark, options.warehouse).compact()})


@command("publish", "--warehouse", optional=["--view"])
def publish(spark: SparkSession, options: Namespace) -> None:
    """Register the warehouse in the catalog as a view that reflects subsequent writes."""
    Warehouse(spark, options.warehouse).publish(options.view)
    _print_report({"view": options.view})


@command("report", "--store", "--warehouse", optional=["--dates"])
def report(spark: SparkSession, options: Namespace) -> None:
    """Write a JSON market summary for each day."""
    jobs_df = Warehouse(spark, options.warehouse).read()
    reports_df = reporting.write_daily_reports(
        jobs_df, Store(spark, options.store), options.dates
    )
    _print_report({"reports": reports_df.count()})


@command("quarantine", "--input", "--store", optional=["--dates"])
def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Quarantine failed, malformed and unidentifiable input records."""
    landing = Landing(spark, options.input, options.dates)
    _print_report(
        count_by(
            reporting.quarantine_landing(landing, Store(spark, options.store)), "origin"
        )
    )


@command("verify", "--warehouse", optional=["--store", "--inventory", "--as-of"])
def verify(spark: SparkSession, options: Namespace) -> int:
    """Summarize the warehouse and store contents; fail if the warehouse is empty."""
    jobs_df = Warehouse(spark, options.warehouse).read()
    objects_df = (
        _list_store_objects(spark, options)
        if options.store or options.inventory
        else None
    )
    summary_df = inspection.verify_storage(
        jobs_df, objects_df, options.as_of or datetime.now(UTC)
    )
    summary = json.loads(_to_json(summary_df).first()[0])
    _print_report(summary)
    preview_columns = ("source", "title", "company", "role_category", "collected_at")
    _print_rows(inspection.get_latest_jobs(jobs_df).select(*preview_columns))
    return summary["exit_status"]


@command("check", "--warehouse")
def check(spark: SparkSession, options: Namespace) -> int:
    """Run data quality checks on the warehouse; fail unless all of them pass."""
    checks = warehouse_quality(Warehouse(spark, options.warehouse).read()).collect()
    _print_report({row.check_name: row.violations for row in checks})
    return 0 if all(row.passed for row in checks) else 1


@command("gaps", "--store", optional=["--inventory"])
def gaps(spark: SparkSession, options: Namespace) -> None:
    """List the dates that were never collected, or that need a replay or a report."""
    daily_status_df = archive_gaps(
        normalize_partition_paths(_list_store_objects(spark, options))
    )
    _print_rows(
        daily_status_df.filter(F.col("state") != "complete").orderBy("run_date")
    )


@command(
    "sql", "--warehouse", optional=["statement", "--output", "--since", "--before"]
)
def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SELECT statement against the jobs table."""
    jobs_df = Warehouse(spark, options.warehouse).read(options.since, options.before)
    if not options.statement:
        _print_rows(inspection.run_select(jobs_df, inspection.ROW_COUNT_SQL))
    _write_or_print(
        inspection.run_select(jobs_df, options.statement or inspection.PREVIEW_SQL),
        options.output,
    )


@command("query", "query", "--input", optional=["--output"])
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named analytical query against the input tables."""
    _write_or_print(catalogue()[options.query](spark, options.input), options.output)


@command(
    "ingest", "--input", "--store", "--warehouse", "--output", optional=["--every"]
)
def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load new raw archive files into the warehouse, storing the checkpoint under --output."""
    store = Store(spark, options.store)
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.check()
    job = IngestJob(
        options.output, warehouse, store.quarantine, Landing(spark, options.input).rates
    )
    job.start(store.raw.stream(), every=options.every).awaitTermination()


@command("stream", "stream", "--input", "--output", optional=["--every", "--finish"])
def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job to update its output table from new files in the input tables."""
    job_class, tables = STREAMS[options.stream]
    job = job_class(spark, options.output)
    streams = [
        stream_table(spark, options.input, name, job.batch_bytes) for name in tables
    ]
    job.start(*streams, every=options.every).awaitTermination()
    if options.finish:
        job.finish()
    _print_report({"rows": job.result().count()})


def _create_session(options: Namespace) -> SparkSession:
    settings = local_settings(options.local) if options.local else {}
    overrides = dict(setting.split("=", 1) for setting in options.conf)
    return start_session(f"vacanta {options.command}", settings | overrides)


def _build_channel_settings(options: Namespace) -> ChannelSettings:
    return ChannelSettings(
        options.channels, options.keywords, options.limit, options.link_base
    )


def _collect(
    spark: SparkSession, source_name: str, source: Source, options: Namespace
) -> None:
    result = collect(source_name, source, Store(spark, options.store))
    failures = group_errors_by_source(result.failures)
    _print_report(
        {"raw_rows": count_by(result.postings, "source"), "failures": failures}
    )


def _list_store_objects(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.inventory:
        return read_table(spark, options.inventory, "store_objects")
    return list_objects(spark, options.store)


def _run_with_log(
    job_name: str, run_job: Callable[[], etl.Outcome], store: Store
) -> None:
    start = time.monotonic()
    report = {"started_at": datetime.now(UTC).isoformat()}
    try:
        report |= run_job().report()
    except Exception as error:
        report["error"] = str(error)
        raise
    finally:
        report["run_seconds"] = time.monotonic() - start
        store.keep_log(job_name, report)
    _print_report(report)


def _write_or_print(df: DataFrame, output_path: str | None) -> None:
    """Write the result as Parquet from the executors, or print it if no output path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        _print_rows(df)


def _print_report(report: dict) -> None:
    print(json.dumps(report, ensure_ascii=False))


def _to_json(df: DataFrame) -> DataFrame:
    return df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"})
    )


def _print_rows(df: DataFrame) -> None:
    lines = _to_json(df).take(MAX_PRINTED_ROWS + 1)
    if len(lines) > MAX_PRINTED_ROWS:
        raise ValueError(f"a result of over {MAX_PRINTED_ROWS} rows needs --output")
    for (line,) in lines:
        print(line)

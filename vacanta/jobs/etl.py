"""ETL jobs that transform raw postings and load the clean archive and the warehouse.

Each job processes all of its runs in a single pass and a single warehouse commit. All jobs are
idempotent: they can be interrupted at any point and rerun without losing or duplicating records.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.functions.identity import has_required_fields, collection_position
from vacanta.jobs.collect import (
    CollectionResult,
    ReadFailure,
    count_by,
    group_errors_by_source,
    read_sources,
    record_failures,
)
from vacanta.operators.ranking import Columns, first_per_group
from vacanta.plans.quality import rejected_postings
from vacanta.plans.transform import filter_identifiable, transform
from vacanta.schemas import LONG, REQUIRED_RAW_COLUMNS, create_empty_df, build_schema
from vacanta.sources import Source
from vacanta.sources.rates import RateTable
from vacanta.storage.archive import (
    ARCHIVED_POSTING,
    CLEAN_POSTING,
    RUN_ORDER,
    to_archive_schema,
)
from vacanta.storage.store import Store
from vacanta.storage.warehouse import STORED_JOB, Warehouse

# Collected postings also carry the ID of the detail fetch used to enrich them.
COLLECTED_POSTING = build_schema(ARCHIVED_POSTING, fetch_id=LONG)


@dataclass(frozen=True)
class Outcome:
    """The raw, clean and inserted rows of a job, and any read failures.

    If ``raw`` has a ``copies`` column, it holds the number of input rows each row represents.
    """

    raw: DataFrame
    clean: DataFrame
    inserted: DataFrame
    failures: Sequence[ReadFailure] = ()

    @classmethod
    def empty(
        cls, spark: SparkSession, failures: Sequence[ReadFailure] = ()
    ) -> "Outcome":
        schemas = (COLLECTED_POSTING, CLEAN_POSTING, STORED_JOB)
        return cls(*[create_empty_df(spark, schema) for schema in schemas], failures)

    def report(self) -> dict:
        """Return row counts per stage, using written files to avoid counting task retries twice."""
        row_count = F.sum("copies") if "copies" in self.raw.columns else F.count("*")
        raw_counts = dict(
            self.raw.groupBy("collector").agg(row_count).sort("collector").collect()
        )
        valid_count = (
            filter_identifiable(self.raw).agg(F.zeroifnull(row_count)).first()[0]
        )
        clean_count = self.clean.count()
        return {
            "raw_rows": raw_counts,
            "failed_sources": group_errors_by_source(self.failures),
            "rejected_rows": sum(raw_counts.values()) - valid_count,
            "duplicates_removed": valid_count - clean_count,
            "clean_rows": clean_count,
            "inserted_rows": self.inserted.count(),
        }


def clean_runs(
    raw_df: DataFrame, rates: RateTable, store: Store, order_by: Columns = ("seq",)
) -> Outcome:
    """Quarantine invalid rows, transform the rest, and overwrite their clean archive partitions."""
    run_dates = _admit(raw_df, store)
    if not run_dates:
        return Outcome.empty(raw_df.sparkSession)
    failures = _write_clean_archive(raw_df, rates, store, order_by)
    empty_outcome = Outcome.empty(raw_df.sparkSession, failures)
    return replace(empty_outcome, raw=raw_df, clean=store.processed.read(run_dates))


def run_daily(
    sources: Mapping[str, Source], rates: RateTable, store: Store, warehouse: Warehouse
) -> Outcome:
    """Collect, archive, clean and load all runs provided by the sources.

    Missing or unreadable input is reported without failing the job. It is backfilled from the raw
    archive, so a rerun never drops data that a day already had. Within a run, collectors take
    precedence in name order, so a job's board posting is preferred over a channel's duplicate.
    """
    warehouse.check()
    readers = {
        name: partial(_read_source_postings, source) for name, source in sources.items()
    }
    collected = read_sources(warehouse.spark, readers)
    record_failures(collected.failures, store)
    if collected.postings.isEmpty():
        return Outcome.empty(warehouse.spark, collected.failures)
    store.raw.append(collected.postings)
    if collected.failures:
        collected = _backfill_from_archive(collected, store)

    cleaned = clean_runs(collected.postings, rates, store, RUN_ORDER)
    inserted_df = warehouse.insert(cleaned.clean, ["run_date", *RUN_ORDER])
    return replace(
        cleaned, inserted=inserted_df, failures=[*collected.failures, *cleaned.failures]
    )


def replay(
    rates: RateTable, store: Store, warehouse: Warehouse, run_date: date | None = None
) -> Outcome:
    """Reprocess the entire raw archive as one batch and load jobs missing from the warehouse.

    ``run_date`` selects the exchange rates and the output partition, and defaults to the latest
    archived date. Postings and jobs are deduplicated across all dates, keeping the first record
    by collector and date.
    """
    warehouse.check()
    readers = {
        name: partial(_read_deduplicated_archive, store, name)
        for name in store.raw.collectors()
    }
    collected = read_sources(warehouse.spark, readers)
    record_failures(collected.failures, store)
    raw_df = collected.postings
    if not _admit(raw_df.drop("copies", "last_day"), store):
        return Outcome.empty(warehouse.spark, collected.failures)

    run_date = run_date or raw_df.agg(F.max("last_day")).first()[0]
    batch_df = raw_df.withColumns(
        {"archived_on": F.col("run_date"), "run_date": F.lit(run_date)}
    )
    failures = _write_clean_archive(
        batch_df, rates, store, ("collector", "archived_on", "seq", "position")
    )
    clean_df = store.processed.read([run_date])
    inserted_df = warehouse.insert(clean_df, ["collector", "seq", "position"])
    return Outcome(raw_df, clean_df, inserted_df, [*collected.failures, *failures])


def _read_deduplicated_archive(
    store: Store, collector: str, skipping: Collection[str] = ()
) -> DataFrame:
    """Read and deduplicate a collector's archive, adding ``copies`` and ``last_day`` per posting.

    A posting is archived every day it is listed, so this step removes most of the rows.
    """
    archive_df = store.raw.read(collector, skipping=skipping)
    record = F.struct(*archive_df.columns)
    is_valid = has_required_fields(REQUIRED_RAW_COLUMNS)
    dedup_key = F.when(is_valid, F.col("external_id")).otherwise(
        F.sha2(F.to_json(record), 256)
    )
    return (
        archive_df.groupBy(dedup_key)
        .agg(
            F.min_by(record, F.struct("run_date", "seq", "position")).alias("first"),
            F.count("*").alias("copies"),
            F.max("run_date").alias("last_day"),
        )
        .select("first.*", "copies", "last_day")
    )


def _read_source_postings(source: Source, skipping: Collection[str] = ()) -> DataFrame:
    """Read a source into the common schema. Its ``seq`` only orders rows within that source."""
    default_position = collection_position(F.lit(""), F.col("seq"), F.lit(0), F.lit(0))
    return to_archive_schema(source(skipping=skipping), COLLECTED_POSTING).withColumns(
        {
            "position": F.coalesce("position", default_position),
            "seq": F.lit(None).cast(LONG),
        }
    )


def _backfill_from_archive(
    collected: CollectionResult, store: Store
) -> CollectionResult:
    """Backfill collectors that were not fully read, using the archive for the same run dates."""
    failed_sources = {failure.source for failure in collected.failures}
    complete_sources = {
        name: df
        for name, df in collected.by_source.items()
        if name not in failed_sources
    }
    complete_collectors = count_by(
        replace(collected, by_source=complete_sources).postings, "collector"
    )
    run_dates = collected.postings.agg(F.collect_set("run_date")).first()[0]

    def backfill_collector(collector: str, skipping: Collection[str] = ()) -> DataFrame:
        incoming_df = collected.postings.filter(F.col("collector") == collector)
        archived_df = _read_source_postings(
            partial(store.raw.read, collector, run_dates), skipping
        )
        # Every run for a date archives its own copy of a posting. Keep the most complete one.
        order_by = [
            F.length("description").desc(),
            F.size("skills").desc(),
            F.desc("fetch_id"),
        ]
        dedup_keys = ["run_date", "position", "external_id"]
        return first_per_group(
            archived_df.unionByName(incoming_df), dedup_keys, order_by
        )

    to_backfill = [
        name for name in store.raw.collectors() if name not in complete_collectors
    ]
    backfilled = read_sources(
        store.spark,
        {f"raw/{name}": partial(backfill_collector, name) for name in to_backfill},
    )
    return CollectionResult(
        store.spark,
        {**complete_sources, **backfilled.by_source},
        [*collected.failures, *backfilled.failures],
    )


def _admit(raw_df: DataFrame, store: Store) -> list[date]:
    """Quarantine any invalid rows and return the distinct run dates in the input."""
    is_invalid = ~has_required_fields(REQUIRED_RAW_COLUMNS)
    run_dates, has_invalid_rows = raw_df.agg(
        F.collect_set("run_date"), F.bool_or(is_invalid)
    ).first()
    if has_invalid_rows:
        store.quarantine.add(rejected_postings(raw_df))
    return run_dates


def _write_clean_archive(
    raw_df: DataFrame, rates: RateTable, store: Store, order_by: Columns
) -> list[ReadFailure]:
    """Transform and write the rows, using fallback rates for dates whose rates are unreadable."""
    readable_rates, skipped_files = rates.readable_part()
    failures = [ReadFailure("rates", *entry) for entry in skipped_files.items()]
    record_failures(failures, store)
    store.processed.replace_days(transform(raw_df, readable_rates, order_by))
    return failures

"""Collect raw postings from the landing zone and archive them.

To add a source, write a function matching the ``Source`` signature and pass it to ``collect`` or
to the daily job.
"""

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vacanta.schemas import create_empty_df
from vacanta.scratch import get_checkpoint_root, materialize
from vacanta.sources import Source
from vacanta.storage.archive import ARCHIVED_POSTING
from vacanta.storage.quarantine import REJECTED_RECORD
from vacanta.storage.store import Store
from vacanta.unreadable import is_missing_input_error, retry_skipping_unreadable_files

log = logging.getLogger(__name__)

MAX_CONCURRENT_SOURCES = 4


class ReadFailure(NamedTuple):
    """A failed read of one source file, or of the entire source if ``path`` is None."""

    source: str
    path: str | None
    error: str


@dataclass(frozen=True)
class CollectionResult:
    """The postings from each available source, and any read failures."""

    spark: SparkSession
    by_source: Mapping[str, DataFrame]
    failures: Sequence[ReadFailure]

    @property
    def postings(self) -> DataFrame:
        source_dfs = self.by_source.values() or [
            create_empty_df(self.spark, ARCHIVED_POSTING)
        ]
        return reduce(DataFrame.unionByName, source_dfs)


def collect(name: str, source: Source, store: Store) -> CollectionResult:
    """Read one source and append its postings to the raw archive.

    Raises ``RuntimeError`` if there were read failures and no postings were read.
    """
    collected = read_sources(store.spark, {name: source})
    record_failures(collected.failures, store)
    if collected.failures and collected.postings.isEmpty():
        raise RuntimeError(
            f"nothing of {name} could be read: {collected.failures[0].error}"
        )
    store.raw.append(collected.postings)
    return collected


def read_sources(
    spark: SparkSession, sources: Mapping[str, Source]
) -> CollectionResult:
    """Read sources that share a schema concurrently, isolating read failures per source.

    Each source is materialized here because, with lazy evaluation, a corrupt file would otherwise
    fail a later step shared by all sources. Missing sources and unreadable files are reported and
    skipped. Any other error is raised, since continuing would lose valid data.
    """

    def read_source(name: str) -> tuple[DataFrame | None, list[ReadFailure]]:
        try:
            postings_df, skipped_files = retry_skipping_unreadable_files(
                lambda paths: materialize(sources[name](skipping=paths), "collected")
            )
        except Exception as error:
            if not is_missing_input_error(error):
                raise
            return None, [ReadFailure(name, None, str(error).partition("\n")[0])]
        return postings_df, [
            ReadFailure(name, *entry) for entry in skipped_files.items()
        ]

    # A local session sets its checkpoint directory on first use. Do that now to avoid a race.
    get_checkpoint_root(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_SOURCES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(read_source), name)
            for name in sources
        ]
    results = dict(zip(sources, (future.result() for future in futures)))
    return CollectionResult(
        spark,
        {name: df for name, (df, _) in results.items() if df is not None},
        [failure for _, failures in results.values() for failure in failures],
    )


def record_failures(failures: Sequence[ReadFailure], store: Store) -> None:
    """Log a warning for each read failure and record it in quarantine under today's UTC date."""
    today = datetime.now(UTC).date()
    rejected_records = []
    for source, path, error in failures:
        log.warning("going on without %s: %s", path or source, error)
        reason = "unreadable" if path else "absent"
        rejected_records.append(("input_files", path or source, today, reason, error))
    if rejected_records:
        store.quarantine.add(
            store.spark.createDataFrame(rejected_records, REJECTED_RECORD)
        )


def group_errors_by_source(failures: Sequence[ReadFailure]) -> dict[str, list[str]]:
    """Group error messages by source for reporting."""
    return {
        failure.source: [f.error for f in failures if f.source == failure.source]
        for failure in failures
    }


def count_by(df: DataFrame, column: str) -> dict[str, int]:
    """Count rows by a low-cardinality column, such as the collector, for reporting."""
    return {
        str(value): count
        for value, count in df.groupBy(column).count().sort(column).collect()
    }

"""The ``jobs`` warehouse table: one row per fingerprint, loaded atomically.

Files are partitioned by publication month and sorted by the columns that dashboards filter on,
so publication ranges use partition pruning and other filters skip data by Parquet statistics.
"""

from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.files import FileSystem, escape_glob
from vacanta.functions.constants import nested_literal
from vacanta.functions.dates import to_utc_date
from vacanta.functions.identity import has_required_fields
from vacanta.functions.skills import skills_or_empty
from vacanta.operators.joins import prefilter_by_batch_keys
from vacanta.operators.ranking import Columns, first_per_group
from vacanta.schemas import (
    DATE,
    JOB,
    LONG,
    REQUIRED_JOB_COLUMNS,
    STRING,
    TIMESTAMP,
    conform_keeping_extras,
    conform_to_schema,
    build_schema,
)
from vacanta.scratch import ScratchSpace
from vacanta.storage.table import (
    ConcurrentWriteError,
    PartitionFilter,
    Table,
    Version,
    everything,
    nothing,
)

STORED_JOB = build_schema(
    build_schema(job_id=LONG),
    JOB,
    created_at=TIMESTAMP,
    loaded_on=DATE,
    published_month=STRING,
)
FILTER_COLUMNS = ("role_category", "remote_type", "source", "location", "published_at")

_NULL_MONTH_PARTITION = "none"

# ``monotonically_increasing_id`` stores the row number within a partition in its lowest bits.
_ROW_BITS = 33


class WarehouseUnusableError(RuntimeError):
    """Raised when the table does not exist or cannot be read."""


class ConstraintError(ValueError):
    """Raised when a row is missing a required value. The whole batch is rejected."""


class Warehouse:
    """The jobs table at ``path``. If two writers conflict, the later commit fails cleanly."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = Table(spark, path, STORED_JOB, "published_month", FILTER_COLUMNS)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        version = self._table.current()
        if not version.number:
            with suppress(ConcurrentWriteError):
                version.commit()

    def check(self) -> None:
        """Raise ``WarehouseUnusableError`` unless the table exists and is readable."""
        try:
            self.read().isEmpty()
        except WarehouseUnusableError:
            raise
        except Exception as error:
            raise WarehouseUnusableError(
                f"cannot read {self._table.path}: {error}"
            ) from error

    def read(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> DataFrame:
        """Return a snapshot of the jobs, optionally only those published in ``[since, before)``.

        Partitions outside the range are pruned before file listing. Later loads do not change
        the result.
        """
        if not (since or before):
            return self._current().read()
        first_month = f"{since.astimezone(UTC):%Y-%m}" if since else ""
        last_month = (
            f"{before.astimezone(UTC) - timedelta.resolution:%Y-%m}"
            if before
            else "9999-12"
        )
        jobs = self._current().read(
            lambda month: month != _NULL_MONTH_PARTITION
            and first_month <= month <= last_month
        )
        if since:
            jobs = jobs.filter(F.col("published_at") >= since)
        return jobs.filter(F.col("published_at") < before) if before else jobs

    def publish(self, view: str = "jobs") -> None:
        """Register the jobs as a catalog view that other tools can query with plain SQL.

        The view points to the folders of one table version and is updated on every later write.
        """
        version = self._current()
        _create_or_replace_view(view, version)
        views = version.notes.get("views", [])
        if view not in views:
            version.noting(views=[*views, view]).commit()

    def import_jobs(self, jobs: DataFrame) -> DataFrame:
        """Import rows from a previous warehouse, preserving their ids and values.

        Run this before the first load, whose ids continue from the highest imported id.
        """
        version = self._current()
        df = conform_to_schema(jobs, STORED_JOB)
        _validate_required_keys(df, "job_id")
        # Exports rarely have duplicate fingerprints, and checking is cheaper than shuffling full rows.
        key_stats = df.groupBy("fingerprint").agg(
            F.count("*").alias("n"), F.min("job_id").alias("id")
        )
        has_duplicates, max_id = key_stats.agg(
            F.max("n") > 1, F.zeroifnull(F.max("id"))
        ).first()
        deduplicated = (
            first_per_group(df, ["fingerprint"], ["job_id"]) if has_duplicates else df
        )
        new_jobs = deduplicated.join(
            _read_stored_fingerprints(version, df), "fingerprint", "left_anti"
        )
        updated_version = version.noting(
            last_job_id=max(_get_max_job_id(version), max_id)
        )
        return _commit_version(updated_version, _with_published_month(new_jobs)).since(
            version
        )

    def insert(self, batch: DataFrame, order_by: Columns) -> DataFrame:
        """Insert rows with new fingerprints and return them as stored.

        Existing rows are never updated. The batch is deduplicated by fingerprint, keeping the
        first row by ``order_by``. Missing columns become null, extra columns are dropped, and
        ``run_date`` is stored as ``loaded_on``. The batch is read more than once, so it should
        be materialized or cached.
        """
        version = self._current()
        df = conform_keeping_extras(batch, JOB)
        _validate_required_keys(df)
        deduplicated = first_per_group(df, ["fingerprint"], order_by)
        new_jobs = deduplicated.join(
            _read_stored_fingerprints(version, df), "fingerprint", "left_anti"
        )
        with ScratchSpace() as scratch:
            updated_version, jobs = _assign_job_ids(new_jobs, version, scratch)
            return _commit_version(updated_version, _with_published_month(jobs)).since(
                version
            )

    def revise(self, transform_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Upsert and return the rows that ``transform_fn`` derives from the stored jobs.

        A row with a ``job_id`` replaces that job and keeps its fingerprint and month; a row
        without one is inserted. Only partitions with an updated job are rewritten. The rows are
        read more than once, so ``transform_fn`` should return a materialized table.
        """
        version = self._current()
        upserts = transform_fn(version.read())
        _validate_required_keys(upserts)
        updates = conform_to_schema(upserts.filter("job_id IS NOT NULL"), STORED_JOB)
        months = set(updates.agg(F.collect_set("published_month")).first()[0])
        unchanged = version.read(months.__contains__).join(
            updates, "fingerprint", "left_anti"
        )
        with ScratchSpace() as scratch:
            updated_version, inserts = _assign_job_ids(
                upserts.filter("job_id IS NULL"), version, scratch
            )
            merged = unchanged.unionByName(updates).unionByName(
                conform_to_schema(inserts, STORED_JOB)
            )
            _commit_version(
                updated_version, _with_published_month(merged), months.__contains__
            )
        return upserts

    def compact(self) -> list[str]:
        """Compact the small files from incremental loads without changing the data.

        Returns the folders that are no longer referenced. They are left for an operator to
        remove, since a reader of an earlier version may still be using them.
        """
        version = self._current()
        return _commit_version(
            version, version.read(), replacing=everything
        ).unused_folders()

    def _current(self) -> Version:
        version = self._table.current()
        if not version.number:
            raise WarehouseUnusableError(
                f"no warehouse was created at {self._table.path}"
            )
        return version


def _commit_version(
    version: Version, df: DataFrame, replacing: PartitionFilter = nothing
) -> Version:
    committed = version.write(df, replacing)
    for view in committed.notes.get("views", ()):
        _create_or_replace_view(view, committed)
    return committed


def _create_or_replace_view(view: str, version: Version) -> None:
    spark = version.table.spark
    path = version.table.path
    if version.folders:
        data_path = escape_glob(
            FileSystem(spark, path).qualified(f"{path}/data")
        ).replace("`", "``")
        month_expr = (
            "regexp_extract(_metadata.file_path, '=([^=/]*)/[^/]*$') AS published_month"
        )
        columns = [*STORED_JOB.names[:-1], month_expr]
        source = f"FROM parquet.`{data_path}/{{{','.join(version.folders)}}}`"
    else:
        columns = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in STORED_JOB
        ]
        source = "WHERE false"
    quoted_name = ".".join(
        "`" + part.replace("`", "``") + "`" for part in view.split(".")
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_name} AS SELECT {', '.join(columns)} {source}"
    )


def _with_published_month(df: DataFrame) -> DataFrame:
    """Add ``published_month``, the UTC month of ``published_at`` as yyyy-MM, or "none"."""
    month = F.substring_index(to_utc_date("published_at").cast("string"), "-", 2)
    return df.withColumn(
        "published_month", F.coalesce(month, F.lit(_NULL_MONTH_PARTITION))
    )


def _read_stored_fingerprints(version: Version, batch: DataFrame) -> DataFrame:
    """Return the stored fingerprints to deduplicate the batch against."""
    stored = version.read().select("fingerprint")
    return (
        prefilter_by_batch_keys(stored, batch, ["fingerprint"])
        if version.folders
        else stored
    )


def _validate_required_keys(df: DataFrame, *extra_columns: str) -> None:
    required = (*extra_columns, *REQUIRED_JOB_COLUMNS)
    if invalid_count := df.filter(~has_required_fields(required)).count():
        raise ConstraintError(f"{invalid_count} rows lack one of {', '.join(required)}")


def _get_max_job_id(version: Version) -> int:
    """Return the highest job id, scanning the table only if it is not in the version metadata."""
    if "last_job_id" in version.notes or not version.folders:
        return version.notes.get("last_job_id", 0)
    return version.read().agg(F.max("job_id")).first()[0]


def _assign_job_ids(
    df: DataFrame, version: Version, scratch: ScratchSpace
) -> tuple[Version, DataFrame]:
    """Add sequential ids and audit columns. Return the updated version and the rows.

    Each Spark partition numbers its own rows. Once these are materialized, cumulative partition
    counts provide the offsets that make the ids contiguous.
    """
    conformed = conform_to_schema(df, build_schema(JOB, run_date=DATE))
    numbered = scratch.table(
        conformed.withColumn("number", F.monotonically_increasing_id()), "jobs"
    )
    partition_id = F.shiftright("number", _ROW_BITS).cast("int")
    counts = dict(numbered.groupBy(partition_id).count().collect())
    sizes = (counts.get(index, 0) for index in range(max(counts, default=0) + 1))
    offsets = list(accumulate(sizes, initial=_get_max_job_id(version)))
    derived_columns = {
        "job_id": nested_literal(offsets, "array<long>")[partition_id]
        + 1
        + F.col("number") % 2**_ROW_BITS,
        "skills": skills_or_empty("skills"),
        "created_at": F.current_timestamp(),
        "loaded_on": F.col("run_date"),
    }
    return version.noting(last_job_id=offsets[-1]), numbered.withColumns(
        derived_columns
    )

"""Date-partitioned archives of raw postings (JSON), clean postings (Parquet) and daily reports."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from vacanta.files import NULL_PARTITION, FileSystem, escape_glob, write_partitioned
from vacanta.functions.dates import format_instant
from vacanta.functions.documents import parse_json_array, extract_raw_fields
from vacanta.functions.identity import collection_position
from vacanta.schemas import (
    DATE,
    JOB,
    LONG,
    POSITION,
    RAW_POSTING,
    STRING,
    TIMESTAMP,
    conform_to_schema,
    create_empty_df,
    build_schema,
)
from vacanta.unreadable import exclude_files

DATE_PARTITION_COLUMNS = ("year", "month", "day")

# Files do not preserve row order, so each record stores a sequence number or collection position.
_ORDER_SCHEMA = build_schema(seq=LONG, position=POSITION)
_RUN_SCHEMA = build_schema(run_date=DATE, collector=STRING)
ARCHIVED_POSTING = build_schema(_RUN_SCHEMA, _ORDER_SCHEMA, RAW_POSTING)
CLEAN_POSTING = build_schema(_RUN_SCHEMA, _ORDER_SCHEMA, JOB, description=STRING)

# Sort order within a run: by sequence number if present, otherwise by collector and position.
RUN_ORDER = ("seq", "collector", "position")

_JSON_LINES_GLOB = "{part-*,*.jsonl}"


def to_archive_schema(
    postings: DataFrame, schema: StructType = ARCHIVED_POSTING
) -> DataFrame:
    """Conform any collector's postings to the archive schema, with timestamps as ISO strings."""
    timestamp_cols = [
        field.name for field in postings.schema if field.dataType == TIMESTAMP
    ]
    iso_cols = {
        name: format_instant(name)
        for name in timestamp_cols
        if name in RAW_POSTING.names
    }
    return conform_to_schema(postings.withColumns(iso_cols), schema)


def _with_date_partitions(df: DataFrame) -> DataFrame:
    parts = F.split(F.col("run_date").cast("string"), "-")
    return df.withColumns(
        {name: parts[index] for index, name in enumerate(DATE_PARTITION_COLUMNS)}
    )


@dataclass(frozen=True)
class RawArchive:
    """Unmodified postings, partitioned by collector and date so that any run can be replayed.

    Writes JSON Lines under ``collector=<name>/year=yyyy/month=MM/day=dd``. Reads also support
    directories without the ``name=`` prefixes, and ``.json`` files containing a single array.
    """

    spark: SparkSession
    path: str

    def append(self, postings: DataFrame) -> None:
        """Append postings with ``collector`` and ``run_date``, leaving existing files unchanged."""
        archive_df = _with_date_partitions(to_archive_schema(postings)).drop("run_date")
        # URL-encode directory names to ASCII, which every store and JVM locale supports.
        encoded_collector = F.replace(
            F.url_encode("collector"), F.lit("+"), F.lit("%20")
        )
        output_df = archive_df.withColumn("collector", encoded_collector)
        write_partitioned(
            output_df,
            self.path,
            ["collector", *DATE_PARTITION_COLUMNS],
            "json",
            "append",
        )

    def collectors(self) -> list[str]:
        """Return the sorted names of collectors with archived data."""
        return sorted(set(map(_parse_collector_name, self._files.children(self.path))))

    def read(
        self,
        collector: str | None = None,
        run_dates: Collection[date] | None = None,
        skipping: Collection[str] = (),
    ) -> DataFrame:
        """Read postings, optionally pruning partitions by collector and date before listing files.

        A corrupt line or file yields a row with its raw text in ``unreadable``. Spark only
        validates the types of a line's selected fields; the jobs select all of them.
        """
        date_globs = [
            day.strftime("/{year=,}%Y/{month=,}%m/{day=,}%d") for day in run_dates or ()
        ]
        patterns = [
            f"{self.path}/{escape_glob(folder)}{date_glob}"
            for folder in self._files.children(self.path)
            if collector in (None, _parse_collector_name(folder))
            for date_glob in ([""] if run_dates is None else date_globs)
        ]
        matched_patterns = list(filter(self._files.last_match, patterns))
        if not matched_patterns:
            return create_empty_df(
                self.spark, build_schema(ARCHIVED_POSTING, unreadable=STRING)
            )
        return _read_postings(lambda: self.spark.read, matched_patterns, skipping)

    def stream(self) -> DataFrame:
        """Stream postings from unprocessed files, parsing them as ``read`` does."""
        self._files.make_folder(self.path)
        return _read_postings(lambda: self.spark.readStream, self.path)

    @property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)


def _parse_collector_name(folder: str) -> str:
    name = unquote(unquote(folder.removeprefix("collector=")))
    return "" if name == NULL_PARTITION else name


def _read_postings(
    reader_factory: Callable[[], DataFrameReader | DataStreamReader],
    paths: str | list[str],
    skipping: Collection[str] = (),
) -> DataFrame:
    file_path = F.col("_metadata.file_path").alias("file_path")
    lines_df = reader_factory().json(
        paths,
        schema=build_schema(_ORDER_SCHEMA, RAW_POSTING, unreadable=STRING),
        columnNameOfCorruptRecord="unreadable",
        pathGlobFilter=_JSON_LINES_GLOB,
        recursiveFileLookup=True,
    )
    arrays_df = (
        reader_factory()
        .text(paths, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True)
        .filter(~F.col("_metadata.file_name").startswith("part-"))
    )
    lines_df, arrays_df = (
        exclude_files(df, skipping).select("*", file_path)
        for df in (lines_df, arrays_df)
    )
    postings = lines_df.unionByName(
        _parse_array_records(arrays_df), allowMissingColumns=True
    )
    # A corrupt line may be partially parsed. Null its ID so it is not treated as a valid posting.
    valid_id = F.when(F.isnull("unreadable"), F.col("external_id"))
    return postings.withColumns(
        {"external_id": valid_id, **_parse_run_from_path(F.col("file_path"))}
    ).select(*ARCHIVED_POSTING.names, "unreadable")


def _parse_array_records(files: DataFrame) -> DataFrame:
    file_name = F.substring_index("file_path", "/", -1)
    return extract_raw_fields(
        files.withColumn("entries", parse_json_array(F.col("value")))
        .withColumn("unreadable", F.when(F.isnull("entries"), F.col("value")))
        .select(
            "file_path",
            "unreadable",
            F.posexplode_outer("entries").alias("at", "entry"),
        )
        .filter(F.isnotnull("at") | F.isnotnull("unreadable"))
        .withColumn(
            "position", collection_position(file_name, F.lit(0), F.lit(0), F.col("at"))
        )
    )


def _parse_run_from_path(file_path: Column) -> dict[str, Column]:
    """Parse the collector and run date from the last four directories of a file URI."""

    def partition_value(levels_up: int) -> Column:
        segment = F.substring_index(
            F.substring_index(file_path, "/", -levels_up - 1), "/", 1
        )
        return F.substring_index(segment, "=", -1)

    def decode(text: Column) -> Column:
        return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # The name is encoded three times: by ``append``, by Spark for the partition, and for the URI.
    collector = decode(
        decode(decode(F.replace(partition_value(4), F.lit(NULL_PARTITION))))
    )
    date_str = F.concat_ws(
        "-", partition_value(3), partition_value(2), partition_value(1)
    )
    return {"collector": collector, "run_date": date_str.try_cast("date")}


@dataclass(frozen=True)
class CleanArchive:
    """Cleaned postings partitioned by date, including the descriptions that the warehouse omits."""

    spark: SparkSession
    path: str

    def replace_days(self, postings: DataFrame) -> None:
        """Overwrite the partition for each input ``run_date``, leaving other dates unchanged."""
        archive_df = _with_date_partitions(conform_to_schema(postings, CLEAN_POSTING))
        write_partitioned(
            archive_df, self.path, DATE_PARTITION_COLUMNS, mode="overwrite"
        )

    def read(self, run_dates: Sequence[date] | None = None) -> DataFrame:
        """Read postings, optionally pruning partitions by date before listing files."""
        paths = [self.path]
        if run_dates is not None:
            paths = [f"{self.path}/{day:year=%Y/month=%m/day=%d}" for day in run_dates]
        existing_paths = list(filter(FileSystem(self.spark, self.path).exists, paths))
        if not existing_paths:
            return create_empty_df(self.spark, CLEAN_POSTING)
        return self.spark.read.schema(CLEAN_POSTING).parquet(
            *existing_paths, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class ReportArchive:
    """Daily reports, stored as one JSON document per ``report_date``."""

    spark: SparkSession
    path: str

    def replace_days(self, reports: DataFrame) -> None:
        """Overwrite the partition for each input ``report_date``, leaving other dates unchanged."""
        write_partitioned(reports, self.path, ["report_date"], "json", "overwrite")

    def read(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).json(self.path).select(*schema.names)

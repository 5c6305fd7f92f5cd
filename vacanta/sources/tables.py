"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from vacanta.operators.costly import repartition_if_small
from vacanta.schemas import (
    BOOLEAN,
    DATE,
    INT,
    JOB,
    LONG,
    RAW_POSTING,
    STRING,
    TIMESTAMP,
    build_schema,
)
from vacanta.unreadable import exclude_files

TABLES = {
    # One row per response page of a job board search.
    "search_pages": build_schema(
        search_id=LONG,
        run_date=DATE,
        phrase=STRING,
        page=INT,
        status=INT,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    # One row per fetch of a vacancy's full details.
    "vacancy_details": build_schema(
        fetch_id=LONG,
        run_date=DATE,
        vacancy_id=STRING,
        status=INT,
        fetched_at=TIMESTAMP,
        description=STRING,
        key_skills=ArrayType(build_schema(name=STRING)),
    ),
    # One row per channel message fetched in a run.
    "channel_messages": build_schema(
        message_id=LONG,
        channel=STRING,
        run_date=DATE,
        fetched_at=TIMESTAMP,
        sent_at=TIMESTAMP,
        text=STRING,
    ),
    # Manual labels indicating whether a message is a job posting.
    "message_labels": build_schema(message_id=LONG, channel=STRING, is_vacancy=BOOLEAN),
    # One row per exchange rate fetch.
    "rate_documents": build_schema(
        document_id=LONG, run_date=DATE, status=INT, body=STRING
    ),
    # One row per JSON file from a custom collector.
    "feed_files": build_schema(
        file_id=LONG, collector=STRING, run_date=DATE, body=STRING
    ),
    # Raw postings, with their ingestion order in ``seq``.
    "raw_postings": build_schema(
        build_schema(seq=LONG, run_date=DATE, collector=STRING), RAW_POSTING
    ),
    # An export of the warehouse.
    "warehouse_jobs": build_schema(
        build_schema(job_id=LONG), JOB, created_at=TIMESTAMP
    ),
    # Cleaned postings staged for loading, one batch per run date.
    "staged_jobs": build_schema(
        build_schema(row_no=LONG, run_date=DATE), JOB, description=STRING
    ),
    # An inventory of the object store.
    "store_objects": build_schema(
        object_key=STRING, size_bytes=LONG, modified_at=TIMESTAMP
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, skipping: Collection[str] = ()
) -> DataFrame:
    """Read a table with its fixed schema. Columns missing from the files are null."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    return exclude_files(df, skipping)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream new files from a table directory, with ``batch_bytes`` as the limit per trigger."""
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    reader = spark.readStream.schema(TABLES[name]).options(**options)
    return reader.parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if small, so that text parsing uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, name))

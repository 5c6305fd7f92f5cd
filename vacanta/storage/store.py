"""Directory layout of the object store."""

import json
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vacanta.files import FileSystem
from vacanta.schemas import create_empty_df
from vacanta.storage.archive import CleanArchive, RawArchive, ReportArchive
from vacanta.storage.quarantine import Quarantine


class Store:
    """Job output locations under a single root, such as a bucket."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = RawArchive(spark, f"{root}/raw")
        self.processed = CleanArchive(spark, f"{root}/processed")
        self.reports = ReportArchive(spark, f"{root}/reports")
        self.quarantine = Quarantine(spark, f"{root}/quarantine")

    def keep_log(self, job: str, report: dict, run_date: date | None = None) -> None:
        """Write a job report under ``logs/``, partitioned by ``run_date`` (default: today, UTC)."""
        now = datetime.now(UTC)
        path = f"{self.root}/logs/{run_date or now:%Y/%m/%d}/{job}_{now:%Y-%m-%d_%H-%M-%S-%f}.log"
        report_json = json.dumps(report, ensure_ascii=False, default=str)
        FileSystem(self.spark, self.root).publish_text(path, report_json)

    def logs(self, job: str, schema: StructType) -> DataFrame:
        """Read all logged reports for a job."""
        log_dir = f"{self.root}/logs"
        if not FileSystem(self.spark, self.root).exists(log_dir):
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema)
        return reader.json(
            log_dir, pathGlobFilter=f"{job}_*.log", recursiveFileLookup=True
        )

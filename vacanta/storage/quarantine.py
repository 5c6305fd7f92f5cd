"""Store rejected records in full with the rejection reason, so that no source fails silently."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.files import NULL_PARTITION, FileSystem, write_partitioned
from vacanta.operators.joins import lookup_join
from vacanta.schemas import DATE, STRING, create_empty_df, build_schema
from vacanta.scratch import ScratchSpace

REJECTED_RECORD = build_schema(
    origin=STRING, record_id=STRING, run_date=DATE, reason=STRING, record=STRING
)

_REJECT_KEY = ["origin", "run_date", "record_id"]
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def to_rejected_records(
    df: DataFrame, origin: str, record_id: Column, reason: Column
) -> DataFrame:
    """Convert invalid rows to the quarantine schema, using a content hash when the ID is null."""
    record_json = F.to_json(
        F.struct("*"), {"timeZone": "UTC", "timestampFormat": _TIMESTAMP_FORMAT}
    )
    return df.select(
        F.lit(origin).alias("origin"),
        F.coalesce(record_id.cast("string"), F.sha2(record_json, 256)).alias(
            "record_id"
        ),
        "run_date",
        reason.alias("reason"),
        record_json.alias("record"),
    )


@dataclass(frozen=True)
class Quarantine:
    """Rejected records, partitioned by origin and run date."""

    spark: SparkSession
    path: str

    def add(self, rejects: DataFrame) -> None:
        """Append rejected records that are not already stored, so that reruns are idempotent.

        Deduplication reads only the partitions for the incoming origins and run dates.
        """
        with ScratchSpace() as scratch:
            incoming_df = scratch.table(rejects, "rejects")
            paths = [
                f"{self.path}/origin={origin}/run_date={run_date or NULL_PARTITION}"
                for origin, run_date in incoming_df.select("origin", "run_date")
                .distinct()
                .collect()
            ]
            if paths:
                new_df = lookup_join(
                    incoming_df.dropDuplicates(_REJECT_KEY),
                    self._read(paths),
                    _REJECT_KEY,
                    "left_anti",
                )
                write_partitioned(
                    new_df, self.path, ["origin", "run_date"], mode="append"
                )

    def read(self) -> DataFrame:
        return self._read([self.path])

    def _read(self, paths: list[str]) -> DataFrame:
        existing_paths = list(filter(FileSystem(self.spark, self.path).exists, paths))
        if not existing_paths:
            return create_empty_df(self.spark, REJECTED_RECORD)
        reader = self.spark.read.schema(REJECTED_RECORD).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*REJECTED_RECORD.names)

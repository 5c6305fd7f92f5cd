"""A table that supports streaming upserts and deletes by key."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacanta.operators.joins import broadcast_if_small, lookup_join
from vacanta.operators.ranking import first_per_group
from vacanta.schemas import BOOLEAN, INT, LONG, build_schema
from vacanta.storage.table import Table, Version

COMPACT_AFTER_BATCHES = 32


class KeyedTable:
    """Merge-on-read table: micro-batches append changes, and reads return the latest row per key.

    Rows are hash-bucketed on ``bucket_by``, which defaults to all keys. A batch reads and writes
    only the affected buckets, and a bucket is compacted once it exceeds ``compact_after`` writes.
    As in Spark's state store, the bucket count is fixed to the number of shuffle partitions at
    the time of the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        compact_after: int = COMPACT_AFTER_BATCHES,
    ):
        changelog_schema = build_schema(
            schema, deleted=BOOLEAN, batch_id=LONG, bucket=INT
        )
        self._changes = Table(spark, path, changelog_schema, partition_by="bucket")
        self._keys = keys
        self._bucket_by = bucket_by or keys
        self._compact_after = compact_after

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching`` on ``bucket_by``."""
        version = self._changes.current()
        if matching is None:
            changes = version.read()
        else:
            keys_df = matching.select(*self._bucket_by)
            bucket_ids = keys_df.agg(
                F.collect_set(self._bucket(version).cast("string"))
            ).first()[0]
            stored_df = version.read(set(bucket_ids).__contains__)
            distinct_keys_df = broadcast_if_small(keys_df.distinct())
            changes = lookup_join(
                stored_df, distinct_keys_df, self._bucket_by, "left_semi"
            )
        return self._live(changes).drop("deleted", "batch_id", "bucket")

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes`` (one row per key), deleting keys whose ``deleted`` column is true.

        A batch that has already been applied is ignored.
        """
        version = self._changes.current()
        bucketed_df = changes.withColumns(
            {"batch_id": F.lit(batch_id), "bucket": self._bucket(version)}
        )
        version = version.noting(buckets=self._buckets(version)).write(
            bucketed_df, batch_id=batch_id
        )
        write_counts = Counter(version.partitions)
        if to_compact := {
            bucket
            for bucket, count in write_counts.items()
            if count > self._compact_after
        }:
            version.write(
                self._live(version.read(to_compact.__contains__)),
                to_compact.__contains__,
            )

    def _buckets(self, version: Version) -> int:
        shuffle_partitions = self._changes.spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        return version.notes.get("buckets", int(shuffle_partitions))

    def _bucket(self, version: Version) -> Column:
        schema = self._changes.schema
        bucket_cols = [
            F.col(name).cast(schema[name].dataType) for name in self._bucket_by
        ]
        return F.pmod(F.xxhash64(*bucket_cols), F.lit(self._buckets(version)))

    def _live(self, changes: DataFrame) -> DataFrame:
        return first_per_group(changes, self._keys, [F.desc("batch_id")]).filter(
            "deleted IS NOT TRUE"
        )

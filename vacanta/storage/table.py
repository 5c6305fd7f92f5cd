"""A versioned Parquet table with atomic commits.

Spark's append publishes files one at a time, so an interrupted job can expose a partial write.
Here, each write goes to a new directory and becomes visible only when a numbered manifest in
``versions/`` references it. Nothing is overwritten or deleted, so readers see a consistent
snapshot during a write, and an interrupted write leaves only an orphaned directory.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vacanta.files import FileSystem, escape_glob, write_partitioned
from vacanta.schemas import conform_to_schema, create_empty_df

# Predicate on the string value of the partition column.
PartitionFilter = Callable[[str], bool]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write was not committed, and the job can be retried."""


def everything(partition: str) -> bool:
    return True


def nothing(partition: str) -> bool:
    return False


@dataclass(frozen=True)
class Table:
    """The location, schema and file layout of a versioned table."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()

    def current(self) -> "Version":
        """Return the latest version, or an empty version 0 if nothing has been committed."""
        fs = FileSystem(self.spark, self.path)
        manifest_path = fs.last_match(f"{escape_glob(self.path)}/versions/[0-9]*.json")
        return (
            Version(self, **json.loads(fs.read_text(manifest_path)))
            if manifest_path
            else Version(self)
        )

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self.current().read()


@dataclass(frozen=True)
class Version:
    """A table snapshot. Changes based on it commit only if it is still the latest version.

    ``notes`` holds custom metadata that is committed along with the data.
    """

    table: Table
    number: int = 0
    folders: Sequence[str] = ()
    last_batch_id: int = -1
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def partitions(self) -> list[str]:
        """The partition value of each data directory."""
        return list(map(self._partition, self.folders))

    def noting(self, **metadata: Any) -> "Version":
        """Return a copy with ``metadata`` merged into ``notes``, persisted on its next commit."""
        return replace(self, notes={**self.notes, **metadata})

    def read(self, partition_filter: PartitionFilter = everything) -> DataFrame:
        """Read this version, pruning partitions with ``partition_filter`` before listing files."""
        spark = self.table.spark
        schema = self.table.schema
        data_dir = f"{self.table.path}/data"
        paths = [
            f"{data_dir}/{name}"
            for name in self.folders
            if partition_filter(self._partition(name))
        ]
        if not paths:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", data_dir)
            .parquet(*paths)
            .to(schema)
        )

    def since(self, base_version: "Version") -> DataFrame:
        """Read the rows written after ``base_version``."""
        return replace(
            self, folders=sorted(set(self.folders) - set(base_version.folders))
        ).read()

    def unused_folders(self) -> list[str]:
        """List directories not referenced by this version: replaced data and uncommitted writes."""
        data_dir = f"{self.table.path}/data"
        write_dirs = FileSystem(self.table.spark, data_dir).children(data_dir)
        all_folders = {
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        }
        return [
            f"{data_dir}/{folder}" for folder in sorted(all_folders - set(self.folders))
        ]

    def write(
        self,
        df: DataFrame,
        replacing: PartitionFilter = nothing,
        batch_id: int | None = None,
    ) -> "Version":
        """Append ``df`` and drop the existing rows of partitions that match ``replacing``.

        Streaming callers pass ``batch_id`` for idempotency: an already committed batch, such as
        one replayed after a restart, is skipped.
        """
        if batch_id is not None and batch_id <= self.last_batch_id:
            return self
        retained_folders = [
            name for name in self.folders if not replacing(self._partition(name))
        ]
        return replace(
            self,
            folders=retained_folders + self._store(df),
            last_batch_id=self.last_batch_id if batch_id is None else batch_id,
        ).commit()

    def commit(self) -> "Version":
        """Publish this snapshot's manifest under the next version number."""
        path = self.table.path
        next_number = self.number + 1
        manifest = {
            "number": next_number,
            "folders": self.folders,
            "last_batch_id": self.last_batch_id,
        }
        try:
            FileSystem(self.table.spark, path).publish_text(
                f"{path}/versions/{next_number:012d}.json",
                json.dumps(manifest | {"notes": self.notes}),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{path} has version {next_number} already"
            ) from error
        return replace(self, number=next_number)

    def _store(self, df: DataFrame) -> list[str]:
        table, write_dir = self.table, f"write={uuid4()}"
        write_path = f"{table.path}/data/{write_dir}"
        partition_by = [table.partition_by] if table.partition_by else []
        write_partitioned(
            conform_to_schema(df, table.schema),
            write_path,
            partition_by,
            sort_by=table.sort_by,
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.table.partition_by:
            return [write_dir]
        write_path = f"{self.table.path}/data/{write_dir}"
        return [
            f"{write_dir}/{name}"
            for name in FileSystem(self.table.spark, write_path).children(write_path)
        ]

    @staticmethod
    def _partition(folder: str) -> str:
        return folder.rpartition("=")[2]

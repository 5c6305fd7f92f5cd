"""File system utilities built on the Hadoop FileSystem API, so any URI scheme works."""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vacanta.session import overridden

# Spark's placeholder for a null or empty value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_REBALANCE_CONF = {
    # Stateful streaming queries disable AQE for their micro-batches. Without it, Spark ignores
    # the rebalance hint and every task writes a file to every partition directory.
    "spark.sql.adaptive.enabled": "true",
    # Each directory costs storage requests regardless of size, so spread writes over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


class FileSystem:
    """Wrapper for the file system containing ``root``: HDFS, an object store or local disk (tests)."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def last_match(self, pattern: str) -> str | None:
        """Return the last path, in sorted order, that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def children(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the directory does not exist."""
        if not self.exists(directory):
            return []
        names = [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(directory))
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent}/{prefix}-{uuid4().hex}"
        self.make_folder(temp_dir)
        self._files.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def remove_temporary_folder(self, temp_dir: str) -> None:
        """Delete a ``make_temporary_folder`` directory now. Raise ValueError for any other path."""
        if not self._files.cancelDeleteOnExit(self._path(temp_dir)):
            raise ValueError(f"{temp_dir} is no temporary folder of this application")
        self._files.delete(self._path(temp_dir), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a small text file atomically. The path must not already exist."""
        directory = path.rpartition("/")[0]
        temp_path = f"{directory}/_draft-{uuid4().hex}"
        stream = self._files.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    mode: str = "errorifexists",
    sort_by: Sequence[str] = (),
) -> None:
    """Write a partitioned dataset. Mode "overwrite" replaces only the partitions being written.

    Rebalancing splits large partitions across tasks and writes a single file for each small one.
    """
    with overridden(df.sparkSession, _REBALANCE_CONF if partition_by else {}):
        rebalanced_df = df.hint("rebalance", *partition_by)
        if sort_by:
            rebalanced_df = rebalanced_df.sortWithinPartitions(*partition_by, *sort_by)
        rebalanced_df.write.save(
            path,
            format=file_format,
            mode=mode,
            partitionBy=list(partition_by),
            partitionOverwriteMode="dynamic",
            ignoreNullFields=False,
        )

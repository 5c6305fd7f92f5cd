"""Storage for intermediate results in the cluster's shared checkpoint directory.

Unlike cached blocks and shuffle files, data written there survives executor loss.
"""

import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from vacanta.files import FileSystem
from vacanta.session import overridden

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A table's shuffle files are no longer needed once it has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="vacanta-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that exists for the lifetime of the application."""
    root = get_checkpoint_root(spark)
    return FileSystem(spark, root).make_temporary_folder(root, f"vacanta-{purpose}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to Parquet and reading back.

    Unlike ``checkpoint()``, this allows downstream column pruning and gives the planner
    accurate size statistics.
    """
    return _written(rows, create_scratch_folder(rows.sparkSession, purpose))


class ScratchSpace:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit.

    Use ``materialize`` instead for results that are read after the ``with`` block.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.free(*self._folders)

    def table(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``rows`` as a table that is deleted when the context exits."""
        folder = create_scratch_folder(rows.sparkSession, purpose)
        table = _written(rows, folder)
        self._folders[table] = folder
        return table

    def replace(self, table: DataFrame, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``rows`` as the next iteration's state, then delete the old ``table``."""
        new_table = self.table(rows, purpose)
        self.free(table)
        return new_table

    def free(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables without waiting for the context to exit."""
        for table in tables:
            folder = self._folders.pop(table)
            FileSystem(table.sparkSession, folder).remove_temporary_folder(folder)


def _written(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)

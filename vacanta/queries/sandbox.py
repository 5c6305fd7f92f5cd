"""Temporary storage for queries that write data, so they never modify their input."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from vacanta.scratch import create_scratch_folder
from vacanta.sources.tables import read_table
from vacanta.storage.store import Store
from vacanta.storage.warehouse import Warehouse


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark, "store"))


def create_warehouse_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse populated from ``warehouse_jobs``."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    warehouse.create()
    warehouse.import_jobs(read_table(spark, data_dir, "warehouse_jobs"))
    return warehouse


@contextmanager
def empty_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary catalog database, yield its name and drop it on exit."""
    name = f"vacanta_{uuid4().hex}"
    folder = create_scratch_folder(spark, "database")
    spark.sql(f"CREATE DATABASE {name} LOCATION {{folder}}", folder=folder)
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")

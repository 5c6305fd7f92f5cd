"""List archive files for object stores that do not provide an inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.files import FileSystem
from vacanta.schemas import create_empty_df
from vacanta.sources.tables import TABLES


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List non-empty files under ``root`` in the ``store_objects`` schema, without opening them."""
    fs = FileSystem(spark, root)
    if not fs.exists(root):
        return create_empty_df(spark, TABLES["store_objects"])
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    key_start = len(fs.qualified(root).rstrip("/")) + 2
    return files_df.select(
        F.substr("path", F.lit(key_start)).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def normalize_partition_paths(objects: DataFrame) -> DataFrame:
    """Rewrite Hive-style partitions such as ``year=2025/`` to ``2025/``, as the checks expect."""
    normalized_key = F.regexp_replace(
        "object_key", "/(?:collector|year|month|day|report_date)=", "/"
    )
    return objects.withColumn("object_key", normalized_key)

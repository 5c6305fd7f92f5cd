"""Spark session setup for the command-line interface."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Pipeline results are independent of the session time zone, but ad hoc SQL is not.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcast based on runtime size only: estimates ignore compression and exploded arrays.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # The default, INT96, has no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the number of messages, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single job or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the plan description after every AQE stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return settings for small datasets in local mode, where Spark's defaults are oversized."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }


def start_session(
    name: str = "vacanta", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` add to or override them."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override tuning settings and restore the previous values on exit.

    Overrides are visible to other threads sharing the session, so they must not affect results.
    If contexts overlap, only the one that changed a setting restores it.
    """
    current = {key: spark.conf.get(key, None) for key in settings}
    to_restore = {
        key: value for key, value in current.items() if value != settings[key]
    }
    for key in to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

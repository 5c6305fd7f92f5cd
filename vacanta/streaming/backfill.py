"""Replay historical data through a streaming job in order, one period at a time.

A job started on years of files reads them all in its first micro-batch. A backfill instead
feeds it consecutive periods, and the job resumes from its checkpoint after each.
"""

from itertools import zip_longest
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.files import write_partitioned
from vacanta.functions.dates import floor_div
from vacanta.operators.costly import estimate_size_bytes
from vacanta.schemas import DATE, LONG, TIMESTAMP, build_schema
from vacanta.scratch import create_scratch_folder
from vacanta.streaming.job import StreamingJob

MIN_PERIODS = 2
PERIOD_BYTES = 256 * 1024**3

# Convert dates and timestamps to integer offsets from the Unix epoch.
_EPOCH_CONVERTERS = {DATE: F.unix_date, TIMESTAMP: F.unix_micros}


def split_into_periods(
    history: DataFrame, time_column: str = "run_date", count: int = 0
) -> list[DataFrame]:
    """Split the rows into ``count`` consecutive, equal-width ranges of ``time_column``.

    The column must hold non-null dates, timestamps or integers. By default the number of periods
    grows with the table size. One scan finds the column's range. Up to two periods are then read
    directly from ``history``, which is cheaper than copying it. With more periods, one further
    scan writes a copy partitioned by period.
    """
    spark = history.sparkSession
    count = count or max(MIN_PERIODS, ceil(estimate_size_bytes(history) / PERIOD_BYTES))
    time_value = _EPOCH_CONVERTERS.get(history.schema[time_column].dataType, F.col)(
        time_column
    )
    min_time, max_time = (
        history.agg(F.min(time_value), F.max(time_value)).fillna(0).first()
    )
    period = floor_div(
        time_value.cast("decimal(20)") - min_time, (max_time - min_time) // count + 1
    )
    if count <= 2:
        return [history.filter(period == index) for index in range(count)]

    folder = create_scratch_folder(spark, "periods")
    write_partitioned(
        history.withColumn("period", period), folder, ["period"], mode="append"
    )
    partitioned = spark.read.schema(build_schema(history.schema, period=LONG)).parquet(
        folder
    )
    return [
        partitioned.filter(F.col("period") == index).drop("period")
        for index in range(count)
    ]


def backfill(job: StreamingJob, *inputs: list[DataFrame]) -> None:
    """Stage each input's periods as files in the job's folder, running the job after each period."""
    schemas_by_path = {
        f"{job.folder}/inbox-{index}": periods[0].schema
        for index, periods in enumerate(inputs)
    }
    for period_dfs in zip_longest(*inputs):
        for staging_path, df in zip(schemas_by_path, period_dfs):
            if df is not None:
                df.write.mode("append").parquet(staging_path)
        job.catch_up(
            *[
                job.spark.readStream.schema(schema).parquet(path)
                for path, schema in schemas_by_path.items()
            ]
        )

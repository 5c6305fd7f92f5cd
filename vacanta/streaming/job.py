"""Base class for streaming jobs: query startup, checkpoint recovery and micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BACKLOG_BATCH_BYTES = 64 * 1024**3


class StreamingJob(ABC):
    """A streaming job that commits each micro-batch to its tables exactly once.

    The checkpoint and the job's own tables share one ``folder`` so that they stay in sync.
    After a restart Spark replays the unfinished batch, and the tables skip batches they have
    already committed.
    """

    output_mode = "append"

    # Micro-batch size for processing a backlog, set by jobs that accept out-of-order input.
    batch_bytes: int | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, including any stateful aggregation."""

    @abstractmethod
    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Write one non-empty micro-batch of ``prepare``'s output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "5 minutes"), or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._handle)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then return."""
        self.start(*streams).awaitTermination()

    def finish(self) -> None:
        """Flush any buffered rows. Call this only when no more input will arrive."""

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # count() evaluates the whole batch, which Spark needs in order to advance its state even
        # when the tables then skip the batch.
        with cached(batch):
            if batch.count():
                self.commit(batch, batch_id)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

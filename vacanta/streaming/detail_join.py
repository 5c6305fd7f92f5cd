"""Join a stream of search results to a stream of vacancy details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.functions.dates import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_div
from vacanta.functions.documents import HTTP_OK
from vacanta.functions.skills import skills_or_empty
from vacanta.operators.joins import lookup_join
from vacanta.operators.range_max import with_range_max
from vacanta.schemas import INT, LONG, STRING, STRING_ARRAY, TIMESTAMP, build_schema
from vacanta.sources import board
from vacanta.storage.table import Table, Version
from vacanta.streaming.job import StreamingJob, cached

DETAIL_MATCH_SCHEMA = build_schema(
    search_id=LONG,
    page=INT,
    item_no=INT,
    vacancy_id=STRING,
    fetch_id=LONG,
    skills=STRING_ARRAY,
)

_FINISHED = "finished"
_ROW_KEY = [*board.ITEM_KEY, "fetch_id"]
_START_OF_TIME, _END_OF_TIME = -(2**62), 2**62


class DetailJoinJob(StreamingJob):
    """Joins each search item to the latest successful detail fetch within ``minutes`` of its page.

    Each stream must be in ``fetched_at`` order, and either may run ahead. An item is emitted,
    matched or not, once both streams have advanced far enough that its result is final. A detail
    is evicted from state once no item can match it.

    Spark's stream-stream join would send all rows of a vacancy to one task and emit every
    matching pair. This job finds each item's detail without generating pairs. Buffered and emitted
    rows share a table, so one commit updates both. Buffered rows are partitioned by hour and a
    batch reads only the partitions that are due, so a stalled stream does not slow the other.
    """

    def __init__(self, spark: SparkSession, folder: str, minutes: int = 120):
        super().__init__(spark, folder)
        self._minutes = minutes
        self._reach = minutes * MICROS_PER_MINUTE
        schema = build_schema(DETAIL_MATCH_SCHEMA, fetched_at=TIMESTAMP, stage=STRING)
        self._rows = Table(spark, f"{folder}/items", schema, partition_by="stage")

    def prepare(self, pages: DataFrame, details: DataFrame) -> DataFrame:
        items = board.filter_items_with_id(board.parse_page_items(pages))
        # Null the join key of failed fetches so they match nothing but still advance the watermark.
        fetches = details.select(
            "fetch_id",
            F.when(F.col("status") == HTTP_OK, F.col("vacancy_id")).alias("vacancy_id"),
            F.col("key_skills.name").alias("skills"),
            "fetched_at",
        )
        return items.select(*board.ITEM_KEY, "vacancy_id", "fetched_at").unionByName(
            fetches, allowMissingColumns=True
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        is_item = F.isnull("fetch_id")
        event_time = F.unix_micros("fetched_at")
        version = self._rows.current()
        previous_watermarks = version.notes.get("clocks", [_START_OF_TIME] * 2)
        max_times = [
            F.max(F.when(in_stream, event_time).otherwise(_START_OF_TIME))
            for in_stream in (is_item, ~is_item)
        ]
        watermarks = list(map(max, previous_watermarks, batch.agg(*max_times).first()))
        version = version.noting(clocks=watermarks)
        if self._settled_before(*watermarks) > self._settled_before(
            *previous_watermarks
        ):
            self._release(version, batch, self._settled_before(*watermarks), batch_id)
        else:
            version.write(_with_hourly_stage(batch), batch_id=batch_id)

    def finish(self) -> None:
        """Flush all buffered items. Call this when both streams have ended."""
        self._release(self._rows.current(), self.waiting().limit(0), _END_OF_TIME)

    def waiting(self) -> DataFrame:
        """Return the join state: items not yet emitted and details that may still match."""
        return (
            self._rows.current()
            .read(_FINISHED.__ne__)
            .drop("stage")
            .dropDuplicates(_ROW_KEY)
        )

    def result(self) -> DataFrame:
        return (
            self._rows.current()
            .read(_FINISHED.__eq__)
            .select(*DETAIL_MATCH_SCHEMA.names)
        )

    def _settled_before(self, pages_watermark: int, details_watermark: int) -> int:
        """Return the join watermark. No more details or duplicate pages can affect earlier items."""
        return min(pages_watermark, details_watermark - self._reach)

    def _release(
        self,
        version: Version,
        batch: DataFrame,
        watermark: int,
        batch_id: int | None = None,
    ) -> None:
        def is_due(stage: str) -> bool:
            return (
                stage != _FINISHED
                and int(stage) * MICROS_PER_HOUR <= watermark + self._reach
            )

        is_item = F.isnull("fetch_id")
        event_time = F.unix_micros("fetched_at")
        buffered = version.read(is_due).drop("stage")
        with cached(batch.unionByName(buffered).dropDuplicates(_ROW_KEY)) as df:
            due_items = df.filter(is_item & (event_time < watermark)).drop(
                "fetch_id", "skills"
            )
            details = df.filter(~is_item & F.isnotnull("vacancy_id"))
            matched = with_range_max(
                due_items,
                details,
                "vacancy_id",
                "fetched_at",
                "fetch_id",
                self._minutes,
            )
            enriched = lookup_join(
                matched, details.select("fetch_id", "skills"), ["fetch_id"]
            )
            finished = enriched.withColumns(
                {"skills": skills_or_empty("skills"), "stage": F.lit(_FINISHED)}
            )
            retained_state = df.filter(
                event_time
                >= F.when(is_item, watermark).otherwise(watermark - self._reach)
            )
            version.write(
                finished.unionByName(_with_hourly_stage(retained_state)),
                is_due,
                batch_id,
            )


def _with_hourly_stage(df: DataFrame) -> DataFrame:
    hour = floor_div(F.unix_micros("fetched_at"), MICROS_PER_HOUR)
    return df.withColumn("stage", hour.cast("string"))

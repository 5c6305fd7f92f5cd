"""Maintain a table of channel postings from a stream that includes edits and deletions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from vacanta.sources import channels
from vacanta.storage.keyed_table import KeyedTable
from vacanta.streaming.job import BACKLOG_BATCH_BYTES, StreamingJob

POST_SCHEMA = build_schema(
    channel=STRING,
    message_id=LONG,
    run_date=DATE,
    title=STRING,
    company=STRING,
    salary_from=DOUBLE,
    salary_to=DOUBLE,
    salary_currency=STRING,
)


class ChannelPostsJob(StreamingJob):
    """Maintains one parsed row for each message whose latest version is relevant.

    Versions may arrive out of order. The state store holds the latest version of each message,
    including tombstones, so a late-arriving older version cannot restore a deleted posting. Only
    the parsed fields are shuffled and stored, never the message text.
    """

    output_mode = "update"
    batch_bytes = BACKLOG_BATCH_BYTES

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: channels.ChannelSettings = channels.DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder)
        self._settings = settings
        self._posts = KeyedTable(
            spark, f"{folder}/posts", POST_SCHEMA, channels.MESSAGE_KEY
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        relevant = channels.nullify_irrelevant_text(messages, self._settings)
        parsed = channels.with_salary(channels.with_headers(relevant))
        value_columns = [
            name for name in POST_SCHEMA.names if name not in channels.MESSAGE_KEY
        ]
        version = F.struct(*value_columns, F.isnull("text").alias("deleted"))
        # Group by a struct: Spark 4.1 fails to cache a batch still sorted by plain grouping columns.
        return (
            parsed.groupBy(F.struct(*channels.MESSAGE_KEY).alias("message"))
            .agg(F.max_by(version, "run_date").alias("latest"))
            .select("message.*", "latest.*")
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        self._posts.apply(batch, batch_id)

    def result(self) -> DataFrame:
        return self._posts.read()

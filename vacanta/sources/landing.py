"""Read fetched responses, messages and files from the landing zone."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.files import FileSystem
from vacanta.operators.costly import repartition_if_small
from vacanta.schemas import create_empty_df
from vacanta.sources import Source
from vacanta.sources.board import board_postings
from vacanta.sources.channels import DEFAULT_SETTINGS, ChannelSettings, channel_postings
from vacanta.sources.feeds import feed_postings
from vacanta.sources.rates import RateTable
from vacanta.sources.tables import TABLES, read_table, table_path
from vacanta.vocabulary import BOARD_COLLECTOR, CHANNEL_COLLECTOR


@dataclass(frozen=True)
class Landing:
    """Landing zone reader for the given ``run_dates``, or for all runs by default.

    Runs are filtered before parsing, so a daily job does not reprocess historical data.
    """

    spark: SparkSession
    path: str
    run_dates: Sequence[date] | None = None
    channel_settings: ChannelSettings = DEFAULT_SETTINGS

    def table(
        self, name: str, optional: bool = False, skipping: Collection[str] = ()
    ) -> DataFrame:
        """Read an input table for the selected runs. A missing ``optional`` table is empty."""
        if optional and not FileSystem(self.spark, self.path).exists(
            table_path(self.path, name)
        ):
            return create_empty_df(self.spark, TABLES[name])
        df = read_table(self.spark, self.path, name, skipping)
        if self.run_dates is None:
            return df
        return df.filter(F.col("run_date").isin(*self.run_dates))

    def board(self, skipping: Collection[str] = ()) -> DataFrame:
        """Return raw postings from the job board."""
        pages = self.table("search_pages", skipping=skipping)
        details = self.table("vacancy_details", optional=True, skipping=skipping)
        return board_postings(repartition_if_small(pages), details)

    def channels(self, skipping: Collection[str] = ()) -> DataFrame:
        """Return raw postings from the chat channels."""
        messages = self.table("channel_messages", skipping=skipping)
        return channel_postings(repartition_if_small(messages), self.channel_settings)

    def feeds(self, skipping: Collection[str] = ()) -> DataFrame:
        """Return raw postings from the custom collectors."""
        return feed_postings(self.table("feed_files", skipping=skipping))

    def daily_sources(self) -> dict[str, Source]:
        """Return the default sources for the daily job."""
        return {BOARD_COLLECTOR: self.board, CHANNEL_COLLECTOR: self.channels}

    def rates(self) -> RateTable:
        """Return the landing zone's exchange rates, or the fallback rates if there are none."""
        return RateTable(self.table("rate_documents", optional=True))

"""Queries on responses, messages and files in the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from vacanta.jobs.collect import collect
from vacanta.jobs.reporting import quarantine_landing
from vacanta.plans import agreement, intake
from vacanta.queries.sandbox import create_empty_store
from vacanta.schemas import RAW_COLUMNS, STATED_SALARY_COLUMNS
from vacanta.sources import board, channels, rates
from vacanta.sources.landing import Landing
from vacanta.sources.tables import read_for_parsing, read_table


def search_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per board search result, up to the page where the search ended or failed."""
    items = board.get_search_items(read_for_parsing(spark, data_dir, "search_pages"))
    return items.select(
        *board.ITEM_KEY, "run_date", "phrase", "vacancy_id", "title", "company"
    )


def collect_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect and archive board vacancies joined with their details."""
    collected = collect(
        "board", Landing(spark, data_dir).board, create_empty_store(spark)
    )
    return collected.postings.select(*board.ITEM_KEY, "run_date", *RAW_COLUMNS)


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed searches per run and report why the others stopped early."""
    return intake.search_outcomes(read_for_parsing(spark, data_dir, "search_pages"))


def search_phrase_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each search phrase's contribution to the search results."""
    return intake.search_phrase_yield(read_for_parsing(spark, data_dir, "search_pages"))


def relevant_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each channel's latest messages to those about data jobs."""
    relevant = channels.relevant_messages(_read_messages(spark, data_dir))
    return relevant.select(*channels.RUN_MESSAGE_KEY, "recency", "keywords")


def message_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, company and location from each message."""
    parsed = channels.deduplicate_messages(
        channels.with_headers(_read_messages(spark, data_dir))
    )
    return parsed.select(*channels.RUN_MESSAGE_KEY, "title", "company", "location")


def message_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the salary range and currency from each message."""
    parsed = channels.deduplicate_messages(
        channels.with_salary(_read_messages(spark, data_dir))
    )
    return parsed.select(*channels.RUN_MESSAGE_KEY, *STATED_SALARY_COLUMNS)


def message_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the work mode, seniority and skills from each message."""
    parsed = channels.deduplicate_messages(
        channels.with_tags(_read_messages(spark, data_dir))
    )
    return parsed.select(
        *channels.RUN_MESSAGE_KEY, "remote_type", "seniority", "skills"
    )


def collect_channel_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect and archive relevant channel messages as raw postings."""
    collected = collect(
        "channels", Landing(spark, data_dir).channels, create_empty_store(spark)
    )
    return collected.postings.select("run_date", *RAW_COLUMNS)


def channel_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each channel's yield and the messages lost to the message limit."""
    return intake.channel_yield(_read_messages(spark, data_dir))


def parser_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a message's parsed salary, work mode and seniority match the board's."""
    vacancies = board.vacancy_summaries(
        read_for_parsing(spark, data_dir, "search_pages")
    )
    posts = channels.channel_postings(_read_messages(spark, data_dir))
    return agreement.parser_agreement(posts, vacancies)


def conform_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform feed file records from additional collectors to the raw posting schema."""
    postings = Landing(spark, data_dir).feeds()
    return postings.select(
        "file_id", "record_no", "collector", "run_date", *RAW_COLUMNS
    )


def exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily exchange rates per currency, using fallback rates where the fetch failed."""
    return rates.exchange_rates(read_table(spark, data_dir, "rate_documents"))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed, malformed and unidentifiable records, and list them with the reason."""
    return quarantine_landing(Landing(spark, data_dir), create_empty_store(spark)).drop(
        "record"
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "channel_messages")

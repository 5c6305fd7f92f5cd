"""Parse job postings from free-text chat channel messages."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta import vocabulary
from vacanta.functions import messages as parse
from vacanta.functions.identity import collection_position
from vacanta.functions.matching import classify, contained_terms, whole_terms
from vacanta.functions.text import trim
from vacanta.operators.ranking import top_k_per_group

MESSAGE_KEY = ("channel", "message_id")
RUN_MESSAGE_KEY = ("run_date", *MESSAGE_KEY)


@dataclass(frozen=True)
class ChannelSettings:
    """Settings for collecting each channel's latest ``limit`` messages and filtering by keyword."""

    channels: Sequence[str] | None = None
    keywords: Sequence[str] = vocabulary.RELEVANCE_KEYWORDS
    limit: int = 100
    link_base: str = "https://chat.example/"


DEFAULT_SETTINGS = ChannelSettings()


def with_keywords(
    messages: DataFrame, settings: ChannelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``keywords`` (case-insensitive matches in ``text``) and ``is_relevant`` (any match)."""
    terms = [keyword.lower() for keyword in settings.keywords]
    return (
        _with_lowercase_text(messages)
        .withColumn("keywords", contained_terms(F.col("lowered"), terms))
        .withColumn("is_relevant", F.size("keywords") > 0)
        .drop("lowered")
    )


def nullify_irrelevant_text(
    messages: DataFrame, settings: ChannelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply ``with_keywords`` and null out irrelevant text to avoid parsing or shuffling it."""
    flagged_df = with_keywords(messages, settings)
    return flagged_df.withColumn("text", F.when(F.col("is_relevant"), F.col("text")))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep one row per message and run. Rows sharing this key are copies, so any can be kept."""
    return messages.dropDuplicates(list(RUN_MESSAGE_KEY))


def get_latest_messages(messages: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` highest message IDs per run and channel, ranked from 1 in ``recency``."""
    return top_k_per_group(
        messages, ["run_date", "channel"], [F.desc("message_id")], limit, "recency"
    )


def relevant_messages(
    messages: DataFrame, settings: ChannelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest messages that match a keyword, with ``recency`` and ``keywords`` added.

    The limit is applied first, as in a channel fetch, so irrelevant messages count toward it.
    """
    if settings.channels is not None:
        messages = messages.filter(F.col("channel").isin(*settings.channels))
    deduplicated_df = deduplicate_messages(nullify_irrelevant_text(messages, settings))
    return (
        get_latest_messages(deduplicated_df, settings.limit)
        .filter("is_relevant")
        .drop("is_relevant")
    )


def with_headers(messages: DataFrame) -> DataFrame:
    """Add ``title``, ``company`` and ``location`` parsed from ``text``, or null if not found."""
    text = F.col("text")
    headers = {
        "title": parse.extract_headline(text),
        "company": parse.company(text, F.col("lowered")),
        "location": parse.location(F.col("lowered")),
    }
    return _with_lowercase_text(messages).withColumns(headers).drop("lowered")


def with_salary(messages: DataFrame) -> DataFrame:
    """Add the salary range (the first two amounts in ``text``) and its currency."""
    return (
        _with_lowercase_text(messages)
        .withColumn("amounts", parse.extract_amounts(F.col("text")))
        .withColumns(
            {
                "salary_from": F.get("amounts", 0),
                "salary_to": F.get("amounts", 1),
                "salary_currency": parse.extract_currency(F.col("lowered")),
            }
        )
        .drop("lowered", "amounts")
    )


def with_tags(messages: DataFrame) -> DataFrame:
    """Add ``remote_type``, ``seniority`` and ``skills`` extracted from ``text``."""
    lowercase_text = F.col("lowered")
    tags = {
        "remote_type": classify(lowercase_text, vocabulary.MESSAGE_WORK_MODE_RULES),
        "seniority": classify(lowercase_text, vocabulary.MESSAGE_SENIORITY_RULES),
        "skills": whole_terms(lowercase_text, vocabulary.MESSAGE_SKILLS),
    }
    return _with_lowercase_text(messages).withColumns(tags).drop("lowered")


def _with_lowercase_text(messages: DataFrame) -> DataFrame:
    # Use a separate column so the lowercase text is computed once rather than once per rule.
    return messages.withColumn("lowered", F.lower("text"))


def channel_postings(
    messages: DataFrame, settings: ChannelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one raw posting per relevant message per run."""
    parsed_df = with_tags(
        with_salary(with_headers(relevant_messages(messages, settings)))
    )
    channel = F.col("channel")
    message_id = F.col("message_id")
    newest_first = F.bitwise_not(message_id)
    return parsed_df.withColumns(
        {
            "collector": F.lit(vocabulary.CHANNEL_COLLECTOR),
            "position": collection_position(channel, newest_first, F.lit(0), F.lit(0)),
            "source": F.concat_ws("_", F.lit(vocabulary.CHANNEL_COLLECTOR), channel),
            "external_id": F.concat_ws("_", F.lit("tg"), channel, message_id),
            "country": F.lit(vocabulary.COUNTRY),
            "description": trim(F.col("text")),
            "url": F.concat(
                F.lit(settings.link_base), F.concat_ws("/", channel, message_id)
            ),
            "published_at": F.col("sent_at"),
            "collected_at": F.col("fetched_at"),
        }
    )

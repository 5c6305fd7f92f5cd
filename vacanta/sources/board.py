"""Parsing of the vacancy board's paginated search responses and vacancy detail documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta import vocabulary
from vacanta.functions.constants import string_array_literal
from vacanta.functions.documents import HTTP_OK, parse_json_object, successful_body
from vacanta.functions.identity import collection_position
from vacanta.functions.matching import translate
from vacanta.functions.skills import skills_or_empty
from vacanta.operators.costly import filter_without_pushdown
from vacanta.operators.joins import lookup_join
from vacanta.operators.ranking import first_per_group

PAGE_KEY = ("search_id", "page")
ITEM_KEY = (*PAGE_KEY, "item_no")

_ITEM_SCHEMA = """
    id string, name string, alternate_url string, published_at string,
    salary struct<from: double, to: double, currency: string>,
    area struct<name: string>, employer struct<name: string>,
    experience struct<id: string>, schedule struct<id: string>
"""

# Page states, highest precedence first. "complete" marks a page beyond the reported page count.
_PAGE_STATES = ("complete", "readable", "empty", "malformed", "failed", "missing")


def parse_page_items(pages: DataFrame) -> DataFrame:
    """Explode successful, well-formed pages into one row per ``item``, indexed by ``item_no``."""
    raw_items = parse_json_object(successful_body(), "items array<string>")["items"]
    item = F.from_json("item", _ITEM_SCHEMA, {"allowNonNumericNumbers": "false"})
    return (
        pages.select("*", F.posexplode(raw_items).alias("item_no", "item"))
        .drop("status", "body")
        .withColumn("item", item)
        .withColumn("vacancy_id", F.col("item.id"))
    )


def filter_items_with_id(items: DataFrame) -> DataFrame:
    """Keep items with a non-null ``vacancy_id``."""
    return filter_without_pushdown(items, F.isnotnull("vacancy_id"))


def get_search_items(pages: DataFrame) -> DataFrame:
    """Return each search's result items with their raw ``title`` and ``company``.

    Pagination starts at page 0 and stops before the first missing, failed, malformed or empty
    page, or after the page reported as the last. Pages are deduplicated by ``PAGE_KEY``.
    """
    page_range = F.when(
        F.col("pages_read") > 0, F.sequence(F.lit(0), F.col("pages_read") - 1)
    )
    page_keys = find_search_stops(pages).select(
        "search_id", F.explode(page_range.cast("array<int>"))
    )
    # Response bodies are shuffled only once: deduplication already partitions by the join key.
    valid_pages = pages.dropDuplicates(list(PAGE_KEY)).join(
        page_keys.toDF(*PAGE_KEY), list(PAGE_KEY)
    )
    name_columns = {"title": F.col("item.name"), "company": F.col("item.employer.name")}
    return parse_page_items(valid_pages).withColumns(name_columns)


def find_search_stops(pages: DataFrame) -> DataFrame:
    """Return (search_id, pages_read, stop): each search's first unread page and stop reason.

    Each page emits a candidate state for itself, the next page and page 0, so an aggregation
    can detect gaps without sorting a whole search in a single task.
    """
    document = F.col("document")
    page = F.col("page").cast("long")
    state_code = _PAGE_STATES.index
    page_count = F.coalesce(document["pages"].try_cast("double"), F.lit(1.0))
    current_state = (
        F.when(F.size(document["items"]) > 0, state_code("readable"))
        .when(document.isNotNull(), state_code("empty"))
        .when(F.col("status") == HTTP_OK, state_code("malformed"))
        .otherwise(state_code("failed"))
    )
    next_state = F.when(page + 1 >= page_count, state_code("complete")).otherwise(
        state_code("missing")
    )
    candidates = [
        (page, current_state),
        (page + 1, next_state),
        (F.lit(0), F.lit(state_code("missing"))),
    ]
    rows = [
        F.struct(number.alias("number"), state.alias("state"))
        for number, state in candidates
    ]
    parsed = parse_json_object(successful_body(), "items array<string>", "pages string")
    stop_reason = string_array_literal(_PAGE_STATES)[F.min_by("state", "number")]
    return (
        pages.filter(F.col("page") >= 0)
        .withColumn("document", parsed)
        .select("search_id", F.inline(F.array(*rows)))
        .groupBy("search_id", "number")
        .agg(F.min("state").alias("state"))
        .filter(F.col("state") != state_code("readable"))
        .groupBy("search_id")
        .agg(F.min("number").alias("pages_read"), stop_reason.alias("stop"))
    )


def parse_successful_details(details: DataFrame) -> DataFrame:
    """Keep successful detail responses and extract their skill names into ``skills``."""
    return details.filter(F.col("status") == HTTP_OK).withColumn(
        "skills", F.col("key_skills.name")
    )


def vacancy_summaries(pages: DataFrame) -> DataFrame:
    """Return one row per search result that has an ID, with its fields flattened into columns."""
    summary_columns = {
        "location": F.col("item.area.name"),
        "salary_from": F.col("item.salary.from"),
        "salary_to": F.col("item.salary.to"),
        "salary_currency": F.col("item.salary.currency"),
        "remote_type": translate(
            F.col("item.schedule.id"), vocabulary.SCHEDULE_WORK_MODES
        ),
        "seniority": translate(
            F.col("item.experience.id"), vocabulary.EXPERIENCE_SENIORITIES
        ),
        "url": F.col("item.alternate_url"),
        "published_at": F.col("item.published_at"),
    }
    return (
        filter_items_with_id(get_search_items(pages))
        .withColumns(summary_columns)
        .drop("item")
    )


def board_postings(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Build a raw posting per search result with an ID, using the run's latest successful detail.

    A vacancy without a detail is kept, with no skills, an empty description and null ``fetch_id``.
    """
    join_keys = ["run_date", "vacancy_id"]
    latest_details = first_per_group(
        parse_successful_details(details), join_keys, [F.desc("fetch_id")]
    )
    detail_lookup = latest_details.select(
        *join_keys, "fetch_id", "skills", "description"
    )
    return lookup_join(vacancy_summaries(pages), detail_lookup, join_keys).withColumns(
        {
            "collector": F.lit(vocabulary.BOARD_COLLECTOR),
            "position": collection_position(F.lit(""), *map(F.col, ITEM_KEY)),
            "source": F.lit(vocabulary.BOARD_COLLECTOR),
            "external_id": F.concat(F.lit("hh_"), "vacancy_id"),
            "country": F.lit(vocabulary.COUNTRY),
            "skills": skills_or_empty("skills"),
            "description": F.coalesce("description", F.lit("")),
            "collected_at": F.col("fetched_at"),
        }
    )

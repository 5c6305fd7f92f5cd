"""Ingestion metrics by run, source, channel and search phrase."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vacanta.functions import labels
from vacanta.functions.dates import MICROS_PER_HOUR, micros_between, to_utc_date
from vacanta.functions.identity import dedup_key, has_required_fields
from vacanta.operators.calendar import forward_fill
from vacanta.operators.quantiles import exact_quantiles
from vacanta.plans.transform import (
    deduplicate_by_id,
    filter_identifiable,
    with_clean_names,
    with_fingerprint,
)
from vacanta.schemas import REQUIRED_RAW_COLUMNS
from vacanta.scratch import materialize
from vacanta.sources import board, channels
from vacanta.vocabulary import BOARD_COLLECTOR, CHANNEL_COLLECTOR, OTHER_ROLE

DAYS_PER_WEEK = 7

# 2^14 registers give a standard error of about 0.8%, in 8 KB per sketch.
_SKETCH_PRECISION = 14


def run_metrics(raw: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count each run's rows by collector and outcome, including those not yet in ``jobs``."""
    raw_counts = raw.groupBy("run_date").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("collector") == BOARD_COLLECTOR).alias("board_rows"),
        F.count_if(F.col("collector") == CHANNEL_COLLECTOR).alias("channel_rows"),
        F.count_if(~has_required_fields(REQUIRED_RAW_COLUMNS)).alias("rejected_rows"),
    )
    deduplicated = materialize(
        with_fingerprint(deduplicate_by_id(with_clean_names(filter_identifiable(raw))))
        .groupBy("run_date", dedup_key("title", "company").alias("job"))
        .agg(
            F.count("*").alias("ids"),
            F.min_by("fingerprint", "seq").alias("fingerprint"),
        )
        .drop("job"),
        "survivors",
    )
    clean_counts = deduplicated.groupBy("run_date").agg(
        F.sum("ids").alias("ids"), F.count("*").alias("clean_rows")
    )
    insert_counts = (
        deduplicated.groupBy("fingerprint")
        .agg(F.min("run_date").alias("run_date"))
        .join(jobs.select("fingerprint"), "fingerprint", "left_anti")
        .groupBy("run_date")
        .agg(F.count("*").alias("inserted_rows"))
    )
    runs = (
        raw_counts.join(clean_counts, "run_date", "left")
        .join(insert_counts, "run_date", "left")
        .fillna(0)
    )
    return runs.select(
        *raw_counts.columns,
        (F.col("raw_rows") - F.col("rejected_rows") - F.col("ids")).alias(
            "same_id_rows"
        ),
        (F.col("ids") - F.col("clean_rows")).alias("same_title_rows"),
        "clean_rows",
        "inserted_rows",
    )


def channel_yield(
    messages: DataFrame, settings: channels.ChannelSettings = channels.DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each channel's funnel, from all messages to those collected within the limit."""
    run_messages = (
        channels.with_keywords(messages, settings)
        .select(
            *channels.RUN_MESSAGE_KEY,
            (F.col("text") != "").alias("has_text"),
            "is_relevant",
        )
        .distinct()
    )
    ranked = channels.get_latest_messages(run_messages, settings.limit)
    per_message = (
        run_messages.unionByName(ranked, allowMissingColumns=True)
        .groupBy(*channels.MESSAGE_KEY)
        .agg(
            F.count_if(F.col("recency") == 1).alias("runs_led"),
            F.bool_or("has_text").alias("has_text"),
            F.bool_or("is_relevant").alias("is_relevant"),
            F.bool_or(F.col("is_relevant") & F.isnotnull("recency")).alias(
                "is_collected"
            ),
        )
    )
    funnel = per_message.groupBy("channel").agg(
        F.sum("runs_led").alias("runs"),
        F.count("*").alias("messages"),
        F.count_if("has_text").alias("with_text"),
        F.count_if("is_relevant").alias("relevant"),
        F.count_if("is_collected").alias("collected"),
    )
    return funnel.withColumn("lost_to_limit", F.col("relevant") - F.col("collected"))


def search_outcomes(pages: DataFrame) -> DataFrame:
    """Count searches, pages read and pages left unread per run and stop reason.

    A search with any stop reason other than "complete" may have silently missed vacancies.
    """
    landed = (
        pages.filter(F.col("page") >= 0)
        .groupBy("search_id")
        .agg(
            F.min("run_date").alias("run_date"),
            F.count_distinct("page").alias("pages_landed"),
        )
    )
    return (
        landed.join(board.find_search_stops(pages), "search_id")
        .groupBy("run_date", "stop")
        .agg(
            F.count("*").alias("searches"),
            F.sum("pages_read").alias("pages_read"),
            F.sum(F.col("pages_landed") - F.col("pages_read")).alias("pages_unread"),
        )
    )


def search_phrase_yield(pages: DataFrame) -> DataFrame:
    """Count searches, hits and vacancies (total, exclusive and data-related) per search phrase."""
    role = labels.role_category(F.col("title"))
    vacancy_hits = (
        board.filter_items_with_id(board.get_search_items(pages))
        .withColumn("title", labels.normalize_for_matching(F.col("title")))
        .groupBy("vacancy_id", "phrase")
        .agg(
            F.count("*").alias("hits"),
            F.bool_or(role != OTHER_ROLE).alias("about_data"),
        )
        .withColumn("phrases", F.count("*").over(Window.partitionBy("vacancy_id")))
    )
    phrase_counts = vacancy_hits.groupBy("phrase").agg(
        F.sum("hits").alias("hits"),
        F.count("*").alias("vacancies"),
        F.count_if(F.col("phrases") == 1).alias("exclusive_vacancies"),
        F.count_if("about_data").alias("data_vacancies"),
    )
    search_counts = pages.groupBy("phrase").agg(
        F.count_distinct("search_id").alias("searches")
    )
    return search_counts.join(phrase_counts, "phrase", "left").fillna(0)


def source_freshness(jobs: DataFrame, stale_after_hours: int = 168) -> DataFrame:
    """Compute each source's publication-to-collection lag in hours and flag stale sources."""
    with_lag = jobs.withColumn(
        "lag", micros_between("published_at", "collected_at") / MICROS_PER_HOUR
    )
    lag = F.col("lag")
    sources = with_lag.groupBy("source").agg(
        F.count("*").alias("jobs"),
        F.count_if(lag.isNull()).alias("untimed_jobs"),
        F.count_if(lag < 0).alias("early_jobs"),
        F.max("collected_at").alias("last_collected_at"),
    )
    quantiles = {"median_lag_hours": 0.5, "p95_lag_hours": 0.95}
    lag_quantiles = exact_quantiles(
        with_lag.filter(lag >= 0), ["source"], lag, quantiles
    )
    idle_micros = micros_between(
        "last_collected_at", jobs.agg(F.max("collected_at")).scalar()
    )
    return sources.join(lag_quantiles, "source", "left").select(
        "source",
        "jobs",
        "untimed_jobs",
        "early_jobs",
        *quantiles,
        "last_collected_at",
        F.coalesce(
            idle_micros > stale_after_hours * MICROS_PER_HOUR, F.lit(True)
        ).alias("stale"),
    )


def rolling_intake(jobs: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and cumulative job counts per source and calendar day."""
    daily = (
        jobs.filter(F.isnotnull("collected_at"))
        .groupBy("source", to_utc_date("collected_at").alias("day"))
        .count()
    )
    daily_count = F.when(
        F.col("day") == F.col("collected_date"), F.col("count")
    ).otherwise(0)
    window = Window.partitionBy("source").orderBy("collected_date")
    return (
        forward_fill(daily, ["source"], "day", "collected_date")
        .select("source", "collected_date", daily_count.alias("jobs"))
        .withColumns(
            {
                "jobs_7d": F.sum("jobs").over(window.rowsBetween(1 - DAYS_PER_WEEK, 0)),
                "jobs_total": F.sum("jobs").over(window),
            }
        )
    )


def approx_distinct_postings(raw: DataFrame) -> DataFrame:
    """Estimate distinct postings (daily, 7-day, cumulative) and employers (7-day) per collector.

    A single scan builds daily HyperLogLog sketches, which are merged for longer periods,
    so posting IDs are never shuffled.
    """

    def build_sketch(col_name: str) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _SKETCH_PRECISION
        )

    def estimate_distinct(sketch_col: str, window: WindowSpec) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col).over(window))

    daily = raw.groupBy("collector", "run_date").agg(
        F.count("*").alias("raw_rows"),
        build_sketch("external_id").alias("postings"),
        build_sketch("company").alias("employers"),
    )
    cumulative_window = Window.partitionBy("collector").orderBy(F.unix_date("run_date"))
    rolling_window = cumulative_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    return daily.select(
        "collector",
        "run_date",
        "raw_rows",
        F.hll_sketch_estimate("postings").alias("postings_day"),
        estimate_distinct("postings", rolling_window).alias("postings_7d"),
        estimate_distinct("postings", cumulative_window).alias("postings_total"),
        estimate_distinct("employers", rolling_window).alias("employers_7d"),
    )

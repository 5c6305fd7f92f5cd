"""Check physical plan properties that only matter at data volumes too large to test directly."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, day, get_physical_plan
from vacanta.operators.costly import repartition_if_small, filter_without_pushdown
from vacanta.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    lookup_join,
)
from vacanta.plans.transform import deduplicate, transform
from vacanta.queries import analytics, operations, postings
from vacanta.session import overridden
from vacanta.sources.landing import Landing
from vacanta.sources.tables import read_table

NO_AUTOMATIC_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def get_scanned_columns(df: DataFrame) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return set(re.findall(r"(\w+)#", " ".join(scans)))


def test_skewed_key_is_split_when_joining_table_to_its_aggregate(spark):
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    df = spark.range(300_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with overridden(spark, NO_AUTOMATIC_BROADCAST | skew_conf):
        joined_df = lookup_join(
            df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
        )
        counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("first") < F.col("id"))
        )
        hot_rows_per_task = [count for _, count in counts_df.collect()]
    assert sum(hot_rows_per_task) == 99_999 and max(hot_rows_per_task) < 20_000


def test_deduplicate_applies_partial_group_limit_before_both_shuffles(
    spark, sample_dir
):
    plan = get_physical_plan(deduplicate(read_table(spark, sample_dir, "raw_postings")))
    assert (
        plan.count("Exchange")
        == len(re.findall("WindowGroupLimit.*Partial", plan))
        == 2
    )


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10_000, "BroadcastHash"), (100, "SortMerge")]
)
def test_table_is_broadcast_only_below_size_limit(spark, max_bytes, join):
    with overridden(spark, {BROADCAST_LIMIT_SETTING: str(max_bytes)}):
        lookup_df = broadcast_if_small(spark.range(100))
    assert f"{join}Join" in get_physical_plan(
        lookup_join(spark.range(10), lookup_df, ["id"])
    )


@pytest.mark.parametrize(
    "query", [postings.salaries_usd, operations.suspect_salaries, analytics.skill_pairs]
)
def test_results_are_unchanged_with_broadcast_disabled(spark, odd_dir, query):
    with overridden(spark, NO_AUTOMATIC_BROADCAST | {BROADCAST_LIMIT_SETTING: "0"}):
        result_df = query(spark, odd_dir)
        assert "Broadcast" not in get_physical_plan(result_df)
        assert_matches_sql(result_df, query.__name__, odd_dir)


def test_exchange_rate_lookups_avoid_sort_merge_join(spark, sample_dir):
    with overridden(spark, NO_AUTOMATIC_BROADCAST):
        for query in (
            analytics.salaries_kzt,
            analytics.reprice_salaries,
            postings.salaries_usd,
        ):
            assert "SortMergeJoin" not in get_physical_plan(query(spark, sample_dir))


def test_unused_columns_are_pruned(spark, sample_dir):
    assert get_scanned_columns(postings.role_categories(spark, sample_dir)) == {
        "seq",
        "title",
    }
    assert "description" not in get_scanned_columns(
        postings.duplicate_audit(spark, sample_dir)
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        dashboard_plan = get_physical_plan(analytics.warehouse_sql(spark, sample_dir))
        retention_plan = get_physical_plan(operations.log_retention(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(published_at" in dashboard_plan
        and "In(role_category" in dashboard_plan
    )
    assert "StringStartsWith(object_key,logs/)" in retention_plan


def test_run_date_filter_is_pushed_down_to_landing_scans(spark, sample_dir):
    landing = Landing(spark, sample_dir, [day(20)])
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        for source in (landing.board, landing.channels, landing.feeds):
            scans = re.findall("FileScan.*", get_physical_plan(source()))
            assert scans and all(
                "EqualTo(run_date,2025-01-20)" in scan for scan in scans
            )


def test_expensive_expressions_are_not_recomputed(spark, sample_dir):
    landing = Landing(spark, sample_dir)
    raw_df = read_table(spark, sample_dir, "raw_postings")
    with overridden(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        board_plan = get_physical_plan(landing.board())
        transform_plan = get_physical_plan(transform(raw_df, landing.rates()))
    # Each page is parsed twice (pagination cutoff and item extraction), and each item once.
    assert board_plan.count("from_json(") == 3 and board_plan.count("FileScan") == 3
    assert (
        transform_plan.count("regexp_replace(title")
        == transform_plan.count("regexp_replace(descr")
        == 1
    )


def test_only_small_tables_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(repartition_if_small(spark.range(10)))
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(10**12))
    )


def test_filter_without_pushdown_does_not_recompute_derived_column(spark):
    df = spark.range(5).withColumn("digest", F.md5(F.col("id").cast("string")))
    filtered_df = filter_without_pushdown(df, F.col("digest").between("a", "d"))
    assert get_physical_plan(filtered_df).count("md5(") == 1
    assert filtered_df.count() == df.filter(F.col("digest").between("a", "d")).count()

"""Tests for streaming jobs: batch boundaries, late data and crashes. Messages are synthetic."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import detail, job, make_message, make_search_page, posting
from tests.support import (
    assert_matches_sql,
    day,
    utc_timestamp,
    simulate_crash,
    table,
    collect_tuples,
    write_tables,
)
from vacanta.plans import transform
from vacanta.sources.landing import Landing
from vacanta.sources.tables import read_table, stream_table, table_path
from vacanta.storage.keyed_table import KeyedTable
from vacanta.streaming.backfill import backfill, split_into_periods
from vacanta.streaming.channel_posts import ChannelPostsJob
from vacanta.streaming.counts import IntakeCountsJob, SkillDemandJob
from vacanta.streaming.detail_join import DetailJoinJob
from vacanta.streaming.ingest import IngestJob
from vacanta.streaming.postings import (
    DeduplicationJob,
    ListingSessionsJob,
    SalaryChangesJob,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to input tables and runs a job until it catches up."""
    data_dir = str(tmp_path / "input")

    def append_and_run(streaming_job, **tables):
        for name, rows in tables.items():
            input_df = table(spark, name, rows) if isinstance(rows, list) else rows
            input_df.write.mode("append").parquet(table_path(data_dir, name))
        query = streaming_job.start(
            *[stream_table(spark, data_dir, name) for name in tables]
        )
        query.awaitTermination()
        return query

    return append_and_run


@pytest.mark.parametrize(
    ("query", "job_type", "tables", "arrival_order"),
    [
        ("stream_dedupe", DeduplicationJob, ["raw_postings"], "unix_date(run_date)"),
        (
            "stream_intake_counts",
            IntakeCountsJob,
            ["raw_postings"],
            "unix_date(run_date) * 999 + seq",
        ),
        (
            "stream_salary_changes",
            SalaryChangesJob,
            ["raw_postings"],
            "unix_date(run_date)",
        ),
        ("stream_listing_spells", ListingSessionsJob, ["raw_postings"], "seq"),
        (
            "stream_channel_posts",
            ChannelPostsJob,
            ["channel_messages"],
            "-unix_date(run_date)",
        ),
        ("stream_skill_demand", SkillDemandJob, ["warehouse_jobs"], "-job_id"),
        (
            "stream_detail_join",
            DetailJoinJob,
            ["search_pages", "vacancy_details"],
            "unix_micros(fetched_at)",
        ),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, odd_dir, folder, deliver, query, job_type, tables, arrival_order
):
    first_batch, second_batch = {}, {}
    for name in tables:
        df = read_table(spark, odd_dir, name).withColumn(
            "arrival", F.expr(arrival_order)
        )
        first_batch[name], second_batch[name] = split_into_periods(df, "arrival")

    deliver(job_type(spark, folder), **first_batch)
    with simulate_crash(job_type, "commit", after=True), pytest.raises(
        StreamingQueryException
    ):
        deliver(job_type(spark, folder), **second_batch)
    restarted_job = job_type(spark, folder)
    deliver(restarted_job, **dict.fromkeys(tables, []))
    if isinstance(restarted_job, DetailJoinJob):
        restarted_job.finish()
    assert_matches_sql(restarted_job.result(), query, odd_dir)


def test_backfill_of_many_periods_does_not_reread_source(spark, tmp_path, folder):
    rows = [posting(run, "a", run, salary_to=float(run)) for run in range(1, 17)]
    data_dir = write_tables(tmp_path / "history", raw_postings=rows)
    periods = split_into_periods(read_table(spark, data_dir, "raw_postings"), count=8)
    Path(table_path(data_dir, "raw_postings")).write_text("no longer readable")

    assert [collect_tuples(period, "seq") for period in periods] == [
        [(n,), (n + 1,)] for n in range(1, 17, 2)
    ]
    dedupe_job = DeduplicationJob(spark, folder)
    backfill(dedupe_job, periods)
    assert collect_tuples(dedupe_job.result(), "seq") == [(1,), (9,)]


def test_drops_duplicates_within_seven_days_of_last_emitted_row(spark, folder, deliver):
    dedupe_job = DeduplicationJob(spark, folder)
    seq = count()
    for runs in ([1, 1], [8], [9, 16, 17, 25]):
        deliver(dedupe_job, raw_postings=[posting(next(seq), "a", run) for run in runs])
    emitted = collect_tuples(dedupe_job.result(), "seq", "run_date")
    assert emitted == [(0, day(1)), (3, day(9)), (5, day(17)), (6, day(25))]


def test_salary_change_survives_crash_between_table_writes(spark, folder, deliver):
    changes_job = SalaryChangesJob(spark, folder)
    deliver(
        changes_job,
        raw_postings=[posting(1, "a", salary_to=1.0), posting(2, "a", salary_to=9.0)],
    )
    with simulate_crash(KeyedTable, "apply"), pytest.raises(StreamingQueryException):
        deliver(changes_job, raw_postings=[posting(3, "a", run=300)])
    deliver(changes_job, raw_postings=[posting(4, "a", run=301)])
    events = collect_tuples(
        changes_job.result(), "previous_date", "run_date", "old_to", "new_to"
    )
    assert events == [(day(1), day(300), 1.0, None)]


def test_late_row_merges_two_sessions(spark, folder, deliver):
    def make_postings(*days):
        return [posting(n, "a", collected_at=day(n).isoformat()) for n in days]

    sessions_job = ListingSessionsJob(spark, folder)
    deliver(sessions_job, raw_postings=make_postings(2, 8, 12))
    assert sessions_job.result().count() == 3
    deliver(sessions_job, raw_postings=make_postings(5, 1, 12))
    assert collect_tuples(sessions_job.result()) == [
        ("a", utc_timestamp(1), utc_timestamp(8), 4),
        ("a", utc_timestamp(12), utc_timestamp(12), 2),
    ]


def test_intake_accepts_rows_up_to_seven_days_late_then_evicts_state(
    spark, folder, deliver
):
    def make_posting(run, collected_at):
        return posting(0, "a", run, collected_at=collected_at.isoformat())

    counts_job = IntakeCountsJob(spark, folder)
    deliver(
        counts_job,
        raw_postings=[
            make_posting(8, utc_timestamp(8, hours=23)),
            make_posting(8, utc_timestamp(99)),
        ],
    )
    deliver(
        counts_job,
        raw_postings=[
            make_posting(8, utc_timestamp(1)),
            make_posting(9, utc_timestamp(1)),
        ],
    )
    query = deliver(counts_job, raw_postings=[make_posting(30, utc_timestamp(30))])
    daily_counts = collect_tuples(counts_job.result(), "collected_date", "raw_rows")
    assert daily_counts == [(day(1), 1), (day(8), 1), (day(30), 1)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_stale_version_does_not_restore_deleted_post(spark, folder, deliver):
    posts_job = ChannelPostsJob(spark, folder)
    deliver(
        posts_job,
        channel_messages=[make_message(1, "ETL first"), make_message(2, "ETL other")],
    )
    deliver(
        posts_job,
        channel_messages=[
            make_message(1, None, run=3),
            make_message(2, "ETL edited", run=3),
        ],
    )
    deliver(
        posts_job,
        channel_messages=[
            make_message(1, "ETL late", run=2),
            make_message(2, "", run=2),
        ],
    )
    assert collect_tuples(posts_job.result(), "message_id", "title") == [
        (2, "ETL edited")
    ]


def test_batch_writes_one_file_per_bucket_regardless_of_state_partitions(
    spark, folder, deliver
):
    posts_job = ChannelPostsJob(spark, folder)
    deliver(
        posts_job,
        channel_messages=[make_message(i, "ETL developer") for i in range(200)],
    )
    files = posts_job.result().inputFiles()
    assert len(files) == len({Path(file).parent for file in files}) > 1
    assert posts_job.result().count() == 200


def test_skill_outside_top_k_retains_its_count(spark, folder, deliver):
    def make_jobs(*skills):
        return [
            job(0, published_at=utc_timestamp(1), skills=[skill, skill])
            for skill in skills
        ]

    demand_job = SkillDemandJob(spark, folder, days=2, k=1)
    deliver(demand_job, warehouse_jobs=make_jobs("a", "a", "b"))
    deliver(demand_job, warehouse_jobs=make_jobs("b", "b"))
    assert collect_tuples(demand_job.result()) == [
        (day(1), 1, "b", 3),
        (day(2), 1, "b", 3),
    ]


def test_join_buffers_items_until_both_streams_advance_and_evicts_old_details(
    spark, folder, deliver
):
    def fetched_at(hours):
        return {"fetched_at": utc_timestamp(1, hours=hours)}

    join_job = DetailJoinJob(spark, folder)
    first_page = make_search_page(1, 0, [{"id": "a"}, {"id": "b"}], **fetched_at(3))
    deliver(
        join_job,
        search_pages=[first_page],
        vacancy_details=[detail(1, "a", ["old"], **fetched_at(5))],
    )
    later_page = make_search_page(2, 0, [{"id": "a"}], **fetched_at(20))
    deliver(join_job, search_pages=[first_page, later_page], vacancy_details=[])
    assert join_job.result().isEmpty()

    details = [
        detail(2, "a", ["new"], **fetched_at(5)),
        detail(3, "a", [], status=503, **fetched_at(20)),
    ]
    deliver(join_job, search_pages=[], vacancy_details=details)
    assert collect_tuples(join_job.result()) == [
        (1, 0, 0, "a", 2, ["new"]),
        (1, 0, 1, "b", None, []),
    ]
    assert collect_tuples(join_job.waiting(), "search_id", "fetch_id") == [
        (None, 3),
        (2, None),
    ]

    join_job.finish()
    join_job.finish()
    assert collect_tuples(join_job.result())[2:] == [(2, 0, 0, "a", None, [])]


def test_join_does_not_rewrite_pending_rows(spark, folder, deliver):
    def make_page(search_id, hours):
        return make_search_page(
            search_id, 0, [{"id": "a"}], fetched_at=utc_timestamp(1, hours=hours)
        )

    join_job = DetailJoinJob(spark, folder)
    deliver(
        join_job, search_pages=[make_page(1, 1), make_page(2, 20)], vacancy_details=[]
    )
    earlier_file, later_file = sorted(join_job.waiting().inputFiles())
    detail_row = detail(1, "a", [], fetched_at=utc_timestamp(1, hours=5))
    deliver(join_job, search_pages=[make_page(3, 30)], vacancy_details=[detail_row])
    assert collect_tuples(join_job.result(), "search_id") == [(1,)]
    assert {earlier_file, later_file} & set(join_job.waiting().inputFiles()) == {
        later_file
    }


def test_ingest_resumes_and_ignores_redelivered_run(
    spark, empty_dir, folder, store, warehouse
):
    ingest_job = IngestJob(
        folder, warehouse, store.quarantine, Landing(spark, empty_dir).rates
    )
    first_run_df = table(spark, "raw_postings", [posting(1, "a"), posting(2, None)])
    store.raw.append(first_run_df)
    with simulate_crash(IngestJob, "commit", after=True), pytest.raises(
        StreamingQueryException
    ):
        ingest_job.catch_up(store.raw.stream())

    next_run_df = table(spark, "raw_postings", [posting(3, "b", 2), posting(4, "a", 2)])
    store.raw.append(first_run_df.union(next_run_df))
    ingest_job.catch_up(store.raw.stream())
    assert collect_tuples(ingest_job.result(), "external_id", "loaded_on") == [
        ("a", day(1)),
        ("b", day(2)),
    ]
    assert store.quarantine.read().count() == 1

    with simulate_crash(IngestJob, "commit"):
        ingest_job.catch_up(store.raw.stream())


def test_ingest_cleans_each_job_description_once_across_runs(
    spark, monkeypatch, empty_dir, folder, store, warehouse
):
    row_counts = []
    original_step = transform.with_plain_description

    def counting_spy(postings):
        row_counts.append(postings.count())
        return original_step(postings)

    monkeypatch.setattr(transform, "with_plain_description", counting_spy)
    rows = [
        posting(9 - run, "a", run, title="Analyst", salary_to=float(run))
        for run in (1, 2, 3)
    ]
    # Posting "b" is dropped as a duplicate of "a" in run 3, so it is first loaded in run 4.
    rows += [
        posting(9 + run, "b", run, title="Analyst", salary_to=float(run))
        for run in (3, 4, 5)
    ]
    store.raw.append(table(spark, "raw_postings", rows))
    ingest_job = IngestJob(
        folder, warehouse, store.quarantine, Landing(spark, empty_dir).rates
    )
    ingest_job.catch_up(store.raw.stream())
    loaded = collect_tuples(
        ingest_job.result(), "external_id", "loaded_on", "salary_to"
    )
    assert loaded == [("a", day(1), 1.0), ("b", day(4), 4.0)]
    assert row_counts == [2]


def test_split_into_two_periods_does_not_copy_source(spark, tmp_path):
    rows = [posting(run, "a", run) for run in range(1, 5)]
    history_df = read_table(
        spark, write_tables(tmp_path, raw_postings=rows), "raw_postings"
    )
    periods = split_into_periods(history_df)
    assert [collect_tuples(period, "seq") for period in periods] == [
        [(1,), (2,)],
        [(3,), (4,)],
    ]
    assert all(period.inputFiles() == history_df.inputFiles() for period in periods)

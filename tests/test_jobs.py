"""Test batch job reruns, crashes and source failures using synthetic messages and corrupt files."""

import json
from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import (
    detail,
    job,
    make_message,
    make_search_page,
    posting,
    rate_document,
    make_staged_job,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    day,
    utc_timestamp,
    simulate_crash,
    table,
    collect_tuples,
    write_tables,
)
from vacanta.jobs import etl, inspection, load
from vacanta.jobs.collect import collect
from vacanta.jobs.reporting import write_daily_reports
from vacanta.jobs.run_log import read_run_logs, run_daily_with_log
from vacanta.queries import loading
from vacanta.sources.feeds import from_records
from vacanta.sources.landing import Landing
from vacanta.storage.archive import CleanArchive, RawArchive
from vacanta.storage.table import Version
from vacanta.storage.warehouse import Warehouse, WarehouseUnusableError

EXPECTED_LOADED_ROWS = [
    ("hh_1", day(1), 2.0),
    ("hh_2", day(2), None),
    ("tg_jobs_3", day(1), None),
]


@pytest.fixture
def landing(spark, tmp_path):
    vacancy = {
        "id": "1",
        "name": "Data Analyst",
        "employer": {"name": "Acme"},
        "salary": {"from": 1000, "currency": "KZT"},
    }
    landing_dir = write_tables(
        tmp_path / "landing",
        search_pages=[
            make_search_page(1, 0, [vacancy]),
            make_search_page(2, 0, [vacancy, {"id": "2"}], run_date=day(2)),
        ],
        vacancy_details=[detail(1, "1", ["SQL"])],
        channel_messages=[
            make_message(1, "DATA ANALYST\nCompany: acme"),
            make_message(2, "ETL developer"),
            make_message(3, "ETL developer"),
        ],
        rate_documents=[rate_document(1, 1, KZT=500)],
    )
    return Landing(spark, landing_dir)


def run_daily(landing, store, warehouse, run_dates=None):
    filtered_landing = replace(landing, run_dates=run_dates)
    return etl.run_daily(
        filtered_landing.daily_sources(), filtered_landing.rates(), store, warehouse
    )


def read_loaded_rows(warehouse):
    return collect_tuples(
        warehouse.read(), "external_id", "loaded_on", "salary_usd_mid"
    )


def test_daily_job_reports_stage_counts_and_loads_idempotently(
    landing, store, warehouse
):
    assert run_daily(landing, store, warehouse).report() == {
        "raw_rows": {"headhunter": 3, "telegram": 3},
        "failed_sources": {},
        "rejected_rows": 0,
        "duplicates_removed": 2,
        "clean_rows": 4,
        "inserted_rows": 3,
    }
    rerun_report = run_daily(landing, store, warehouse, [day(2)]).report()
    assert (rerun_report["clean_rows"], rerun_report["inserted_rows"]) == (2, 0)
    assert read_loaded_rows(warehouse) == EXPECTED_LOADED_ROWS
    assert (store.raw.read().count(), store.processed.read().count()) == (8, 4)


def test_daily_job_recovers_from_crash_at_each_write(landing, store, warehouse):
    for crash_point in [
        (RawArchive, "append"),
        (CleanArchive, "replace_days"),
        (Version, "commit"),
    ]:
        with simulate_crash(*crash_point), pytest.raises(SimulatedCrash):
            run_daily(landing, store, warehouse)
        assert warehouse.read().isEmpty()
    run_daily(landing, store, warehouse)
    assert read_loaded_rows(warehouse) == EXPECTED_LOADED_ROWS


def test_corrupt_source_does_not_block_other_sources(landing, store, warehouse):
    Path(landing.path, "search_pages.parquet").write_text("not a Parquet file")
    report = run_daily(landing, store, warehouse).report()
    assert list(report["failed_sources"]) == ["headhunter"]
    assert (report["raw_rows"], report["inserted_rows"]) == ({"telegram": 3}, 2)


def test_collect_quarantines_corrupt_channel_files_and_ingests_valid_files(
    spark, tmp_path, store
):
    messages_dir = tmp_path / "channel_messages.parquet"
    table(spark, "channel_messages", [make_message(1, "ETL developer")]).write.parquet(
        str(messages_dir)
    )
    corrupt_files = ["other channel.parquet", "third.parquet"]
    for name in corrupt_files:
        (messages_dir / name).write_text("not a Parquet file")

    result = collect("channels", Landing(spark, str(tmp_path)).channels, store)
    skipped_paths = sorted(failure.path for failure in result.failures)
    assert [unquote(path.rpartition("/")[2]) for path in skipped_paths] == corrupt_files
    quarantined = collect_tuples(store.quarantine.read(), "record_id", "reason")
    assert quarantined == [(path, "unreadable") for path in skipped_paths]
    assert collect_tuples(store.raw.read(), "external_id") == [("tg_jobs_1",)]


@pytest.mark.parametrize("broken", ["search_pages", "vacancy_details"])
def test_rerun_with_corrupt_input_preserves_processed_rows(
    landing, store, warehouse, broken
):
    run_daily(landing, store, warehouse)
    expected = collect_tuples(store.processed.read().drop("position"))
    Path(landing.path, f"{broken}.parquet").write_text("not a Parquet file")
    assert run_daily(landing, store, warehouse).failures
    assert collect_tuples(store.processed.read().drop("position")) == expected


def test_error_unrelated_to_corrupt_input_fails_job(landing, store, warehouse):
    def failing_source(skipping=()):
        return landing.board().withColumn(
            "title", F.raise_error("disk full").cast("string")
        )

    with pytest.raises(Exception, match="disk full"):
        etl.run_daily(
            {"a": failing_source, "b": landing.channels},
            landing.rates(),
            store,
            warehouse,
        )
    assert not Path(store.root).exists()


def test_custom_collectors_deduplicate_in_source_order_and_quarantine_all_rejects(
    spark, landing, store, warehouse
):
    def make_source(name, *external_ids):
        postings = [
            {"source": name, "external_id": external_id, "title": "Analyst"}
            for external_id in external_ids
        ]
        return lambda skipping: from_records(spark, postings, name, day(1))

    sources = {
        "a": make_source("a", None, None, "a1"),
        "b": make_source("b", None, "b1"),
    }
    report = etl.run_daily(sources, landing.rates(), store, warehouse).report()
    assert collect_tuples(warehouse.read(), "external_id") == [("a1",)]
    assert report["rejected_rows"] == store.quarantine.read().count() == 3


def test_failed_runs_and_fallback_rates_are_logged(spark, landing, store, warehouse):
    filtered_landing = replace(landing, run_dates=[day(1)])
    with pytest.raises(WarehouseUnusableError):
        run_daily_with_log(
            filtered_landing,
            filtered_landing.daily_sources(),
            store,
            Warehouse(spark, f"{filtered_landing.path}/no"),
        )
    Path(landing.path, "rate_documents.parquet").write_text("not a Parquet file")
    run_daily_with_log(
        filtered_landing, filtered_landing.daily_sources(), store, warehouse
    )

    log_rows = collect_tuples(
        read_run_logs(store), "outcome", "inserted_rows", "fallback_rates"
    )
    assert log_rows == [("failed", 0, False), ("finished", 2, True)]
    assert read_loaded_rows(warehouse)[0] == ("hh_1", day(1), 2.22)
    log_files = sorted(Path(store.root, "logs/2025/01/01").glob("*.log"))
    failed_log, finished_log = (json.loads(file.read_text()) for file in log_files)
    assert "no warehouse" in failed_log["error"] and list(
        finished_log["failed_sources"]
    ) == ["rates"]


def test_run_logs_match_reference_sql(spark, odd_dir):
    logs_df = loading.run_log(spark, odd_dir)
    assert_matches_sql(
        logs_df.filter("run_seconds > 0").drop("run_seconds"), "run_counts", odd_dir
    )


def test_daily_job_succeeds_with_only_job_board_input(
    spark, tmp_path, store, warehouse
):
    vacancy = {"id": "1", "salary": {"to": 900, "currency": "KZT"}}
    landing = Landing(
        spark,
        write_tables(
            tmp_path / "board", search_pages=[make_search_page(1, 0, [vacancy])]
        ),
    )
    assert [
        failure.source for failure in run_daily(landing, store, warehouse).failures
    ] == ["telegram"]
    assert read_loaded_rows(warehouse) == [("hh_1", day(1), 2.0)]


def test_daily_job_writes_nothing_if_warehouse_is_missing_or_input_is_empty(
    spark, landing, store, warehouse
):
    with pytest.raises(WarehouseUnusableError):
        run_daily(landing, store, Warehouse(spark, f"{landing.path}/absent"))
    assert run_daily(landing, store, warehouse, [day(9)]).report()["raw_rows"] == {}
    assert not Path(store.root).exists()


def test_replay_restores_ingestion_order(landing, store, warehouse):
    for _ in range(2):
        store.raw.append(landing.channels())
        store.raw.append(landing.board())
    report = etl.replay(landing.rates(), store, warehouse).report()
    assert report["raw_rows"] == {"headhunter": 6, "telegram": 6}
    assert (report["duplicates_removed"], report["inserted_rows"]) == (9, 3)
    assert read_loaded_rows(warehouse) == [
        ("hh_1", day(2), 2.22),
        ("hh_2", day(2), None),
        ("tg_jobs_3", day(2), None),
    ]
    assert etl.replay(landing.rates(), store, warehouse).inserted.isEmpty()


def test_replay_quarantines_malformed_lines_and_unreadable_archives(
    spark, landing, store, warehouse
):
    store.raw.append(table(spark, "raw_postings", [posting(1, "a"), posting(2, None)]))
    for name, text in {
        "feed/2025/01/01/a.jsonl": "{cut",
        "lost/2025/01/01/part-0.gz": "x",
    }.items():
        Path(store.raw.path, name).parent.mkdir(parents=True)
        Path(store.raw.path, name).write_text(text)

    result = etl.replay(landing.rates(), store, warehouse)
    assert [failure.source for failure in result.failures] == ["lost"]
    assert collect_tuples(warehouse.read(), "external_id") == [("a",)]
    reasons = [
        reason for (reason,) in collect_tuples(store.quarantine.read(), "reason")
    ]
    assert reasons == ["malformed", "no_external_id", "unreadable"]


def test_replay_loads_only_after_clean_table_is_written(
    spark, landing, store, warehouse
):
    assert etl.replay(landing.rates(), store, warehouse).report()["raw_rows"] == {}
    store.raw.append(table(spark, "raw_postings", [posting(1, "a")]))
    with simulate_crash(CleanArchive, "replace_days"), pytest.raises(SimulatedCrash):
        etl.replay(landing.rates(), store, warehouse)
    assert warehouse.read().isEmpty()


def test_invalid_batch_is_rejected_atomically_and_later_batches_load(spark, warehouse):
    rows = [
        make_staged_job(1, "a"),
        make_staged_job(2, None),
        make_staged_job(4, "a", run=2),
        make_staged_job(3, "a", run=3),
    ]
    batches_df = table(spark, "staged_jobs", rows)
    assert collect_tuples(load.load_batches(batches_df, warehouse)) == [
        (day(1), 2, True, 0),
        (day(2), 1, False, 1),
        (day(3), 1, False, 0),
    ]
    assert (
        collect_tuples(load.load_batches(batches_df, warehouse), "inserted_rows")
        == [(0,)] * 3
    )


def test_merge_is_atomic_and_rewrites_only_changed_partitions(spark, store, warehouse):
    existing_jobs = [
        job(1, title="Kept", salary_from=1.0, published_at=utc_timestamp(1)),
        job(2, published_at=utc_timestamp(2)),
        job(3, published_at=utc_timestamp(40)),
    ]
    warehouse.import_jobs(table(spark, "warehouse_jobs", existing_jobs))
    before_df = warehouse.read()
    rows = [
        make_staged_job(9, "key1", salary_from=5.0),
        make_staged_job(1, "key1", run=2, title="Ignored", salary_to=7.0),
        make_staged_job(2, "key3", salary_usd_mid=1.0),
        make_staged_job(3, "new", title="New"),
        make_staged_job(4, "key2", source=None, salary_to=1.0),
    ]
    batches_df = table(spark, "staged_jobs", rows)

    with simulate_crash(Version, "commit"), pytest.raises(SimulatedCrash):
        load.merge_salaries(batches_df, warehouse, store.quarantine)
    assert collect_tuples(warehouse.read()) == collect_tuples(before_df)

    changes_df = load.merge_salaries(batches_df, warehouse, store.quarantine)
    assert collect_tuples(changes_df, "fingerprint", "outcome") == [
        ("key1", "updated"),
        ("new", "inserted"),
    ]
    assert collect_tuples(
        warehouse.read(), "fingerprint", "title", "salary_from", "salary_to"
    ) == [
        ("key1", "Kept", None, 7.0),
        ("key2", None, None, None),
        ("key3", None, None, None),
        ("new", "New", None, None),
    ]
    (unchanged_file,) = set(before_df.inputFiles()) & set(warehouse.read().inputFiles())
    assert "published_month=2025-02" in unchanged_file
    assert load.merge_salaries(batches_df, warehouse, store.quarantine).isEmpty()
    assert collect_tuples(store.quarantine.read(), "record_id", "reason") == [
        ("4", "no_source")
    ]


def test_reclassify_updates_only_labels_and_is_idempotent(spark, warehouse):
    labels = {"role_category": "Other", "seniority": "unknown", "remote_type": "remote"}
    jobs = [job(1, **labels), job(2, **labels, title=" Lead  Data\tEngineer"), job(3)]
    warehouse.import_jobs(table(spark, "warehouse_jobs", jobs))
    non_label_values = collect_tuples(warehouse.read().drop(*load.LABEL_COLUMNS))

    assert collect_tuples(load.reclassify(warehouse), "job_id") == [(2,), (3,)]
    assert collect_tuples(warehouse.read(), "job_id", *load.LABEL_COLUMNS) == [
        (1, "Other", "unknown", "remote"),
        (2, "Data Engineer", "senior", "remote"),
        (3, "Other", "unknown", "unknown"),
    ]
    assert (
        collect_tuples(warehouse.read().drop(*load.LABEL_COLUMNS)) == non_label_values
    )
    assert load.reclassify(warehouse).isEmpty()


def test_report_rerun_overwrites_only_requested_date_partitions(spark, store):
    jobs = [job(i, collected_at=utc_timestamp(1 + i % 2)) for i in range(6)]
    initial_df = write_daily_reports(table(spark, "warehouse_jobs", jobs[:2]), store)
    write_daily_reports(table(spark, "warehouse_jobs", jobs), store, [day(2)])
    reports_df = store.reports.read(initial_df.schema)
    assert collect_tuples(reports_df, "report_date", "new_jobs") == [
        (day(1), 1),
        (day(2), 3),
    ]
    assert len(list(Path(store.reports.path).glob("*2025-01-02/*.json"))) == 1


def test_verify_storage_uses_inclusive_168_hour_lookback(spark):
    timestamps = [
        utc_timestamp(3, microseconds=-1),
        utc_timestamp(3),
        utc_timestamp(11),
        None,
    ]
    jobs_df = table(
        spark,
        "warehouse_jobs",
        [job(i, collected_at=ts) for i, ts in enumerate(timestamps)],
    )
    result_df = inspection.verify_storage(jobs_df, as_of=utc_timestamp(10))
    assert collect_tuples(result_df) == [(4, 2, utc_timestamp(11), [2, 1, 0, 3], 0)]


def test_run_select_accepts_only_valid_read_only_queries(spark):
    jobs_df = table(spark, "warehouse_jobs", [job(1), job(2)])
    statement = (
        "WITH j AS (FROM jobs) SELECT job_id, '{x}' FROM j ORDER BY 1 DESC -- newest\n;"
    )
    assert [
        tuple(row) for row in inspection.run_select(jobs_df, statement).collect()
    ] == [
        (2, "{x}"),
        (1, "{x}"),
    ]
    for invalid_statement in (
        "SELECT nothing FROM jobs",
        "SELEC 1",
        "DROP VIEW jobs",
        "SET a = b",
    ):
        with pytest.raises(AnalysisException):
            inspection.run_select(jobs_df, invalid_statement)

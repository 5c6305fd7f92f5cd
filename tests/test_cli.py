"""End-to-end CLI tests using a few synthetic postings and messages."""

import json
from pathlib import Path

import pytest

from tests.builders import job, make_message, make_search_page, posting, make_staged_job
from tests.support import day, table, write_tables
from vacanta.cli import main


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a helper that runs a command and returns its exit status and parsed JSON output."""
    feed = json.dumps(
        [{"source": "feed", "external_id": "f1", "title": "Data Scientist"}]
    )
    write_tables(
        tmp_path / "input",
        search_pages=[
            make_search_page(1, 0, [{"id": "1", "name": "BI Analyst"}]),
            make_search_page(2, 0, [], status=503),
        ],
        channel_messages=[
            make_message(1, "Аналитик данных"),
            make_message(2, "Go developer", "other"),
        ],
        feed_files=[
            {"file_id": 1, "collector": "feed", "run_date": day(1), "body": feed}
        ],
        raw_postings=[posting(1, "a"), posting(2, "a"), posting(3, None)],
        warehouse_jobs=[job(1)],
        staged_jobs=[
            make_staged_job(1, "key1", salary_to=5.0),
            make_staged_job(2, "key2"),
        ],
    )

    def run_command(*args):
        argv = []
        for arg in args:
            is_path_option = arg in ("--input", "--store", "--warehouse", "--output")
            argv += [arg, str(tmp_path / arg[2:])] if is_path_option else [arg]
        status = main(argv, spark)
        return status, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_daily_workflow_end_to_end(run):
    assert run("daily", "--input", "--store", "--warehouse") == (1, [])
    assert run("verify", "--warehouse") == (1, [])
    assert run("create-warehouse", "--warehouse") == (0, [])
    assert run("verify", "--warehouse", "--store")[0] == 1
    assert (
        run("daily", "--input", "--store", "--warehouse", "--dates", "2030-01-01")[0]
        == 0
    )

    status, (report,) = run(
        "daily", "--input", "--store", "--warehouse", "--with-feeds"
    )
    assert status == 0 and report["inserted_rows"] == 3
    assert report["raw_rows"] == {"feed": 1, "headhunter": 1, "telegram": 1}

    assert [gap["state"] for gap in run("gaps", "--store")[1]] == ["needs_report"]
    assert run("report", "--store", "--warehouse") == (0, [{"reports": 1}])
    assert run("gaps", "--store") == (0, [])
    assert run("check", "--warehouse")[0] == 0

    status, (summary, *latest_jobs) = run(
        "verify", "--warehouse", "--store", "--as-of", "2025-01-02"
    )
    assert (status, summary["total_jobs"], summary["jobs_last_7d"]) == (0, 3, 2)
    assert [len(summary[f"{name}_keys"]) for name in ("raw", "report", "log")] == [
        3,
        1,
        3,
    ]
    assert latest_jobs[-1]["title"] == "Data Scientist"


def test_sources_are_collected_separately_and_loaded_later(run):
    def run_collector(command, *options):
        status, (report,) = run(command, "--input", "--store", *options)
        assert (status, report["failures"]) == (0, {})
        return report["raw_rows"]

    assert run_collector("collect-vacancies") == {"headhunter": 1}
    assert run_collector("collect-feeds", "--dates", "2025-01-01") == {"feed": 1}
    row_counts = run_collector("collect-channels", "--keywords", "Go", "--limit", "5")
    assert row_counts == {"telegram_other": 1}

    assert run("replay", "--input", "--store", "--warehouse")[0] == 1
    run("create-warehouse", "--warehouse")
    assert run("ingest", "--input", "--store", "--warehouse", "--output")[0] == 0
    status, (report,) = run("replay", "--input", "--store", "--warehouse")
    assert (status, report["clean_rows"], report["inserted_rows"]) == (0, 3, 0)


def test_existing_warehouse_is_migrated_and_maintained(run):
    assert run("create-warehouse", "--warehouse", "--input")[1][0]["jobs"] == 1
    assert run("load", "--input", "--warehouse")[1][0]["inserted_rows"] == 1
    assert run("merge", "--input", "--store", "--warehouse") == (0, [{"updated": 1}])
    assert run("publish", "--warehouse", "--view", "moved_in") == (
        0,
        [{"view": "moved_in"}],
    )
    assert run("reclassify", "--warehouse") == (0, [{"corrected_rows": 2}])
    assert run("compact", "--warehouse")[1][0]["unused_folders"]
    assert run("check", "--warehouse")[0] == 1

    status, (total, *preview) = run("sql", "--warehouse")
    assert (status, total, len(preview)) == (0, {"total_jobs": 2}, 2)
    assert run("sql", "SELECT max(salary_to) AS top FROM jobs", "--warehouse") == (
        0,
        [{"top": 5}],
    )
    assert run("sql", "--warehouse", "--since", "2025-01-01") == (
        0,
        [{"total_jobs": 0}],
    )
    assert run("sql", "SELECT nothing FROM jobs", "--warehouse") == (1, [])


def test_input_is_transformed_quarantined_and_queried(spark, tmp_path, run):
    _, (report,) = run("transform", "--input", "--store")
    assert (
        report["rejected_rows"]
        == report["duplicates_removed"]
        == report["clean_rows"]
        == 1
    )
    assert run("quarantine", "--input", "--store") == (
        0,
        [{"raw_postings": 1, "search_pages": 1}],
    )
    assert len(run("query", "role_categories", "--input")[1]) == 3
    assert run("query", "role_categories", "--input", "--output") == (0, [])
    assert spark.read.parquet(str(tmp_path / "output")).count() == 3


def test_large_result_is_not_printed(run, monkeypatch):
    monkeypatch.setattr("vacanta.cli.MAX_PRINTED_ROWS", 2)
    assert run("query", "role_categories", "--input") == (1, [])


def test_gaps_uses_inventory_instead_of_listing_store(tmp_path, run):
    store_objects = [{"object_key": "raw/feed/2025/01/01/jobs.json", "size_bytes": 1}]
    inventory_dir = write_tables(tmp_path / "inventory", store_objects=store_objects)
    _, (gap,) = run("gaps", "--store", "--inventory", inventory_dir)
    assert (gap["run_date"], gap["state"]) == ("2025-01-01", "needs_replay")


def test_stream_processes_available_data_and_exits(spark, tmp_path, capsys):
    argv = [
        "stream",
        "dedupe",
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path / "live"),
    ]
    for i in (1, 2):
        batch_df = table(spark, "raw_postings", [posting(i, f"id{i}", i)])
        batch_df.write.mode("append").parquet(
            str(Path(tmp_path, "raw_postings.parquet"))
        )
        assert main(argv, spark) == 0
        assert json.loads(capsys.readouterr().out) == {"rows": i}


def test_stream_finish_flushes_pending_rows(spark, tmp_path, capsys):
    for name, rows in {
        "search_pages": [make_search_page(1, 0, [{"id": "a"}])],
        "vacancy_details": [],
    }.items():
        table(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    argv = [
        "stream",
        "detail-join",
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/live",
    ]
    for extra_args, expected_count in (([], 0), (["--finish"], 1)):
        assert main(argv + extra_args, spark) == 0
        assert json.loads(capsys.readouterr().out) == {"rows": expected_count}

"""Tests for tables, archives and the warehouse. The corrupt files are synthetic."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import job, posting, make_staged_job
from tests.support import (
    SimulatedCrash,
    day,
    create_df,
    utc_timestamp,
    collect_dicts,
    simulate_crash,
    table,
    collect_tuples,
)
from vacanta.files import FileSystem
from vacanta.plans.quality import rejected_postings
from vacanta.queries.sandbox import empty_database
from vacanta.schemas import LONG, STRING, build_schema
from vacanta.scratch import ScratchSpace, get_checkpoint_root, materialize
from vacanta.session import overridden
from vacanta.sources.tables import read_table
from vacanta.storage.keyed_table import KeyedTable
from vacanta.storage.table import ConcurrentWriteError, Table, Version, everything
from vacanta.storage.warehouse import (
    FILTER_COLUMNS,
    ConstraintError,
    Warehouse,
    WarehouseUnusableError,
)


@pytest.fixture
def numbers(spark, tmp_path):
    return Table(spark, str(tmp_path / "numbers"), build_schema(id=LONG))


def test_failed_write_leaves_table_unchanged(spark, numbers):
    numbers.current().write(spark.range(2))
    failing_df = spark.range(1000, numPartitions=4).withColumn(
        "id", F.expr("id div (999 - id)")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        numbers.current().write(failing_df, replacing=everything)
    assert collect_tuples(numbers.read()) == [(0,), (1,)]


def test_reader_keeps_snapshot_after_table_overwrite(spark, numbers):
    snapshot_df = numbers.current().write(spark.range(2)).read()
    numbers.current().write(spark.range(5, 6), replacing=everything)
    assert (collect_tuples(snapshot_df), collect_tuples(numbers.read())) == (
        [(0,), (1,)],
        [(5,)],
    )


def test_current_returns_latest_version(numbers):
    for _ in range(12):
        numbers.current().commit()
    assert numbers.current().number == 12


def test_write_from_stale_version_raises_concurrent_write_error(spark, numbers):
    stale_version = numbers.current()
    numbers.current().write(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_version.write(spark.range(1))
    assert numbers.read().count() == 1


def test_keyed_table_upserts_deletes_and_ignores_replayed_batches(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        build_schema(id=LONG, name=STRING),
        ["id"],
        compact_after=2,
    )
    batches = [
        (0, [(1, "one", False), (2, "two", False), (3, "three", False)]),
        (1, [(1, "uno", False), (2, "", True)]),
        (1, [(1, "repeated", False)]),
        (2, [(3, "", True)]),
        (3, [(2, "dos", False)]),
    ]
    for batch_id, rows in batches:
        keyed_table.apply(create_df(spark, rows, "id", "name", "deleted"), batch_id)
    assert collect_tuples(keyed_table.read()) == [(1, "uno"), (2, "dos")]
    assert collect_tuples(keyed_table.read(matching=spark.range(2, 9))) == [(2, "dos")]


def test_small_batch_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        build_schema(id=LONG, name=STRING),
        ["id"],
        compact_after=1,
    )
    keyed_table.apply(spark.range(100), 0)
    (bucket_file,) = keyed_table.read(matching=spark.range(1)).inputFiles()
    files_before = set(keyed_table.read().inputFiles())

    keyed_table.apply(create_df(spark, [(0, "changed")], "id", "name"), 1)
    assert len(files_before) > 1 and files_before - set(
        keyed_table.read().inputFiles()
    ) == {bucket_file}
    assert collect_tuples(keyed_table.read()) == [(0, "changed")] + [
        (i, None) for i in range(1, 100)
    ]


def test_scratch_space_deletes_only_its_own_tables(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    with ScratchSpace() as scratch:
        original_df = scratch.table(spark.range(3), "test")
        replacement_df = scratch.replace(
            original_df, original_df.filter("id > 0"), "test"
        )
        result = materialize(replacement_df, "test")
        assert not fs.exists(original_df.inputFiles()[0]) and fs.exists(
            replacement_df.inputFiles()[0]
        )
    assert not fs.exists(replacement_df.inputFiles()[0]) and result.count() == 2
    with pytest.raises(ValueError, match="no temporary folder"):
        fs.remove_temporary_folder(str(tmp_path))


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        get_checkpoint_root(spark).removeprefix("file:") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_raw_archive_is_append_only_and_supports_partition_filters(spark, store):
    first_batch = [
        posting(1, "a", title="Аналитик 🔥"),
        posting(2, "b", run=2, collector="a/b {я}+%"),
    ]
    store.raw.append(table(spark, "raw_postings", first_batch))
    store.raw.append(table(spark, "raw_postings", [posting(3, "c")]))

    partition_dir = Path(
        store.raw.path, "collector=headhunter/year=2025/month=01/day=01"
    )
    assert any(
        "Аналитик 🔥" in file.read_text("utf-8")
        for file in partition_dir.glob("*.json")
    )
    assert store.raw.collectors() == ["a/b {я}+%", "headhunter"]
    assert collect_tuples(store.raw.read(), "seq") == [(1,), (2,), (3,)]
    assert collect_tuples(store.raw.read("a/b {я}+%"), "seq", "run_date") == [
        (2, day(2))
    ]
    assert collect_tuples(store.raw.read(run_dates=[day(1)]), "seq") == [(1,), (3,)]
    assert store.raw.read("headhunter", [day(2)]).isEmpty()


def test_raw_archive_reads_json_arrays_from_non_hive_directories(spark, store):
    store.raw.append(table(spark, "raw_postings", [posting(1, "line")]))
    day_dir = Path(store.raw.path, "headhunter/2025/01/02")
    day_dir.mkdir(parents=True)
    (day_dir / "jobs.json").write_text(
        json.dumps([{"external_id": n} for n in "za"], indent=2)
    )
    (day_dir / "none.json").write_text("[]")
    (day_dir / "cut.json").write_text('[{"external_id": "x"},')
    mistyped_record = '{"external_id": "w", "skills": 5}'
    (day_dir / "lines.jsonl").write_text(
        '{"external_id": "y"}\n{"external_id"\n' + mistyped_record
    )

    assert store.raw.read("headhunter").count() == 7
    raw_df = materialize(store.raw.read("headhunter", [day(2)]), "test")
    assert collect_tuples(raw_df, "external_id", "position.item", "unreadable") == [
        (None, None, '[{"external_id": "x"},'),
        (None, None, '{"external_id"'),
        (None, None, mistyped_record),
        ("a", 1, None),
        ("y", None, None),
        ("z", 0, None),
    ]


def test_raw_archive_reads_all_records_from_140_mb_json_array(store):
    postings = [
        {"external_id": str(i), "description": "x" * 50_000} for i in range(2800)
    ]
    day_dir = Path(store.raw.path, "headhunter/2025/01/02")
    day_dir.mkdir(parents=True)
    (day_dir / "jobs.json").write_text(json.dumps(postings))
    totals = store.raw.read().agg(
        F.count_distinct("external_id"), F.min(F.length("description"))
    )
    assert collect_tuples(totals) == [(2800, 50_000)]


def test_processed_archive_overwrites_only_affected_partitions(spark, store):
    for rows in ([posting(1, "a"), posting(2, "b", run=2)], [posting(3, "c", run=2)]):
        store.processed.replace_days(table(spark, "raw_postings", rows))
    assert collect_tuples(store.processed.read(), "seq") == [(1,), (3,)]
    assert collect_tuples(store.processed.read([day(2)]), "seq") == [(3,)]
    assert Path(store.processed.path, "year=2025/month=01/day=02").is_dir()


def test_quarantine_stores_full_records_without_duplicates(spark, store):
    invalid_posting = posting(1, None, title="Lost")
    for rows in ([invalid_posting], [invalid_posting, posting(2, "b", source=None)]):
        store.quarantine.add(rejected_postings(table(spark, "raw_postings", rows)))
    quarantined = collect_tuples(
        store.quarantine.read(), "record_id", "reason", "record"
    )
    assert [row[:2] for row in quarantined] == [
        ("1", "no_external_id"),
        ("2", "no_source"),
    ]
    assert json.loads(quarantined[0][2])["title"] == "Lost"


def test_quarantine_add_reads_only_affected_partitions(spark, store):
    corrupt_file = Path(
        store.quarantine.path, "origin=raw_postings/run_date=2025-01-01/part-0.parquet"
    )
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("not a Parquet file")
    rejected_df = rejected_postings(
        table(spark, "raw_postings", [posting(1, None, run=2)])
    )
    store.quarantine.add(rejected_df)
    assert store.quarantine.read().filter(F.col("run_date") == day(2)).count() == 1


def test_check_fails_for_uninitialized_warehouse(spark, tmp_path):
    with pytest.raises(WarehouseUnusableError):
        Warehouse(spark, str(tmp_path)).check()


def test_import_preserves_values_and_deduplicates_by_fingerprint(spark, warehouse):
    rows = [job(7, created_at=utc_timestamp(3)), job(9, fingerprint="key7")]
    jobs = table(spark, "warehouse_jobs", rows)
    assert warehouse.import_jobs(jobs).count() == 1
    warehouse.create()
    assert warehouse.import_jobs(jobs).count() == 0
    assert collect_tuples(warehouse.read(), "job_id", "skills", "created_at") == [
        (7, None, utc_timestamp(3))
    ]


def test_warehouse_is_partitioned_by_month_and_sorted_by_filter_columns(
    spark, sample_dir, warehouse
):
    warehouse.import_jobs(read_table(spark, sample_dir, "warehouse_jobs"))
    files = [
        path
        for path in warehouse.read().inputFiles()
        if "published_month=2024-03" in path
    ]
    assert files
    for path in files:
        df = spark.read.parquet(path).select(*FILTER_COLUMNS)
        assert [tuple(row.values()) for row in collect_dicts(df)] == collect_tuples(df)
        assert {row["published_at"].month for row in collect_dicts(df)} == {3}


def test_insert_conforms_schema_and_assigns_ids_and_timestamps(spark, warehouse):
    warehouse.import_jobs(table(spark, "warehouse_jobs", [job(7, title="Stored")]))
    rows = [
        (2, "a", "new", "board", "Second"),
        (1, "a", "new", "board", "First"),
        (0, "b", "key7", "board", "Changed"),
    ]
    batch = create_df(
        spark, rows, "extra", "external_id", "fingerprint", "source", "title"
    )

    (inserted,) = warehouse.insert(batch, ["extra"]).collect()
    assert (inserted.title, inserted.company, inserted.skills) == ("First", None, [])
    assert inserted.job_id > 7 and inserted.created_at is not None
    assert warehouse.insert(batch, ["extra"]).count() == 0
    assert warehouse.insert(batch.limit(0), ["extra"]).count() == 0
    assert collect_tuples(warehouse.read(), "title") == [("First",), ("Stored",)]


@pytest.mark.parametrize("required", ["external_id", "fingerprint", "source"])
def test_null_in_required_column_rejects_entire_batch(spark, warehouse, required):
    batch = table(
        spark,
        "staged_jobs",
        [make_staged_job(1, "a"), make_staged_job(2, "b") | {required: None}],
    )
    with pytest.raises(ConstraintError):
        warehouse.insert(batch, ["row_no"])
    assert warehouse.read().isEmpty()


def test_compaction_merges_files_and_preserves_rows(spark, warehouse):
    for i in range(3):
        warehouse.insert(
            table(spark, "staged_jobs", [make_staged_job(1, f"key{i}")]), ["row_no"]
        )
    rows_before = collect_tuples(warehouse.read())
    obsolete_paths = warehouse.compact()
    assert len(obsolete_paths) == 3 and not any(
        path in warehouse.read().inputFiles()[0] for path in obsolete_paths
    )
    assert collect_tuples(warehouse.read()) == rows_before
    assert len({row[0] for row in rows_before}) == 3
    assert len(warehouse.read().inputFiles()) == 1


def test_published_at_range_prunes_month_partitions(spark, warehouse):
    timestamps = [
        utc_timestamp(31),
        utc_timestamp(32),
        utc_timestamp(59),
        utc_timestamp(60),
        None,
    ]
    jobs = [
        job(job_id, published_at=timestamp)
        for job_id, timestamp in enumerate(timestamps)
    ]
    warehouse.import_jobs(table(spark, "warehouse_jobs", jobs))

    february_df = warehouse.read(since=utc_timestamp(32), before=utc_timestamp(60))
    assert collect_tuples(february_df, "job_id") == [(1,), (2,)]
    assert all("published_month=2025-02" in path for path in february_df.inputFiles())
    assert collect_tuples(warehouse.read(since=utc_timestamp(33)), "job_id") == [
        (2,),
        (3,),
    ]
    assert collect_tuples(warehouse.read(before=utc_timestamp(33)), "job_id") == [
        (0,),
        (1,),
    ]


def test_job_ids_are_consecutive_across_tasks_and_loads(spark, warehouse):
    warehouse.import_jobs(table(spark, "warehouse_jobs", [job(7)]))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for size in (40, 60):
            batch = table(
                spark,
                "staged_jobs",
                [make_staged_job(i, f"new{i}") for i in range(size)],
            )
            warehouse.insert(batch, ["row_no"])
    assert collect_tuples(warehouse.read(), "job_id") == [
        (job_id,) for job_id in range(7, 68)
    ]


def test_published_view_shows_only_committed_writes(spark, tmp_path, warehouse):
    def insert_job(fingerprint):
        other_writer = Warehouse(spark, str(tmp_path / "warehouse"))
        other_writer.insert(
            table(spark, "staged_jobs", [make_staged_job(1, fingerprint)]), ["row_no"]
        )

    with empty_database(spark) as database:
        view = f"{database}.jobs"
        for _ in range(2):
            warehouse.publish(view)
        assert (
            spark.table(view).dtypes == warehouse.read().dtypes
            and spark.table(view).isEmpty()
        )
        insert_job("first")
        with simulate_crash(Version, "commit"), pytest.raises(SimulatedCrash):
            insert_job("stopped")
        insert_job("second")
        warehouse.compact()
        assert collect_tuples(spark.newSession().table(view)) == collect_tuples(
            warehouse.read()
        )
        assert collect_tuples(spark.table(view), "fingerprint") == [
            ("first",),
            ("second",),
        ]

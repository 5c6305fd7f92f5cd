"""Streaming jobs that track each posting across runs.

State is stored in a bucketed table. Each micro-batch is reduced to one row per posting and day,
then joined to the affected buckets. A stateful function would instead pass all rows of a
posting to a single Python call, with no way to pre-aggregate hot keys.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacanta.functions.dates import (
    MICROS_PER_HOUR,
    floor_div,
    micros_between,
    parse_instant,
)
from vacanta.operators.ranking import first_per_group
from vacanta.plans.transform import (
    deduplicate_by_id,
    with_clean_names,
    with_fingerprint,
)
from vacanta.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STATED_SALARY_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from vacanta.storage.keyed_table import KeyedTable
from vacanta.storage.table import Table
from vacanta.streaming.job import BACKLOG_BATCH_BYTES, StreamingJob

DEDUPLICATED_POSTING_SCHEMA = build_schema(
    seq=LONG, run_date=DATE, external_id=STRING, fingerprint=STRING
)
SALARY_OBSERVATION_SCHEMA = build_schema(
    external_id=STRING,
    run_date=DATE,
    salary_from=DOUBLE,
    salary_to=DOUBLE,
    salary_currency=STRING,
)
SALARY_CHANGE_SCHEMA = build_schema(
    external_id=STRING,
    run_date=DATE,
    previous_date=DATE,
    old_from=DOUBLE,
    old_to=DOUBLE,
    old_currency=STRING,
    new_from=DOUBLE,
    new_to=DOUBLE,
    new_currency=STRING,
)
LISTING_SESSION_SCHEMA = build_schema(
    external_id=STRING, first_seen=TIMESTAMP, last_seen=TIMESTAMP, sightings=LONG
)


class DeduplicationJob(StreamingJob):
    """Emits a fingerprint, then drops its duplicates for ``ttl_days``.

    Runs must arrive in date order and must not span micro-batches. The output table also serves
    as state: only its last ``ttl_days`` daily partitions are read, so older fingerprints expire.
    """

    def __init__(self, spark: SparkSession, folder: str, ttl_days: int = 7):
        super().__init__(spark, folder)
        self._hold_days = ttl_days
        self._passed = Table(
            spark,
            f"{folder}/passed",
            DEDUPLICATED_POSTING_SCHEMA,
            partition_by="run_date",
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        cleaned = with_clean_names(raw.filter(F.isnotnull("external_id")))
        return with_fingerprint(cleaned).select(*DEDUPLICATED_POSTING_SCHEMA.names)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        version = self._passed.current()
        cutoff_date = batch.agg(F.min("run_date")).first()[0] - timedelta(
            self._hold_days
        )
        state = (
            version.read(lambda day: day >= cutoff_date.isoformat())
            .groupBy("fingerprint")
            .agg(F.max("run_date").alias("last_passed"))
        )
        sorted_runs = F.sort_array(
            F.collect_list(F.struct("run_date", "seq", "external_id"))
        )
        runs_to_emit = F.aggregate("runs", F.slice("runs", 1, 0), self._admit)
        deduplicated = (
            first_per_group(batch, ["fingerprint", "run_date"], ["seq"])
            .groupBy("fingerprint")
            .agg(sorted_runs.alias("runs"))
            .join(state, "fingerprint", "left")
            .select("fingerprint", F.inline(runs_to_emit))
        )
        version.write(deduplicated, batch_id=batch_id)

    def _admit(self, acc: Column, row: Column) -> Column:
        last_emitted = F.coalesce(
            F.try_element_at(acc, F.lit(-1))["run_date"], "last_passed"
        )
        is_duplicate = F.datediff(row["run_date"], last_emitted) <= self._hold_days
        return F.when(is_duplicate, acc).otherwise(F.concat(acc, F.array(row)))

    def result(self) -> DataFrame:
        return self._passed.read()


class SalaryChangesJob(StreamingJob):
    """Emits an event when a posting's salary changes, regardless of when it was last seen.

    The insert-only load would miss these changes. Runs must arrive in date order and must not
    span micro-batches. Only the first row per posting and run is used.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._changes = Table(spark, f"{folder}/changes", SALARY_CHANGE_SCHEMA)
        self._last_seen = KeyedTable(
            spark, f"{folder}/last_seen", SALARY_OBSERVATION_SCHEMA, ["external_id"]
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        return raw.filter(F.isnotnull("external_id")).select(
            "seq", *SALARY_OBSERVATION_SCHEMA.names
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        observations = deduplicate_by_id(batch).drop("seq")
        state = self._last_seen.read(matching=batch)
        window = Window.partitionBy("external_id").orderBy("run_date")
        salary = F.struct(*STATED_SALARY_COLUMNS)
        changes = (
            observations.unionByName(state)
            .withColumn("previous_date", F.lag("run_date").over(window))
            .withColumn("old", F.lag(salary).over(window))
            .filter(F.col("old") != salary)
            .select(
                "external_id",
                "run_date",
                "previous_date",
                "old.*",
                *STATED_SALARY_COLUMNS,
            )
            .toDF(*SALARY_CHANGE_SCHEMA.names)
        )
        # Write events before state: if only the state were committed, a replay would miss them.
        self._changes.current().write(changes, batch_id=batch_id)
        self._last_seen.apply(
            first_per_group(observations, ["external_id"], [F.desc("run_date")]),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._changes.read()


class ListingSessionsJob(StreamingJob):
    """Sessionizes each posting's observations, splitting on gaps longer than ``gap_hours``.

    Late rows are always counted and may merge two sessions. Spark's session windows support
    that only by rewriting every session on each batch; this job rewrites only the sessions of
    the postings in the batch.
    """

    batch_bytes = BACKLOG_BATCH_BYTES

    def __init__(self, spark: SparkSession, folder: str, gap_hours: int = 72):
        super().__init__(spark, folder)
        self._gap = gap_hours * MICROS_PER_HOUR
        self._spells = KeyedTable(
            spark,
            f"{folder}/spells",
            LISTING_SESSION_SCHEMA,
            ["external_id", "first_seen"],
            ["external_id"],
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        seen_at = parse_instant(F.col("collected_at")).alias("seen")
        return raw.filter(F.isnotnull("external_id")).select("external_id", seen_at)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by gap-sized time bucket, since rows in one bucket always share a session.
        time_bucket = floor_div(F.unix_micros("seen"), self._gap)
        new_intervals = (
            batch.filter(F.isnotnull("seen"))
            .groupBy("external_id", time_bucket)
            .agg(
                F.min("seen").alias("first_seen"),
                F.max("seen").alias("last_seen"),
                F.count("*").alias("sightings"),
            )
            .select(*LISTING_SESSION_SCHEMA.names, F.lit(False).alias("stored"))
        )
        stored = self._spells.read(matching=batch)
        intervals = self._with_spell_start(
            new_intervals.unionByName(stored.withColumn("stored", F.lit(True)))
        )
        sessions = intervals.groupBy(
            "external_id", F.col("spell_start").alias("first_seen")
        ).agg(
            F.max("last_seen").alias("last_seen"), F.sum("sightings").alias("sightings")
        )
        superseded = intervals.filter(
            F.col("stored") & (F.col("first_seen") != F.col("spell_start"))
        )
        tombstones = superseded.select(
            *LISTING_SESSION_SCHEMA.names, F.lit(True).alias("deleted")
        )
        self._spells.apply(
            sessions.unionByName(tombstones, allowMissingColumns=True), batch_id
        )

    def _with_spell_start(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("external_id").orderBy("first_seen")
        previous_end = F.max("last_seen").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = micros_between(previous_end, "first_seen") <= self._gap
        with_starts = intervals.withColumn(
            "start", F.when(is_same_session, None).otherwise(F.col("first_seen"))
        )
        return with_starts.withColumn("spell_start", F.max("start").over(window))

    def result(self) -> DataFrame:
        return self._spells.read()

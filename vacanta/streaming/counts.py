"""Counts and rankings maintained by streaming aggregations.

Each task partially aggregates its counts before they reach the state store, so a hot source or
skill costs only one row per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.functions.dates import parse_instant, to_utc_date
from vacanta.functions.labels import or_unknown
from vacanta.operators.ranking import top_k_per_group
from vacanta.plans.skills import explode_skills
from vacanta.schemas import DATE, INT, LONG, STRING, TIMESTAMP, build_schema
from vacanta.storage.keyed_table import KeyedTable
from vacanta.streaming.job import BACKLOG_BATCH_BYTES, StreamingJob

INTAKE_COUNTS_SCHEMA = build_schema(
    collected_date=DATE, source=STRING, raw_rows=LONG, last_collected_at=TIMESTAMP
)
SKILL_RANKING_SCHEMA = build_schema(last_day=DATE, place=INT, skill=STRING, jobs=LONG)


class IntakeCountsJob(StreamingJob):
    """Counts raw postings by collection date and source. Input must be in ``run_date`` order.

    A row is counted if it was archived at most ``late_days`` after collection. Lateness is
    computed from the row alone, so the result does not depend on micro-batch boundaries. The
    watermark only evicts state for days that can no longer receive such rows.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, late_days: int = 7):
        super().__init__(spark, folder)
        self._late_days = late_days
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            INTAKE_COUNTS_SCHEMA,
            ["collected_date", "source"],
            ["collected_date"],
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        delay_days = F.datediff("run_date", to_utc_date("collected_at"))
        return (
            raw.withColumn("collected_at", parse_instant(F.col("collected_at")))
            .filter(delay_days.between(0, self._late_days))
            .withWatermark("collected_at", f"{self._late_days + 1} days")
            .groupBy(F.window("collected_at", "1 day"), or_unknown("source"))
            .agg(
                F.count("*").alias("raw_rows"),
                F.max("collected_at").alias("last_collected_at"),
            )
            .withColumn("collected_date", to_utc_date("window.start"))
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.apply(batch, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class SkillDemandJob(StreamingJob):
    """Ranks the top ``k`` skills by job count in sliding publication windows of ``days`` days.

    Jobs may arrive out of order and late data is always counted, so there is no watermark. The
    state is one counter per day and skill.
    """

    output_mode = "update"
    batch_bytes = BACKLOG_BATCH_BYTES

    def __init__(self, spark: SparkSession, folder: str, days: int = 7, k: int = 10):
        super().__init__(spark, folder)
        self._days = days
        self._k = k
        self._ranking = KeyedTable(
            spark,
            f"{folder}/ranking",
            SKILL_RANKING_SCHEMA,
            ["last_day", "place"],
            ["last_day"],
        )

    def prepare(self, jobs: DataFrame) -> DataFrame:
        return (
            explode_skills(jobs)
            .groupBy(F.window("published_at", f"{self._days} days", "1 day"), "skill")
            .agg(F.count("*").alias("jobs"))
            .select(
                F.date_sub(to_utc_date("window.end"), 1).alias("last_day"),
                "skill",
                "jobs",
            )
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        # Counts only increase, so a window's new top k comes from its previous top k and this batch.
        previous_top_k = self._ranking.read(matching=batch).drop("place")
        candidates = (
            batch.unionByName(previous_top_k)
            .groupBy("last_day", "skill")
            .agg(F.max("jobs").alias("jobs"))
        )
        ranking = top_k_per_group(
            candidates, ["last_day"], [F.desc("jobs"), "skill"], self._k
        )
        self._ranking.apply(ranking, batch_id)

    def result(self) -> DataFrame:
        return self._ranking.read()

"""Jobs that write to the warehouse: batch loads, salary upserts and reclassification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.functions.identity import has_required_fields, missing_field_reason
from vacanta.functions.text import clean_field
from vacanta.operators.costly import filter_without_pushdown
from vacanta.operators.joins import prefilter_by_batch_keys
from vacanta.operators.ranking import first_per_group
from vacanta.plans.transform import with_labels
from vacanta.schemas import (
    JOB,
    REQUIRED_JOB_COLUMNS,
    STATED_SALARY_COLUMNS,
    USD_SALARY_COLUMNS,
    conform_keeping_extras,
)
from vacanta.scratch import materialize
from vacanta.storage.quarantine import Quarantine, to_rejected_records
from vacanta.storage.warehouse import Warehouse

LABEL_COLUMNS = ("role_category", "seniority", "remote_type")


def load_batches(staged_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert new jobs from each ``run_date`` batch, keeping the lowest ``row_no`` per job.

    If any row is missing a required field, its entire batch is rejected; other batches still
    load. Returns (run_date, staged_rows, rejected, inserted_rows) for every batch.
    """
    staged_df = conform_keeping_extras(staged_df, JOB)
    invalid_df = staged_df.filter(~has_required_fields(REQUIRED_JOB_COLUMNS))
    is_rejected = F.col("run_date").isin(
        invalid_df.agg(F.collect_set("run_date")).first()[0]
    )
    inserted_df = warehouse.insert(
        staged_df.filter(~is_rejected), ["run_date", "row_no"]
    )
    insert_counts_df = (
        inserted_df.groupBy("loaded_on").count().toDF("run_date", "inserted_rows")
    )
    return (
        staged_df.groupBy("run_date")
        .agg(F.count("*").alias("staged_rows"), is_rejected.alias("rejected"))
        .join(insert_counts_df, "run_date", "left")
        .fillna(0)
    )


def merge_salaries(
    staged_df: DataFrame, warehouse: Warehouse, quarantine: Quarantine
) -> DataFrame:
    """Upsert the latest staged row per job, updating only the salary of existing jobs.

    Rows missing a required field are quarantined individually. Returns the changed jobs, with
    ``outcome`` set to "inserted" or "updated".
    """
    staged_df = conform_keeping_extras(staged_df, JOB)
    is_valid = has_required_fields(REQUIRED_JOB_COLUMNS)
    reason = missing_field_reason(REQUIRED_JOB_COLUMNS)
    quarantine.add(
        to_rejected_records(
            staged_df.filter(~is_valid), "staged_jobs", F.col("row_no"), reason
        )
    )
    latest_df = first_per_group(
        staged_df.filter(is_valid),
        ["fingerprint"],
        [F.desc("run_date"), F.desc("row_no")],
    ).select("run_date", *JOB.names)
    salary_columns = (*STATED_SALARY_COLUMNS, *USD_SALARY_COLUMNS)
    salaries_df = latest_df.select(
        "fingerprint", F.struct(*salary_columns).alias("offer")
    )
    staged_salary = F.struct(
        *[F.col("offer")[name].alias(name) for name in STATED_SALARY_COLUMNS]
    )

    def build_upserts(stored_df: DataFrame) -> DataFrame:
        existing_df = prefilter_by_batch_keys(stored_df, staged_df, ["fingerprint"])
        updates_df = (
            existing_df.join(salaries_df, "fingerprint")
            .filter(F.struct(*STATED_SALARY_COLUMNS) != staged_salary)
            .withColumns({name: F.col("offer")[name] for name in salary_columns})
            .drop("offer")
        )
        inserts_df = latest_df.join(existing_df, "fingerprint", "left_anti")
        return materialize(
            updates_df.unionByName(inserts_df, allowMissingColumns=True), "changes"
        )

    outcome = F.when(F.isnull("job_id"), "inserted").otherwise("updated")
    return warehouse.revise(build_upserts).withColumn("outcome", outcome)


def reclassify(warehouse: Warehouse) -> DataFrame:
    """Apply the current classification rules to stored jobs and update those whose labels change.

    Returns each updated job's ID with its old and new labels.
    """

    def build_label_updates(stored_df: DataFrame) -> DataFrame:
        labels = F.struct(*LABEL_COLUMNS)
        prepared_df = stored_df.withColumns(
            {
                "old": labels,
                "old_title": F.col("title"),
                "title": clean_field(F.col("title")),
            }
        )
        changed_df = filter_without_pushdown(
            with_labels(prepared_df), labels != F.col("old")
        )
        return materialize(
            changed_df.withColumn("title", F.col("old_title")), "changes"
        )

    diff_columns = [
        column
        for name in LABEL_COLUMNS
        for column in (
            F.col("old")[name].alias(f"old_{name}"),
            F.col(name).alias(f"new_{name}"),
        )
    ]
    return warehouse.revise(build_label_updates).select("job_id", *diff_columns)

"""Parse postings from custom collectors, supplied as JSON array files or Python dicts."""

import json
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.functions.documents import (
    parse_json_array,
    is_json_object,
    extract_raw_fields,
    tag_json_strings,
)
from vacanta.functions.identity import collection_position
from vacanta.operators.costly import repartition_if_small


def feed_postings(files: DataFrame) -> DataFrame:
    """Return one raw posting per object in each file's array, with its index as ``record_no``.

    Files that are not valid JSON arrays are skipped without affecting the others.
    Files are deduplicated by ``file_id``.
    """
    entries = F.posexplode(parse_json_array(F.col("body"))).alias("record_no", "entry")
    return extract_raw_fields(
        repartition_if_small(files.dropDuplicates(["file_id"]))
        .select("file_id", "collector", "run_date", entries)
        .filter(is_json_object(F.col("entry")))
        .withColumn(
            "position",
            collection_position(
                F.lit(""), F.col("file_id"), F.lit(0), F.col("record_no")
            ),
        )
    )


def from_records(
    spark: SparkSession, records: Iterable[Mapping], collector: str, run_date: date
) -> DataFrame:
    """Convert one run of a small Python collector to raw postings, with order in ``position``.

    Fields are parsed as leniently as in feed files, and timestamps may be ``datetime`` objects.
    """
    json_rows = [
        (index, json.dumps(dict(record), default=str))
        for index, record in enumerate(records)
    ]
    columns = {
        "run_date": F.lit(run_date),
        "collector": F.lit(collector),
        "position": collection_position(F.lit(""), F.col("number"), F.lit(0), F.lit(0)),
        "entry": tag_json_strings(F.col("entry")),
    }
    entries_df = spark.createDataFrame(
        json_rows, "number long, entry string"
    ).withColumns(columns)
    return extract_raw_fields(entries_df.drop("number"))

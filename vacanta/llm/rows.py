"""Join decisions computed on narrow tables back to documents, even with null or duplicate ids.

The document key consists of the id and a hash of the text, so it is deterministic across scans
and task retries. Rows with the same key are treated as copies of one document.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.llm.texts import pack_row_struct
from vacanta.operators.joins import lookup_join
from vacanta.scratch import materialize


def with_document_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct and add a ``document`` key that sorts by doc_id, nulls first."""
    document_key = F.struct(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        F.xxhash64("row.text").alias("hash"),
    )
    return pack_row_struct(docs).withColumn("document", document_key)


def join_document_decisions(keyed_df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left-join the output of ``with_document_key`` to ``decisions``.

    ``decisions`` must have one row per ``document``, including its ``copies`` count. The added
    ``is_first_copy`` column is true for exactly one row of each document that has a decision.
    """
    joined_df = keyed_df.join(decisions, "document", "left")
    has_duplicates = F.coalesce(F.col("copies") > 1, F.lit(False))
    unique_df = joined_df.filter(~has_duplicates).withColumn(
        "is_first_copy", F.lit(True)
    )
    if decisions.filter(has_duplicates).isEmpty():
        return unique_df

    # Only a generated id can distinguish identical rows, and it must be materialized to be stable.
    tiebreaker = F.struct(F.xxhash64(F.to_json("row")), F.monotonically_increasing_id())
    duplicates = materialize(
        joined_df.filter(has_duplicates).withColumn("turn", tiebreaker), "copies"
    )
    first_copies = duplicates.groupBy("document").agg(F.min("turn").alias("first_turn"))
    flagged_df = lookup_join(duplicates, first_copies, ["document"]).withColumn(
        "is_first_copy", F.col("turn") == F.col("first_turn")
    )
    return unique_df.unionByName(flagged_df.drop("turn", "first_turn"))

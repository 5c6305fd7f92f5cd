"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves the input columns and updates ``n_chars`` when it
shortens a text.

The first stage filters out texts that are null, blank or contain no letters; later stages also
tolerate them. Null ids, languages and sources are treated as regular values. Deduplication keeps
one copy of duplicate rows. Extra columns pass through regardless of their names, and an empty
corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.llm.fuzzy_lines import remove_similar_lines
from vacanta.llm.jaccard_join import JaccardJoin
from vacanta.llm.language import filter_identified, train_language_model
from vacanta.llm.mixing import Mixture, cyclic_weights
from vacanta.llm.queries import SOURCE_WEIGHTS, build_packing_plan
from vacanta.llm.texts import WORD_PATTERN
from vacanta.operators.costly import repartition_if_small
from vacanta.scratch import ScratchSpace, materialize
from vacanta.sources.tables import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be classified as exactly one of the corpus's language labels."""
    return filter_identified(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that become blank as a result."""
    deduped_df = remove_similar_lines(
        docs.select("doc_id", "text", F.struct("*").alias("given"))
    )
    filtered_df = deduped_df.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    updated_doc = F.col("given").withField("text", F.col("text"))
    return _update_char_counts(
        filtered_df.select(updated_doc.alias("given")).select("given.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return JaccardJoin().without_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate documents to each source's target share. Copies keep their id."""
    return _update_char_counts(
        Mixture(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence and an offset within it."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet to the shared directory."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    source_df = repartition_if_small(
        spark.read.parquet(table_path(sf_dir, "documents"))
    )
    with ScratchSpace() as scratch:
        docs = scratch.table(first_stage(spark, source_df, sf_dir), "documents")
        for _, stage in middle_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir), "documents")
        return materialize(last_stage(spark, docs, sf_dir), "sequences")


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )

"""Queries that run the corpus operators with production settings on a directory of tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanta.llm.context_mixing import train_context_model
from vacanta.llm.fuzzy_lines import remove_similar_lines
from vacanta.llm.jaccard_join import JaccardJoin
from vacanta.llm.language import train_language_model
from vacanta.llm.learning import is_held_out
from vacanta.llm.mixing import Mixture, cyclic_weights
from vacanta.llm.neighbours import build_index
from vacanta.llm.packing import pack
from vacanta.llm.passages import PassageUnit, remove_repeated_passages
from vacanta.llm.quality import assess_quality, build_language_profiles
from vacanta.llm.tokens import tokenize_and_split
from vacanta.llm.toxicity import train_toxicity_model
from vacanta.llm.unigram import count_tokens, with_unigram_score
from vacanta.operators.costly import repartition_if_small
from vacanta.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20

# Duplicate clauses shorter than this are kept as common phrases, unless they form an entire line.
MIN_PASSAGE_CHARS = 100

# Duplicates of at least this many words are removed in full, even if they start or end mid-clause.
PASSAGE_WORDS = 50


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece a position in a training sequence, replacing its token ids with a checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    checksummed_df = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack(checksummed_df, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    return build_packing_plan(_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _documents(spark, data_dir, "lang").withColumn("held_out", is_held_out(4, 2))
    model = train_language_model(docs.filter(~F.col("held_out")))
    return docs.withColumn("result", model.predict()).select(
        "doc_id", "held_out", "result.*"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is a multiple of 20."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    queries = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return build_index(embeddings, NUM_NEIGHBOURS).search(queries)


def passages_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    docs = _documents(spark, data_dir)
    return remove_repeated_passages(
        docs,
        PassageUnit.CLAUSE,
        MIN_PASSAGE_CHARS,
        short_lines=True,
        window=PASSAGE_WORDS,
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return JaccardJoin().classes(_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of them from training."""
    held_out = is_held_out(5, 0)
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = train_toxicity_model(docs.filter(~held_out), labels.filter(~held_out))
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document matches a corpus language profile, with its quality metrics."""
    docs = _documents(spark, data_dir, "lang")
    return docs.withColumn(
        "result", assess_quality(build_language_profiles(docs))
    ).select("doc_id", "result.*")


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return remove_similar_lines(_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with unigram and context-mixing models, holding out a seventh from training."""
    docs = _documents(spark, data_dir).withColumn("held_out", is_held_out(7, 2))
    train_df = docs.filter(~F.col("held_out"))
    context_score = train_context_model(train_df).score()
    return with_unigram_score(docs, count_tokens(train_df), also=[context_score])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document when mixing sources with weights 1, 2, 3."""
    return Mixture(
        _documents(spark, data_dir, "source"), cyclic_weights(SOURCE_WEIGHTS)
    ).shares()


def _documents(spark: SparkSession, data_dir: str, *more_columns: str) -> DataFrame:
    docs = repartition_if_small(spark.read.parquet(table_path(data_dir, "documents")))
    return docs.select("doc_id", "text", *more_columns)

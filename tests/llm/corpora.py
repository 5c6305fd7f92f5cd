"""Helpers for building small test corpora. All texts and languages are synthetic."""

import re
from collections.abc import Hashable, Iterable, Mapping
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "north": "sk ul vor gr eim th ald dr".split(),
    "south": "ma lo ri ñe ca su pi ó".split(),
    "east": "жи ка мо ру ны те ль за".split(),
}

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row document id line number content size key weight taken count copies removed spans units "
    "length rank hash words result score start later given removed_lines turn a.b"
).split()


def generate_text(rng: Random, num_words: int, lang: str = "north") -> str:
    """Generate random text in which a few short words are frequent, as in natural language."""
    syllables = SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 3, 4])))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 10 + [",", "."]) for word in words)


def make_edge_case_documents() -> list[dict]:
    """Build edge cases: nulls in each column, blank and long texts, ties, duplicate ids and rows."""
    rng = Random(0)
    north_text = generate_text(rng, 80)
    south_text = generate_text(rng, 70, "south")
    texts = [
        None,
        "",
        " \t\r\n\n",
        "12 345 !!!",
        "é",
        "🐍 x\u00a0y\x00 <|endoftext|>",
        north_text,
        north_text,
    ]
    texts += [
        generate_text(rng, 170_000),
        "a" * 20_000,
        f"{south_text}\r\n\n{south_text}\n",
        generate_text(rng, 60),
    ]
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    return [
        *rows,
        *[make_document(20, generate_text(rng, 90))] * 3,
        make_document(20, generate_text(rng, 60, "south"), lang="south"),
        make_document(None, generate_text(rng, 75)),
        make_document(None, None, lang=None, source=None),
        make_document(-(2**63), generate_text(rng, 66), lang=None, source=None),
    ]


def make_document(doc_id: int | None, text: str | None, **columns: object) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": "north", "source": "web"} | columns


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def create_corpus_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def write_corpus(folder: Path, rows: Iterable[Mapping], **tables: pa.Table) -> str:
    """Write ``documents`` with conflicting columns, plus ``tables``; return the directory path."""
    documents = pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(
            name, pa.repeat(f"my {name}", len(documents))
        )
    folder.mkdir(exist_ok=True)
    for name, table in {"documents": documents, **tables}.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a and b else 0.0


def find_component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}

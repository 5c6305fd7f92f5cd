"""Fixtures for edge-case, blank and empty corpus directories."""

import os
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.corpora import make_documents, make_edge_case_documents, write_corpus

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


@pytest.fixture(scope="session")
def odd_rows() -> list[dict]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_corpus_dir(
    tmp_path_factory: pytest.TempPathFactory, odd_rows: list[dict]
) -> str:
    doc_ids = [0, 1, 6, 6, 7, 20, 20, None, 99]
    toxic_flags = [1, 0, 0, 1, None, 1, 1, 1, 0]
    labels = pa.table([doc_ids, toxic_flags], schema=LABEL_SCHEMA)
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), odd_rows, labels=labels)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    extra_tables = {
        "labels": LABEL_SCHEMA.empty_table(),
        "embeddings": EMBEDDING_SCHEMA.empty_table(),
    }
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], **extra_tables)


@pytest.fixture(scope="session")
def blank_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = pa.table([[0, 1], [0, 1]], schema=LABEL_SCHEMA)
    return write_corpus(
        tmp_path_factory.mktemp("blank"), make_documents([None, ""]), labels=labels
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])

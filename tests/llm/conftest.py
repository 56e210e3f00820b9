from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.comparing import read_table_rows
from tests.llm.corpora import DOCUMENT_SCHEMA


@pytest.fixture
def documents(make) -> Callable[[dict], DataFrame]:
    """Return a factory that builds a multi-partition documents DataFrame from texts keyed by ID."""
    return lambda texts: make(
        DOCUMENT_SCHEMA,
        *({"doc_id": doc_id, "text": text} for doc_id, text in texts.items())
    ).repartition(3)


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")}


@pytest.fixture(scope="session")
def sample_texts(sample_documents) -> dict[int, str]:
    return {doc_id: row["text"] for doc_id, row in sample_documents.items()}

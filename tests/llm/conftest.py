"""Shared corpus fixtures."""

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import DOCUMENT_SCHEMA, with_conflicting_columns


@pytest.fixture
def corpus(table):
    """Return a factory for two-partition document DataFrames with extra conflicting columns."""
    return lambda rows: with_conflicting_columns(
        table(rows, DOCUMENT_SCHEMA).coalesce(2)
    )


@pytest.fixture(scope="session")
def sample_texts(tiny_folder) -> dict[int, str]:
    """Return the sample texts keyed by document ID, in ascending ID order."""
    documents = pq.read_table(f"{tiny_folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))

"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(floor_dir) -> list[dict]:
    """Return the documents in the standard dataset, sorted by ascending ``doc_id``."""
    return pq.read_table(f"{floor_dir}/documents.parquet").sort_by("doc_id").to_pylist()

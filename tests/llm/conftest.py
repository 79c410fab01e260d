"""Corpus fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(frame):
    """Factory that builds a documents DataFrame from texts (IDs from 0) or (doc_id, text) pairs."""

    def build(rows):
        pairs = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return frame(pairs, "doc_id long, text string")

    return build


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Mapping from doc_id to text for the sample documents."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_texts(medium_data):
    """Return the sample documents as ``(doc_id, text)`` pairs."""
    table = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    return list(zip(table["doc_id"], table["text"], strict=True))

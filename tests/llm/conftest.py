"""Shared data fixtures for the corpus tests."""

import pytest

from tests.helpers import table


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the text of each generated document, keyed by ``doc_id``."""
    return {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}

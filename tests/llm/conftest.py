import tempfile

import pytest

DOC_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def folder(spark):
    """A folder for one test's stored tables."""
    return tempfile.mkdtemp(prefix="llm-test-")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source) tuples."""

    def make(rows, lang="en"):
        full = [(r[0], r[1], lang, r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOC_COLUMNS)

    return make

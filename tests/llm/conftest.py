"""Small tables with awkward rows, shared by the corpus tests."""

from __future__ import annotations

import pytest

from tests.conftest import odd_dir, scratch, sf0001, sf001, spark

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def table(spark):
    """Build a documents table from texts; doc_ids count up from 0."""

    def build(texts, first=0):
        return spark.createDataFrame([(first + i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)], DOCS)

    return build

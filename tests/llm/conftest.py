"""Small document tables with odd rows for the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from texts; languages and sources may be given."""

    def make(texts, lang="en", source="web", first_id=0):
        rows = [(first_id + i, t, lang, source, None if t is None else len(t))
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make

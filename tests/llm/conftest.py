"""Small document tables that the tests build themselves."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from (id, text) pairs."""
    def build(rows, extra: str = ""):
        full = [(i, t, "en", "web", None if t is None else len(t)) for i, t in rows]
        df = spark.createDataFrame(full, DOCUMENTS)
        for name in extra.split():
            df = df.selectExpr("*", f"'own' AS `{name}`")
        return df
    return build

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a small documents table from (doc_id, text) pairs."""
    def build(rows, extra="owner string, copies long"):
        values = [(i, t, "en", "web", len(t or ""), "x", 7) for i, t in rows]
        return spark.createDataFrame(values, f"doc_id long, text string, lang string, source string, n_chars long, {extra}")
    return build

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Made-up documents with the odd cases: null and empty texts, a repeated row, a null id and
    extra columns named like results."""

    def make(texts: list[str | None]):
        rows = [(i, text, 0.5, "x") for i, text in enumerate(texts)]
        return spark.createDataFrame([*rows, rows[0], (None, "a b c d e f", 0.5, "x")], "doc_id long, text string, score double, component_id string")

    return make

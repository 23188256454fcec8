"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) rows, with a further column whose name clashes."""

    def build(rows):
        frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
        return frame.repartition(3)

    return build

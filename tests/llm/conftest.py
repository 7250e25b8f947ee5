"""Builders of small made-up document tables."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """A documents table from (doc_id, text) pairs, with further columns whose names the jobs also use."""

    def build(rows):
        rows = [(i, t, "x", 1, [0]) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, id string, n bigint, component array<int>")

    return build

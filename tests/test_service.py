"""Desk-wide reports on small made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

from courierlens.plans.refresh import REPORT_TABLES, refresh_all, refresh_reconciliation
from courierlens.sources import read_sources
from tests.conftest import data_dir


def test_reconciliation_notices_lost_and_foreign_rows(spark):
    root, target = data_dir("sf0.001"), tempfile.mkdtemp(prefix="courierlens-tables-")
    refresh_all(spark, root, target)
    sources = read_sources(spark, root)
    stored = {name: spark.read.parquet(f"{target}/{name}") for name in REPORT_TABLES}
    assert {r["status"] for r in refresh_reconciliation(sources, stored).collect()} == {"ok"}

    lost = stored["custom_email"].agg({"ticket_id": "min"}).first()[0]
    stored["custom_email"] = stored["custom_email"].where(f"ticket_id <> {lost}")
    sources["issues"] = sources["issues"].limit(0)
    got = {r["table_name"]: r for r in refresh_reconciliation(sources, stored).collect()}
    assert (got["custom_email"]["missing_keys"], got["custom_email"]["unexpected_keys"], got["custom_email"]["status"]) == (1, 0, "differs")
    assert got["custom_issue"]["unexpected_keys"] == got["custom_issue"]["stored_keys"] > 0
    assert all(r["expected_keys"] - r["missing_keys"] == r["stored_keys"] - r["unexpected_keys"] for r in got.values())

"""Every report with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from courierlens.catalog import REPORTS
from tests.conftest import data_dir
from tests.oracle import diff, duck_connection, duck_rows, spark_rows

WITH_SQL = sorted(name for name, report in REPORTS.items() if report.sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    report = REPORTS[name]
    got = spark_rows(report.build(spark, folder))
    want = duck_rows(duck_connection(folder), report.sql)
    assert not diff(got, want, ordered=report.ordered), diff(got, want, ordered=report.ordered)

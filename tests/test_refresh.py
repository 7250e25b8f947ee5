"""The daily refresh replaces every table in full, whatever the target held, and reruns give the same result."""

from __future__ import annotations

import tempfile

from courierlens.plans.refresh import FRESHNESS_REPORT_SQL, REPORT_TABLES, refresh_all
from tests.conftest import data_dir
from tests.oracle import diff, duck_connection, duck_rows, spark_rows


def test_refresh_replaces_foreign_tables_and_reruns_identically(spark):
    root = data_dir("sf0.001")
    target = tempfile.mkdtemp(prefix="courierlens-refresh-", dir="/tmp")
    # A stale table with another schema, as left by an earlier version or a stop part-way through.
    spark.createDataFrame([(1, "stale")], "x int, y string").write.parquet(f"{target}/custom_orders")
    first = spark_rows(refresh_all(spark, root, target))
    assert spark.read.parquet(f"{target}/custom_orders").columns == ["id", "lm_received_date", "record_created_at", "parcel_count"]
    tables = {name: spark_rows(spark.read.parquet(f"{target}/{name}")) for name in REPORT_TABLES}
    second = spark_rows(refresh_all(spark, root, target))
    assert not diff(first, second, ordered=True)
    for name in REPORT_TABLES:
        assert not diff(tables[name], spark_rows(spark.read.parquet(f"{target}/{name}"))), name
    assert not diff(first, duck_rows(duck_connection(root), FRESHNESS_REPORT_SQL), ordered=True)


def test_live_clock_is_read_once(spark):
    from courierlens.plans.common import resolve_as_of

    fixed = resolve_as_of(spark, None)
    assert len(fixed) == 26 and fixed[4] == "-" and fixed[10] == " "
    assert resolve_as_of(spark, "2024-07-01 12:00:00") == "2024-07-01 12:00:00"
    target = tempfile.mkdtemp(prefix="courierlens-refresh-", dir="/tmp")
    rows = refresh_all(spark, data_dir("sf0.001"), target, as_of=None).collect()
    assert len(rows) == 16


def test_lost_table_is_reported(spark):
    import os

    from courierlens.plans.refresh import build_freshness_report, build_refresh_reconciliation, report_tables, write_tables
    from courierlens.session import tables_dir
    from courierlens.sources import read_sources

    root = tempfile.mkdtemp(prefix="courierlens-sources-", dir="/tmp")
    for name in os.listdir(data_dir("sf0.001")):
        os.symlink(f"{data_dir('sf0.001')}/{name}", f"{root}/{name}")
    # A completed refresh whose ticket table is gone.
    left = [name for name in REPORT_TABLES if name != "custom_email"]
    write_tables(report_tables(read_sources(spark, root)), tables_dir(spark, root), only=left)
    states = {row.table_name: row.status for row in build_refresh_reconciliation(spark, root).collect()}
    assert states.pop("custom_email") == "differs" and set(states.values()) == {"ok"}
    assert {row.table_name: row.numbers_of_row for row in build_freshness_report(spark, root).collect()}["custom_email"] == 0

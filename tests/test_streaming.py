"""Stream jobs end with exactly the rows of their batch reports, over several micro-batches and a restart."""

from __future__ import annotations

import tempfile

from courierlens.plans import calls, issues, surveys, tickets
from courierlens.streaming import jobs
from courierlens.sources import read_source, read_table
from tests.oracle import diff, spark_rows
from tests.streams import split_sources


def _state() -> str:
    return tempfile.mkdtemp(prefix="courierlens-state-", dir="/tmp")


def test_issue_state_and_alerts(spark):
    root = split_sources(["issues"], parts=4)
    state = _state()
    got = jobs.stream_issue_state(spark, root, state, max_files_per_trigger=1)
    want = issues.build_issue_current_state(spark, root)
    assert not diff(spark_rows(got), spark_rows(want))
    # A rerun finds nothing new and leaves the same table.
    again = jobs.stream_issue_state(spark, root, state, max_files_per_trigger=1)
    assert not diff(spark_rows(again), spark_rows(want))
    alerts = jobs.stream_sla_breach_alerts(spark, root, state)
    ids = [r["issue_id"] for r in alerts.collect()]
    assert len(ids) == len(set(ids)) and ids
    # A later clock adds alerts and leaves the written ones alone.
    state, written = _state(), lambda: {(r["issue_id"], r["file"]) for r in spark.read.parquet(f"{state}/alerts").selectExpr("issue_id", "input_file_name() AS file").collect()}
    jobs.stream_sla_breach_alerts(spark, root, state, "2023-07-01 12:00:00")
    early = written()
    later = jobs.stream_sla_breach_alerts(spark, root, state)
    assert early < written() and len(written()) == len(ids)
    assert not diff(spark_rows(later), spark_rows(alerts))


def test_reason_streams(spark):
    root = split_sources(["customer_nps", "merchant_nps"], parts=3)
    c = read_source(spark, root, "customer_nps")
    m = read_source(spark, root, "merchant_nps")
    got = jobs.stream_csat_reasons(spark, root, _state(), max_files_per_trigger=1)
    assert not diff(spark_rows(got), spark_rows(surveys.csat_reasons(c, m)))
    got = jobs.stream_nps_reasons(spark, root, _state(), max_files_per_trigger=1)
    assert not diff(spark_rows(got), spark_rows(surveys.nps_reasons(c, m)))


def test_call_streams(spark):
    root = split_sources(["inbound_full"], parts=3)
    got = jobs.stream_agent_activity(spark, root, _state(), max_files_per_trigger=1)
    assert not diff(spark_rows(got), spark_rows(calls.build_agent_activity(spark, root)))
    hourly = jobs.stream_hourly_agent_calls(spark, root, _state(), max_files_per_trigger=1)
    inbound = read_source(spark, root, "inbound_full")
    from pyspark.sql import functions as F
    from courierlens.functions import hour_start

    want = (
        inbound.where(F.col("agent_id").isNotNull() & F.col("call_started_at").isNotNull())
        .groupBy("agent_id", hour_start(F.col("call_started_at")).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("call_rows"), F.count_distinct("call_id").alias("calls"))
        .select("agent_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "call_rows", "calls")
    )
    assert not diff(spark_rows(hourly), spark_rows(want))


def test_classified_ticket_stream(spark):
    root = split_sources(["email", "wrapup"], parts=3)
    got = jobs.stream_classified_tickets(spark, root, _state(), max_files_per_trigger=1)
    assert not diff(spark_rows(got), spark_rows(tickets.build_classified_tickets(spark, root)))


def test_freshness_monitor(spark):
    from pyspark.sql import functions as F

    from courierlens.plans.refresh import build_freshness_report

    names = ["email", "agent_report", "bot", "issues", "customer_nps", "merchant_nps", "inbound_full", "sm_activity", "parcel_orders"]
    from courierlens.sources import SOURCE_NAMES

    root = split_sources(list(SOURCE_NAMES), parts=2)
    got = jobs.stream_freshness_monitor(spark, root, _state(), max_files_per_trigger=1)
    want = build_freshness_report(spark, root).where(F.col("table_name").isin(names[:-1] + ["orders"]))
    assert not diff(spark_rows(got), spark_rows(want))


def test_incremental_refresh_matches_full_rebuild(spark):
    import os
    import shutil

    import pyarrow.parquet as pq

    from courierlens.plans.refresh import REPORT_TABLES, refresh_all
    from courierlens.sources import SOURCE_NAMES
    from courierlens.streaming.refresh import incremental_refresh

    full_root = split_sources(list(SOURCE_NAMES), parts=2)
    # The first run sees only the first part file of every source; the rest arrives before the second run.
    root = tempfile.mkdtemp(prefix="courierlens-arriving-", dir="/tmp")
    for name in SOURCE_NAMES:
        os.makedirs(f"{root}/{name}.parquet")
        shutil.copy(f"{full_root}/{name}.parquet/part-00000.parquet", f"{root}/{name}.parquet/")
    state, target = _state(), _state()
    incremental_refresh(spark, root, target, state)
    for name in SOURCE_NAMES:
        for part in sorted(os.listdir(f"{full_root}/{name}.parquet"))[1:]:
            shutil.copy(f"{full_root}/{name}.parquet/{part}", f"{root}/{name}.parquet/")
    got = incremental_refresh(spark, root, target, state)
    full_target = _state()
    want = refresh_all(spark, root, full_target)
    assert not diff(spark_rows(got), spark_rows(want))
    for name in REPORT_TABLES:
        a = read_table(spark, f"{target}/{name}")
        b = spark.read.parquet(f"{full_target}/{name}")
        assert not diff(spark_rows(a), spark_rows(b)), name
    # A third run with no new files changes nothing.
    again = incremental_refresh(spark, root, target, state)
    assert not diff(spark_rows(again), spark_rows(want))
    for name in REPORT_TABLES:
        b = spark.read.parquet(f"{full_target}/{name}")
        assert not diff(spark_rows(read_table(spark, f"{target}/{name}")), spark_rows(b)), name
    assert pq.read_schema(f"{full_root}/email.parquet/part-00000.parquet").names


def test_incremental_refresh_sees_rewritten_files_and_rests_without_news(spark):
    import os

    import pyarrow.parquet as pq

    from courierlens.plans.refresh import REPORT_TABLES, refresh_all
    from courierlens.sources import SOURCE_NAMES
    from courierlens.streaming.refresh import incremental_refresh

    root = split_sources(list(SOURCE_NAMES), parts=1)
    calls_file = f"{root}/inbound_full.parquet/part-00000.parquet"
    all_calls = pq.read_table(calls_file)
    pq.write_table(all_calls.slice(0, all_calls.num_rows // 2), calls_file)
    state, target, full_target = _state(), _state(), _state()
    written = lambda: {t: max(os.stat(f"{at}/{f}").st_mtime_ns for at, _, files in os.walk(f"{target}/{t}") for f in files) for t in REPORT_TABLES}
    incremental_refresh(spark, root, target, state)
    first = written()
    incremental_refresh(spark, root, target, state)
    assert written() == first
    # An earlier clock, so that issues of several months change their SLA status.
    incremental_refresh(spark, root, target, state, "2024-01-03 12:00:00")
    assert {t for t, at in written().items() if at != first[t]} == {"agent_summary", "custom_issue"}

    pq.write_table(all_calls, calls_file)
    incremental_refresh(spark, root, target, state)
    refresh_all(spark, root, full_target)
    for name in REPORT_TABLES:
        got, want = (read_table(spark, f"{folder}/{name}") for folder in (target, full_target))
        assert not diff(spark_rows(got), spark_rows(want)), name


def test_incremental_refresh_merges_days_and_restores_replaced_tables(spark):
    import os

    import pyarrow.parquet as pq

    from courierlens.plans.refresh import REPORT_TABLES, refresh_all
    from courierlens.sources import SOURCE_NAMES
    from courierlens.streaming.refresh import incremental_refresh

    root = split_sources(list(SOURCE_NAMES), parts=1)
    issues_file = f"{root}/issues.parquet/part-00000.parquet"
    state, target, full_target = _state(), _state(), _state()
    incremental_refresh(spark, root, target, state)
    files = lambda: {os.path.join(at, f) for t in REPORT_TABLES for at, _, names in os.walk(f"{target}/{t}") for f in names if f.endswith(".parquet")}
    before = files()
    # One issue more: an earlier row under a new id.
    row = pq.read_table(issues_file).slice(0, 1)
    at = row.schema.get_field_index("issue_id")
    pq.write_table(row.set_column(at, row.schema.field(at), [[10**15]]), f"{root}/issues.parquet/part-00001.parquet")
    incremental_refresh(spark, root, target, state)
    changed = {os.path.relpath(os.path.dirname(f), target) for f in files() - before}
    day = row["issue_created_at"][0].as_py().date()
    assert changed == {f"custom_issue/stored_day={day}", "custom_orders", "agent_summary"}

    refresh_all(spark, root, target, "2024-09-01 12:00:00")
    incremental_refresh(spark, root, target, state)
    refresh_all(spark, root, full_target)
    for name in REPORT_TABLES:
        got, want = (read_table(spark, f"{folder}/{name}") for folder in (target, full_target))
        assert not diff(spark_rows(got), spark_rows(want)), name


def test_reason_stream_restart_emits_each_row_once(spark):
    import os
    import shutil

    full = split_sources(["customer_nps", "merchant_nps"], parts=3)
    root = tempfile.mkdtemp(prefix="courierlens-arriving-", dir="/tmp")
    for name in ("customer_nps", "merchant_nps"):
        os.makedirs(f"{root}/{name}.parquet")
        shutil.copy(f"{full}/{name}.parquet/part-00000.parquet", f"{root}/{name}.parquet/")
    state = _state()
    jobs.stream_csat_reasons(spark, root, state, max_files_per_trigger=1)
    for name in ("customer_nps", "merchant_nps"):
        for part in sorted(os.listdir(f"{full}/{name}.parquet"))[1:]:
            shutil.copy(f"{full}/{name}.parquet/{part}", f"{root}/{name}.parquet/")
    got = spark_rows(jobs.stream_csat_reasons(spark, root, state, max_files_per_trigger=1))
    c, m = read_source(spark, root, "customer_nps"), read_source(spark, root, "merchant_nps")
    assert len(got) == len(set(got))
    assert not diff(got, spark_rows(surveys.csat_reasons(c, m)))

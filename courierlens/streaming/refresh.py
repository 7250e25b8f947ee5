"""Incremental daily refresh: process only source files added since the last run, leave the full-rebuild tables.

Each reporting table is kept by a stream whose checkpoint records the source
files already processed; a run drains every stream once (available-now
trigger) and then writes the seven tables.  Parts that depend on the clock
(agent inactivity, open-issue SLA) are finished at write time with the run's
``as_of``, so a new clock is honoured without reprocessing old rows.

A write merges: of the tables that grow by the day, only days whose rows changed
are rewritten.  Each run also notes the files of the stored tables, so that the
next one restores a table that something else has replaced.

Streams never open a file a second time.  Each run therefore notes the path,
length and modification time of every source file; when a known file changed or
went away, the streams start again from nothing in a new folder.  A run without
any change writes no table, and a new clock alone rewrites only the tables that
depend on it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from courierlens.plans.calls import finish_agent_activity
from courierlens.plans.issues import enriched_issues
from courierlens.plans.orders import SNAPSHOT_COLUMNS
from courierlens.plans.common import resolve_as_of
from courierlens.plans.quality import source_schema_check
from courierlens.plans.refresh import REPORT_TABLES, freshness_report, write_tables
from courierlens.plans.surveys import CUSTOMER, MERCHANT, response_rows
from courierlens.rules import DEFAULT_AS_OF
from courierlens.session import tables_dir
from courierlens.sources import read_source, read_sources, read_table, schema_of, table_exists
from courierlens.sources.tables import STORED_DAY, source_path
from courierlens.streaming.jobs import (
    run_agent_stream,
    run_ticket_stream,
    stream_csat_reasons,
    stream_nps_reasons,
)
from courierlens.streaming.tables import ChangeLog, run_to_end, stream_source


# Tables whose rows depend on the clock.
CLOCKED_TABLES = ("agent_summary", "custom_issue")
STREAMED_SOURCES = ("parcel_orders", "email", "wrapup", "customer_nps", "merchant_nps", "inbound_full", "issues")
LOOKUP_SOURCES = ("zone_info", "category_wise_issue_escalations")
_RUNS = "run INT, streams INT, finished BOOLEAN, files STRING, as_of STRING, target STRING"


@dataclass(frozen=True)
class Run:
    """One refresh: its number, the folder number of its streams, its listing of source files, and its clock and target."""

    number: int
    streams: int
    files: str
    as_of: str
    target: str

    def note(self, spark: SparkSession, state_dir: str, finished: bool) -> None:
        row = (self.number, self.streams, finished, self.files, self.as_of, self.target)
        spark.createDataFrame([row], _RUNS).coalesce(1).write.mode("append").parquet(f"{state_dir}/runs")


def _source_files(spark: SparkSession, root: str, names: tuple[str, ...], streamed: bool) -> DataFrame:
    """Path, length and modification time of each file of the named sources; no file is opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([source_path(root, name) for name in names])
    return found.select(F.lit(streamed).alias("streamed"), "path", "length", "modificationTime")


def _table_files(spark: SparkSession, target: str) -> DataFrame:
    """Table, path and modification time of each file of the stored tables."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([f"{target}/{name}" for name in REPORT_TABLES])
    name = F.regexp_extract("path", rf"/({'|'.join(REPORT_TABLES)})/({STORED_DAY}=[^/]*/)?[^/]*$", 1)
    return found.select(name.alias("table"), "path", "modificationTime")


def _begin_run(spark: SparkSession, root: str, target: str, state_dir: str, as_of: str) -> tuple[Run, tuple[str, ...]]:
    """Note the source files as they are now; return the run and the tables that it has to write."""
    files = f"{state_dir}/files/{uuid4().hex}"
    _source_files(spark, root, STREAMED_SOURCES, True).unionByName(_source_files(spark, root, LOOKUP_SOURCES, False)).write.parquet(files)
    number, streams, stale = 0, 0, REPORT_TABLES
    if table_exists(spark, f"{state_dir}/runs"):
        last = spark.read.schema(_RUNS).parquet(f"{state_dir}/runs").orderBy(F.desc("run"), F.desc("finished")).first()
        now, before = spark.read.parquet(files), spark.read.parquet(last["files"])
        gone = before.exceptAll(now)  # changed files too
        number, streams = last["run"] + 1, last["streams"] + (not gone.where("streamed").isEmpty())
        noted = f"{last['files']}-tables"
        known = last["finished"] and last["target"] == target and table_exists(spark, noted)
        written = known and all(table_exists(spark, f"{target}/{t}") for t in REPORT_TABLES)
        if written and gone.isEmpty() and now.exceptAll(before).isEmpty():
            stored, left = _table_files(spark, target), spark.read.parquet(noted)
            touched = stored.exceptAll(left).unionByName(left.exceptAll(stored)).select("table").distinct()
            replaced = {row["table"] for row in touched.collect()}
            stale = tuple(t for t in REPORT_TABLES if t in replaced or (t in CLOCKED_TABLES and last["as_of"] != as_of))
    run = Run(number, streams, files, as_of, target)
    run.note(spark, state_dir, finished=False)
    return run, stale


def _latest_snapshots(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Per received date, the snapshot with the highest id, kept in the state store; changed dates are logged."""
    schema = StructType([schema_of("parcel_orders")[c] for c in SNAPSHOT_COLUMNS])
    log = ChangeLog(f"{state_dir}/custom_orders", schema, ["lm_received_date"])
    latest = (
        stream_source(spark, root, "parcel_orders")
        .groupBy("lm_received_date")
        .agg(F.max(F.struct("id", "record_created_at", "parcel_count")).alias("_s"))
        .select("_s.id", "lm_received_date", "_s.record_created_at", "_s.parcel_count")
    )
    run_to_end(latest.writeStream.outputMode("update").foreachBatch(log.write), f"{state_dir}/checkpoints/custom_orders")
    log.compact(spark)
    return log.read(spark)


def _appended(spark: SparkSession, stream: DataFrame, state_dir: str, name: str) -> DataFrame:
    out = f"{state_dir}/{name}"
    run_to_end(stream.writeStream.format("parquet").option("path", out).outputMode("append"), f"{state_dir}/checkpoints/{name}")
    return spark.read.parquet(out)


def _drained_tables(spark: SparkSession, root: str, state_dir: str, as_of: str, parallel: int) -> dict[str, DataFrame]:
    """Drain all streams once and return the seven tables as lazy frames over their stored state.

    The streams are independent, so they are drained concurrently.
    """
    responses = response_rows(stream_source(spark, root, "customer_nps"), CUSTOMER).unionByName(
        response_rows(stream_source(spark, root, "merchant_nps"), MERCHANT)
    )
    drains = {
        "custom_orders": lambda: _latest_snapshots(spark, root, state_dir),
        "custom_email": lambda: run_ticket_stream(spark, root, state_dir).classified(spark),
        "csat_response_temp": lambda: stream_csat_reasons(spark, root, state_dir),
        "nps_response_temp": lambda: stream_nps_reasons(spark, root, state_dir),
        "nps_temp": lambda: _appended(spark, responses, state_dir, "nps_temp"),
        "agent_calls": lambda: run_agent_stream(spark, root, state_dir).read(spark),
        # Raw issue rows are appended without streaming state; the enrichment de-duplicates when it writes.
        "issue_rows": lambda: _appended(spark, stream_source(spark, root, "issues"), state_dir, "issue_rows"),
    }
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(drain) for name, drain in drains.items()}
    state = {name: future.result() for name, future in futures.items()}

    per_agent = state.pop("agent_calls").groupBy("agent_id", "agent_name").agg(
        F.min("first_call").alias("first_working_date"),
        F.max("last_call").alias("last_working_date"),
        F.count_distinct("call_date").alias("active_days"),
        F.count_distinct("call_id").alias("call_received"),
    )
    issue_rows = state.pop("issue_rows")
    return {
        **state,
        "agent_summary": finish_agent_activity(per_agent, as_of),
        "custom_issue": enriched_issues(
            issue_rows, read_source(spark, root, "zone_info"), read_source(spark, root, "category_wise_issue_escalations"), as_of
        ),
    }


def incremental_refresh(
    spark: SparkSession, root: str, target: str, state_dir: str, as_of: str | None = DEFAULT_AS_OF, parallel: int = 4
) -> DataFrame:
    """Bring the seven reporting tables under ``target`` up to date and return the freshness report.

    Source files may be added or rewritten between runs; the tables always equal a full rebuild.
    A source that differs from its declared schema stops the run before any file is processed.
    """
    source_schema_check(spark, root)
    as_of, target = resolve_as_of(spark, as_of), target.rstrip("/")
    run, stale = _begin_run(spark, root, target, state_dir, as_of)
    if stale:
        tables = _drained_tables(spark, root, f"{state_dir}/streams-{run.streams}", as_of, parallel)
        write_tables(tables, target, only=stale, merge=True)
    _table_files(spark, target).write.parquet(f"{run.files}-tables")
    run.note(spark, state_dir, finished=True)
    written = {name: read_table(spark, f"{target}/{name}") for name in REPORT_TABLES}
    return freshness_report({**read_sources(spark, root), **written})


def build_incremental_refresh(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the tables folder of ``root``, keeping stream state beside it so later runs only read new files."""
    tables = tables_dir(spark, root)
    return incremental_refresh(spark, root, tables, f"{tables}/_incremental_state", as_of)

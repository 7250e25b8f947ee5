"""Structured Streaming jobs.

Every job reads its sources as file streams, keeps exactly-once progress in a
checkpoint folder and stores its state where a restart finds it again:

* stateful aggregates and de-duplication live in Spark's state store;
* keyed tables are change logs (:class:`~courierlens.streaming.tables.ChangeLog`):
  each micro-batch writes only the keys it changed into a folder named by its
  batch id, so a replayed batch rewrites the same folder;
* append-only outputs use the file sink, whose commit log drops replays.

Results that depend on the report clock (``as_of``) or need exact distinct
counts are finished by a small batch step when the table is read: the stream
keeps exact partial aggregates keyed by the distinct value, so nothing late is
ever dropped and no count is approximate.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from courierlens.functions import is_digits, parse_id
from courierlens.operators import union_all
from courierlens.plans.calls import counted_call, finish_agent_activity
from courierlens.plans.common import as_of_literal
from courierlens.plans.issues import ISSUE_COLUMNS
from courierlens.plans.refresh import FRESHNESS_ROWS, REPORT_TABLES
from courierlens.plans.surveys import (
    CSAT_REASON_COLUMNS,
    CUSTOMER,
    MERCHANT,
    NPS_REASON_COLUMNS,
    csat_reason_rows,
    nps_reason_rows,
)
from courierlens.plans.tickets import classified_tickets
from courierlens.rules import AGENT_RULES, DEFAULT_AS_OF, ISSUE_RULES, WRAPUP_RULES
from courierlens.session import tables_dir
from courierlens.sources import read_table, replace_table, schema_of, table_exists
from courierlens.streaming.tables import AppendLog, ChangeLog, run_to_end, stream_source

# ---------------------------------------------------------------------------------------------------------------
# Issue status stream: current state and SLA alerts.

ISSUE_STATE_SCHEMA = StructType(schema_of("issues").fields + [StructField("resolved_late", BooleanType())])


def _issue_log(state_dir: str) -> ChangeLog:
    return ChangeLog(f"{state_dir}/current_issues", ISSUE_STATE_SCHEMA, ["issue_id"])


def run_issue_stream(spark: SparkSession, root: str, state_dir: str, max_files_per_trigger: int | None = None) -> ChangeLog:
    """Keep, per issue, its latest row and whether any row showed a resolution 48 or more hours late.

    The state store holds one entry per issue: the greatest row by update time
    (ties fall to the full row, so arrival order never matters) and a
    late-resolution flag.  Each micro-batch emits only the issues it changed,
    which are appended to the change log.
    """
    rest = [c for c in ISSUE_COLUMNS if c not in ("issue_id", "last_status_updated_at")]
    hours = F.timestamp_diff("HOUR", F.col("issue_created_at"), F.col("resolution_date"))
    state = stream_source(spark, root, "issues", max_files_per_trigger).groupBy("issue_id").agg(
        F.max(F.struct("last_status_updated_at", *rest)).alias("_latest"),
        F.max(F.coalesce(hours >= ISSUE_RULES.sla_hours, F.lit(False))).alias("resolved_late"),
    )
    changes = state.select(*[F.col(c) if c == "issue_id" else F.col(f"_latest.{c}") for c in ISSUE_COLUMNS], "resolved_late")
    log = _issue_log(state_dir)
    run_to_end(changes.writeStream.outputMode("update").foreachBatch(log.write), f"{state_dir}/checkpoints/issues")
    log.compact(spark)
    return log


def stream_issue_state(spark: SparkSession, root: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current issue table after the issue stream has been merged."""
    return run_issue_stream(spark, root, state_dir, max_files_per_trigger).read(spark).select(*ISSUE_COLUMNS)


def build_stream_issue_state(spark: SparkSession, root: str) -> DataFrame:
    return stream_issue_state(spark, root, f"{tables_dir(spark, root)}/_stream-issue-state")


def _breach_at() -> Column:
    return F.col("issue_created_at") + F.expr(f"INTERVAL {ISSUE_RULES.sla_hours} HOURS")


def sla_alerts(state: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """One alert per issue open for 48 hours as of ``as_of``, or ever resolved 48 or more hours late."""
    clock = as_of_literal(as_of)
    open_too_long = F.col("resolution_date").isNull() & (clock >= _breach_at())
    return state.where(open_too_long | F.col("resolved_late")).select(
        "issue_id", "issue_created_at", _breach_at().alias("breach_at"), "resolved_late"
    )


def stream_sla_breach_alerts(
    spark: SparkSession, root: str, state_dir: str, as_of: str | None = DEFAULT_AS_OF, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge the issue stream, append an alert for each issue that has none yet, and return all alerts.

    An alert is written once and never changed; the result joins it to the
    issue's present state, so a resolution that arrives later shows.
    """
    state = run_issue_stream(spark, root, state_dir, max_files_per_trigger).read(spark)
    path = f"{state_dir}/alerts"
    due = sla_alerts(state, as_of)
    if table_exists(spark, path):
        due = due.join(read_table(spark, path), "issue_id", "left_anti")
    due.write.mode("append").parquet(path)
    return state.join(read_table(spark, path).select("issue_id"), "issue_id", "left_semi").select(
        "issue_id", "issue_created_at", _breach_at().alias("breach_at"), "resolved_late"
    )


def build_stream_sla_breach_alerts(spark: SparkSession, root: str) -> DataFrame:
    return stream_sla_breach_alerts(spark, root, f"{tables_dir(spark, root)}/_stream-sla-alerts")


# ---------------------------------------------------------------------------------------------------------------
# Survey reason streams: streaming de-duplication into a file sink.


def _reason_stream(spark, root, state_dir, max_files_per_trigger, to_rows, columns, name) -> DataFrame:
    customers = stream_source(spark, root, "customer_nps", max_files_per_trigger)
    merchants = stream_source(spark, root, "merchant_nps", max_files_per_trigger)
    rows = to_rows(customers, CUSTOMER).unionByName(to_rows(merchants, MERCHANT)).select(*columns)
    out = f"{state_dir}/{name}"
    writer = rows.dropDuplicates().writeStream.format("parquet").option("path", out).outputMode("append")
    run_to_end(writer, f"{state_dir}/checkpoints/{name}")
    return spark.read.parquet(out)


def stream_csat_reasons(spark: SparkSession, root: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Satisfaction reasons emitted as responses arrive; an equal row is emitted once overall."""
    return _reason_stream(spark, root, state_dir, max_files_per_trigger, csat_reason_rows, CSAT_REASON_COLUMNS, "csat_response_temp")


def build_stream_csat_reasons(spark: SparkSession, root: str) -> DataFrame:
    return stream_csat_reasons(spark, root, f"{tables_dir(spark, root)}/_stream-csat-reasons")


def stream_nps_reasons(spark: SparkSession, root: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """NPS reasons with bands emitted as responses arrive; an equal row is emitted once overall."""
    return _reason_stream(spark, root, state_dir, max_files_per_trigger, nps_reason_rows, NPS_REASON_COLUMNS, "nps_response_temp")


def build_stream_nps_reasons(spark: SparkSession, root: str) -> DataFrame:
    return stream_nps_reasons(spark, root, f"{tables_dir(spark, root)}/_stream-nps-reasons")


# ---------------------------------------------------------------------------------------------------------------
# Call streams: exact partial aggregates keyed by the distinct values, finished at read time.

AGENT_PARTIAL_SCHEMA = StructType(
    [
        StructField("agent_id", StringType()),
        StructField("agent_name", StringType()),
        StructField("call_date", StringType()),
        StructField("call_id", StringType()),
        StructField("first_call", TimestampNTZType()),
        StructField("last_call", TimestampNTZType()),
    ]
)
AGENT_KEYS = ["agent_id", "agent_name", "call_date", "call_id"]


def run_agent_stream(spark: SparkSession, root: str, state_dir: str, max_files_per_trigger: int | None = None) -> ChangeLog:
    """Per (agent, name, call date, call id): first and last call time, kept in the state store; changes are logged."""
    table = ChangeLog(f"{state_dir}/agent_calls", AGENT_PARTIAL_SCHEMA, AGENT_KEYS)
    calls = stream_source(spark, root, "inbound_full", max_files_per_trigger).where(counted_call(AGENT_RULES))
    partial = calls.groupBy(
        "agent_id", "agent_name", F.to_date("call_started_at").cast("string").alias("call_date"), "call_id"
    ).agg(F.min("call_started_at").alias("first_call"), F.max("call_started_at").alias("last_call"))

    run_to_end(partial.writeStream.outputMode("update").foreachBatch(table.write), f"{state_dir}/checkpoints/agent_calls")
    table.compact(spark)
    return table


def stream_agent_activity(
    spark: SparkSession, root: str, state_dir: str, as_of: str | None = DEFAULT_AS_OF, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Agent activity maintained from the call stream; identical to the batch report over the same calls."""
    partials = run_agent_stream(spark, root, state_dir, max_files_per_trigger).read(spark)
    per_agent = partials.groupBy("agent_id", "agent_name").agg(
        F.min("first_call").alias("first_working_date"),
        F.max("last_call").alias("last_working_date"),
        F.count_distinct("call_date").alias("active_days"),
        F.count_distinct("call_id").alias("call_received"),
    )
    return finish_agent_activity(per_agent, as_of)


def build_stream_agent_activity(spark: SparkSession, root: str) -> DataFrame:
    return stream_agent_activity(spark, root, f"{tables_dir(spark, root)}/_stream-agent-activity")


HOURLY_PARTIAL_SCHEMA = StructType(
    [
        StructField("agent_id", StringType()),
        StructField("window_start", TimestampNTZType()),
        StructField("call_id", StringType()),
        StructField("call_rows", LongType()),
    ]
)


def stream_hourly_agent_calls(spark: SparkSession, root: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tumbling clock-hour windows of calls per agent; late rows update their window, none is dropped."""
    table = ChangeLog(f"{state_dir}/hourly_calls", HOURLY_PARTIAL_SCHEMA, ["agent_id", "window_start", "call_id"])
    calls = stream_source(spark, root, "inbound_full", max_files_per_trigger).where(
        F.col("agent_id").isNotNull() & F.col("call_started_at").isNotNull()
    )
    partial = (
        calls.groupBy("agent_id", F.window("call_started_at", "1 hour").alias("_w"), "call_id")
        .agg(F.count(F.lit(1)).alias("call_rows"))
        .select("agent_id", F.col("_w.start").cast("timestamp_ntz").alias("window_start"), "call_id", "call_rows")
    )

    run_to_end(partial.writeStream.outputMode("update").foreachBatch(table.write), f"{state_dir}/checkpoints/hourly_calls")
    table.compact(spark)
    return (
        table.read(spark)
        .groupBy("agent_id", "window_start")
        .agg(F.sum("call_rows").cast("bigint").alias("call_rows"), F.count_distinct("call_id").alias("calls"))
        .select("agent_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "call_rows", "calls")
    )


def build_stream_hourly_agent_calls(spark: SparkSession, root: str) -> DataFrame:
    return stream_hourly_agent_calls(spark, root, f"{tables_dir(spark, root)}/_stream-hourly-calls")


# ---------------------------------------------------------------------------------------------------------------
# Freshness of the streamed sources.

FRESHNESS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("data_started_from", TimestampNTZType()),
        StructField("last_update_at", TimestampNTZType()),
        StructField("numbers_of_row", LongType()),
    ]
)
# The source rows of the freshness report (the reporting tables are not streamed).
STREAMED_FRESHNESS = tuple(row for row in FRESHNESS_ROWS if row[1] not in REPORT_TABLES)


def stream_freshness_monitor(spark: SparkSession, root: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running first time, last time and row count of each streamed source."""
    table = ChangeLog(f"{state_dir}/freshness", FRESHNESS_SCHEMA, ["table_name"])
    times = union_all(
        [
            stream_source(spark, root, src, max_files_per_trigger).select(F.lit(name).alias("table_name"), F.col(col).alias("_t"))
            for name, src, col in STREAMED_FRESHNESS
        ]
    )
    running = times.groupBy("table_name").agg(
        F.min("_t").alias("data_started_from"), F.max("_t").alias("last_update_at"), F.count(F.lit(1)).alias("numbers_of_row")
    )

    run_to_end(running.writeStream.outputMode("update").foreachBatch(table.write), f"{state_dir}/checkpoints/freshness")
    table.compact(spark)
    names = spark.createDataFrame([(name,) for name, _, _ in STREAMED_FRESHNESS], "table_name string")
    return names.join(table.read(spark), "table_name", "left").select(
        "table_name", "data_started_from", "last_update_at", F.coalesce(F.col("numbers_of_row"), F.lit(0)).cast("bigint").alias("numbers_of_row")
    )


def build_stream_freshness_monitor(spark: SparkSession, root: str) -> DataFrame:
    return stream_freshness_monitor(spark, root, f"{tables_dir(spark, root)}/_stream-freshness")


# ---------------------------------------------------------------------------------------------------------------
# Classified tickets from the ticket and wrap-up streams.

FIRST_WRAPUP_SCHEMA = StructType(
    [
        StructField("identifier", StringType()),
        StructField("ticket_id", LongType()),
        StructField("date", TimestampNTZType()),
        StructField("sr_reason", StringType()),
        StructField("type", StringType()),
        StructField("sub_type", StringType()),
    ]
)


class TicketState:
    """Logs kept by the ticket streams: every ticket row, and the first eligible wrap-up per identifier."""

    def __init__(self, state_dir: str):
        self.tickets = AppendLog(f"{state_dir}/tickets", schema_of("email"))
        self.first_wrapups = ChangeLog(f"{state_dir}/first_wrapups", FIRST_WRAPUP_SCHEMA, ["identifier"])

    def classified(self, spark: SparkSession) -> DataFrame:
        """The classified ticket table over everything logged so far (lazy)."""
        return classified_tickets(self.tickets.read(spark), self.first_wrapups.read(spark))


def _email_wrapup() -> Column:
    """Wrap-ups that may classify a ticket."""
    return (
        (F.col("date") >= F.lit(WRAPUP_RULES.not_before).cast("timestamp_ntz"))
        & (F.lower(F.col("source")) == WRAPUP_RULES.email_source)
        & is_digits(F.col("identifier"))
    )


def run_ticket_stream(spark: SparkSession, root: str, state_dir: str, max_files_per_trigger: int | None = None) -> TicketState:
    """Drain the ticket and wrap-up streams into their logs.

    Ticket rows are appended per micro-batch.  The earliest eligible wrap-up of
    each identifier is a state-store aggregate (the minimum of (date, reason,
    type, subtype), the same tie-break as the batch job), and each micro-batch
    logs only the identifiers whose first wrap-up changed.  A wrap-up may come
    before or after its ticket, and an earlier one after a later one: nothing
    is dropped, and no micro-batch reads back what earlier ones wrote.
    """
    state = TicketState(state_dir)
    firsts = (
        stream_source(spark, root, "wrapup", max_files_per_trigger)
        .where(_email_wrapup())
        .groupBy("identifier")
        .agg(F.min(F.struct("date", "sr_reason", "type", "sub_type")).alias("_first"))
        .select("identifier", parse_id(F.col("identifier")).alias("ticket_id"), "_first.*")
    )
    tickets = stream_source(spark, root, "email", max_files_per_trigger)
    writers = [
        (tickets.writeStream.foreachBatch(state.tickets.write), f"{state_dir}/checkpoints/tickets"),
        (firsts.writeStream.outputMode("update").foreachBatch(state.first_wrapups.write), f"{state_dir}/checkpoints/first_wrapups"),
    ]
    with ThreadPoolExecutor(max_workers=2) as pool:  # the two streams are independent
        for future in [pool.submit(run_to_end, writer, checkpoint) for writer, checkpoint in writers]:
            future.result()
    state.tickets.compact(spark)
    state.first_wrapups.compact(spark)
    return state


def stream_classified_tickets(spark: SparkSession, root: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the ticket streams, then replace the ``custom_email`` table from the logs and return it."""
    state = run_ticket_stream(spark, root, state_dir, max_files_per_trigger)
    path = f"{state_dir}/custom_email"
    replace_table(state.classified(spark), path)
    return read_table(spark, path)


def build_stream_classified_tickets(spark: SparkSession, root: str) -> DataFrame:
    return stream_classified_tickets(spark, root, f"{tables_dir(spark, root)}/_stream-classified-tickets")


# ---------------------------------------------------------------------------------------------------------------
# Tickets that nobody classified in time.

WRAPUP_HOURS = 48
TICKET_WRAPUP_SCHEMA = StructType(
    [
        StructField("ticket_id", LongType()),
        StructField("created_time", TimestampNTZType()),
        StructField("agent", StringType()),
        StructField("first_wrapup", TimestampNTZType()),
    ]
)


def stream_tickets_without_wrapup(
    spark: SparkSession, root: str, state_dir: str, as_of: str | None = DEFAULT_AS_OF, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Tickets, old enough as of ``as_of``, without an e-mail wrap-up up to 48 hours after their creation.

    If any wrap-up is in time, the earliest is.  So both streams meet in one
    aggregate that keeps each ticket and the time of its earliest wrap-up, whichever
    comes first and however late; no watermark drops a row.  Tickets from before
    wrap-ups counted are left out.
    """
    table = ChangeLog(f"{state_dir}/ticket_wrapups", TICKET_WRAPUP_SCHEMA, ["ticket_id"])
    tickets = stream_source(spark, root, "email", max_files_per_trigger).select("ticket_id", F.struct("created_time", "agent").alias("ticket"))
    wrapups = stream_source(spark, root, "wrapup", max_files_per_trigger).where(_email_wrapup()).select(parse_id(F.col("identifier")).alias("ticket_id"), "date")
    both = tickets.unionByName(wrapups, allowMissingColumns=True).where(F.col("ticket_id").isNotNull())
    state = both.groupBy("ticket_id").agg(F.max("ticket").alias("ticket"), F.min("date").alias("first_wrapup")).select("ticket_id", "ticket.*", "first_wrapup")
    run_to_end(state.writeStream.outputMode("update").foreachBatch(table.write), f"{state_dir}/checkpoints/ticket_wrapups")
    table.compact(spark)

    due = F.col("created_time") + F.expr(f"INTERVAL {WRAPUP_HOURS} HOURS")
    counted = (F.col("created_time") >= F.lit(WRAPUP_RULES.not_before).cast("timestamp_ntz")) & (due <= as_of_literal(as_of))
    missed = F.col("first_wrapup").isNull() | (F.col("first_wrapup") > due)
    return table.read(spark).where(counted & missed).select("ticket_id", "created_time", "agent")


def build_stream_tickets_without_wrapup(spark: SparkSession, root: str) -> DataFrame:
    return stream_tickets_without_wrapup(spark, root, f"{tables_dir(spark, root)}/_stream-tickets-without-wrapup")


# DuckDB statements of the final results of the streams above that have no batch twin.

STREAM_HOURLY_AGENT_CALLS_SQL = """
SELECT agent_id, date_trunc('hour', call_started_at) AS window_start,
       date_trunc('hour', call_started_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS call_rows, count(DISTINCT call_id) AS calls
FROM inbound_full WHERE agent_id IS NOT NULL AND call_started_at IS NOT NULL
GROUP BY 1, 2
"""

STREAM_TICKETS_WITHOUT_WRAPUP_SQL = f"""
SELECT DISTINCT ticket_id, created_time, agent FROM email
WHERE created_time BETWEEN TIMESTAMP '2022-09-18 00:00:00' AND TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 48 HOUR
  AND NOT EXISTS (
    SELECT 1 FROM wrapup w
    WHERE w.date >= TIMESTAMP '2022-09-18 00:00:00' AND lower(w.source) = 'email' AND regexp_full_match(w.identifier, '[0-9]+')
      AND TRY_CAST(w.identifier AS BIGINT) = email.ticket_id AND w.date <= email.created_time + INTERVAL 48 HOUR)
"""

STREAM_SLA_BREACH_ALERTS_SQL = f"""
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY last_status_updated_at DESC) AS rn
                   FROM issues) r WHERE rn = 1
), late AS (
    SELECT DISTINCT issue_id FROM issues WHERE date_sub('hour', issue_created_at, resolution_date) >= 48
)
SELECT cur.issue_id, cur.issue_created_at, cur.issue_created_at + INTERVAL 48 HOUR AS breach_at,
       late.issue_id IS NOT NULL AS resolved_late
FROM cur LEFT JOIN late USING (issue_id)
WHERE late.issue_id IS NOT NULL
   OR (cur.resolution_date IS NULL AND TIMESTAMP '{DEFAULT_AS_OF}' >= cur.issue_created_at + INTERVAL 48 HOUR)
"""

STREAM_FRESHNESS_MONITOR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, min({col}) AS data_started_from, max({col}) AS last_update_at, "
    f"count(*) AS numbers_of_row FROM {table}"
    for name, table, col in STREAMED_FRESHNESS
)

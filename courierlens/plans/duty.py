"""Agents on duty: staffing by the hour from login records, and calls that no login record covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlens.functions import hour_start, seconds_between
from courierlens.sources import read_source


def login_spans(agent_report: DataFrame) -> DataFrame:
    """``agent_id, first, last`` of every stretch in which an agent was logged in; overlapping login records are merged.

    A record without a logout lasts to the midnight after its login.  Records
    without a login time, or that end no later than they begin, have no span.
    """
    midnight = F.date_add(F.to_date("first_login_time"), 1).cast("timestamp_ntz")
    spans = agent_report.select("agent_id", F.col("first_login_time").alias("first"), F.coalesce("last_logout_time", midnight).alias("last"))
    spans = spans.where(F.col("last") > F.col("first")).distinct()
    by_start = Window.partitionBy("agent_id").orderBy("first", "last")
    reached = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("_new", (reached.isNull() | (F.col("first") > reached)).cast("int"))
    return (
        starts.withColumn("_span", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("agent_id", "_span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_span")
    )


def _by_hour(spans: DataFrame) -> DataFrame:
    """Cut spans at full hours: ``agent_id, hour_start, first, last``."""
    hours = F.explode(F.sequence(hour_start(F.col("first")), hour_start(F.col("last")), F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    return spans.select("agent_id", "first", "last", hours).select(
        "agent_id", "hour_start", F.greatest("first", "hour_start").alias("first"), F.least("last", F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("last")
    ).where(F.col("last") > F.col("first"))


def agents_on_duty(agent_report: DataFrame) -> DataFrame:
    """Most agents on duty at once, and the hours they worked, for every clock hour in which anyone is.

    Logins and logouts of an hour are swept in order of time; those of one
    moment count together, as a span includes its start and not its end.
    """
    pieces = _by_hour(login_spans(agent_report))
    worked = seconds_between(F.col("first"), F.col("last")) / 3600
    steps = F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("step"), worked.alias("hours")), F.struct(F.col("last").alias("at"), F.lit(-1).alias("step"), F.lit(0.0).alias("hours"))))
    moments = pieces.select("hour_start", steps.alias("s")).groupBy("hour_start", "s.at").agg(F.sum("s.step").alias("step"), F.sum("s.hours").alias("hours"))
    on_duty = F.sum("step").over(Window.partitionBy("hour_start").orderBy("at"))
    return moments.withColumn("agents", on_duty).groupBy("hour_start").agg(F.max("agents").alias("peak_agents"), F.sum("hours").alias("agent_hours"))


def build_agents_on_duty(spark: SparkSession, root: str) -> DataFrame:
    return agents_on_duty(read_source(spark, root, "agent_report"))


_SPANS_SQL = """
SELECT DISTINCT agent_id, first_login_time AS s, COALESCE(last_logout_time, CAST(CAST(first_login_time AS DATE) + 1 AS TIMESTAMP)) AS e
FROM agent_report WHERE COALESCE(last_logout_time, CAST(CAST(first_login_time AS DATE) + 1 AS TIMESTAMP)) > first_login_time
"""

# Elementary intervals between all edges: an agent covers one entirely or not at all.
AGENTS_ON_DUTY_SQL = f"""
WITH spans AS ({_SPANS_SQL}),
edges AS (SELECT s AS t FROM spans UNION SELECT e FROM spans
          UNION SELECT unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) FROM spans),
steps AS (SELECT t, lead(t) OVER (ORDER BY t) AS after FROM edges),
covered AS (SELECT t, after, count(DISTINCT agent_id) AS agents FROM steps JOIN spans ON s <= t AND e >= after GROUP BY 1, 2)
SELECT date_trunc('hour', t) AS hour_start, max(agents) AS peak_agents, sum(agents * (epoch_us(after) - epoch_us(t)) / 3.6e9) AS agent_hours
FROM covered GROUP BY 1
"""


def calls_outside_login(inbound: DataFrame, agent_report: DataFrame) -> DataFrame:
    """Every call taken while its agent was not logged in, and whether the agent has any login record.

    Spans are cut at full hours, so calls meet only the spans of their own agent
    and hour, and an account with a large share of all calls spreads over its hours.
    """
    key = ["agent_id", "call_id", "call_started_at"]
    # Dealt out first: hardly any call is repeated, and a task would otherwise hold the keys of all calls in its piece of a file.
    calls = inbound.where("agent_id IS NOT NULL AND call_started_at IS NOT NULL").select(*key).repartition(*key).distinct()
    calls = calls.withColumn("_hour", hour_start(F.col("call_started_at")))
    spans = _by_hour(login_spans(agent_report)).select(F.col("agent_id").alias("_agent"), F.col("hour_start").alias("_from"), "first", "last")
    logged_in = (F.col("agent_id") == F.col("_agent")) & (F.col("_hour") == F.col("_from")) & (F.col("call_started_at") >= F.col("first")) & (F.col("call_started_at") < F.col("last"))
    recorded = agent_report.select(F.col("agent_id").alias("_known")).distinct()
    return calls.join(spans, logged_in, "left_anti").join(recorded, F.col("agent_id") == F.col("_known"), "left").select(
        "agent_id", "call_id", "call_started_at", F.col("_known").isNotNull().alias("has_login_record")
    )


def build_calls_outside_login(spark: SparkSession, root: str) -> DataFrame:
    return calls_outside_login(read_source(spark, root, "inbound_full"), read_source(spark, root, "agent_report"))


CALLS_OUTSIDE_LOGIN_SQL = f"""
WITH spans AS ({_SPANS_SQL})
SELECT DISTINCT agent_id, call_id, call_started_at, agent_id IN (SELECT agent_id FROM agent_report) AS has_login_record
FROM inbound_full c
WHERE agent_id IS NOT NULL AND call_started_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM spans WHERE spans.agent_id = c.agent_id AND call_started_at >= s AND call_started_at < e)
"""

"""Call-centre jobs: agent activity and call reports over the inbound call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlens.functions import hour_start
from courierlens.operators.activity import activity_summary
from courierlens.operators.sessions import sessionize
from courierlens.plans.common import as_of_literal, publish, sql_as_of
from courierlens.rules import AGENT_RULES, DEFAULT_AS_OF, AgentRules
from courierlens.sources import read_source


def counted_call(rules: AgentRules = AGENT_RULES) -> Column:
    """Calls that count for agent activity: by agent id prefix, minus the business lines excluded for it.

    Where a prefix lists excluded business names, a call with no business name
    is excluded too; prefixes without a list keep every call, test calls included.
    """
    keep = F.lit(False)
    for prefix, excluded in rules.prefixes:
        cond = F.col("agent_id").startswith(prefix)
        if excluded:
            business = F.lower(F.col("business_name"))
            cond = cond & business.isNotNull() & ~business.isin(list(excluded))
        keep = keep | F.coalesce(cond, F.lit(False))
    return keep


def recency_status(last_seen: Column, as_of: Column, rules: AgentRules = AGENT_RULES) -> tuple[Column, Column]:
    """Idle days from the last call's date to the day before ``as_of``, and the tier they fall in."""
    idle = F.datediff(F.date_sub(F.to_date(as_of), 1), F.to_date(last_seen))
    status = None
    for days, label in rules.idle_tiers:
        status = F.when(idle > days, F.lit(label)) if status is None else status.when(idle > days, F.lit(label))
    return idle, status.otherwise(F.lit(rules.active_status))


def finish_agent_activity(per_agent: DataFrame, as_of: str | None = DEFAULT_AS_OF, rules: AgentRules = AGENT_RULES) -> DataFrame:
    """Tenure class, idle days and status from per-agent first/last call, active days and calls."""
    clock = as_of_literal(as_of)
    idle, status = recency_status(F.col("last_working_date"), clock, rules)
    return per_agent.select(
        "agent_id",
        "agent_name",
        F.when(F.col("active_days") >= rules.old_agent_min_days, F.lit(rules.old_agent))
        .otherwise(F.lit(rules.new_agent))
        .alias("agent_type"),
        "first_working_date",
        "last_working_date",
        F.col("active_days").cast("bigint").alias("active_days"),
        F.col("call_received").cast("bigint").alias("call_received"),
        idle.cast("int").alias("intactive_days"),
        status.alias("Agent_Status"),
    )


def agent_activity(inbound_full: DataFrame, as_of: str | None = DEFAULT_AS_OF, rules: AgentRules = AGENT_RULES) -> DataFrame:
    """Per agent id and name: first and last call, active days, calls, tenure class and inactivity tier.

    Both distinct counts are exact.  Spark plans them with an expand and a
    first aggregation keyed by (agent, distinct value), so a queue account with
    a large share of the calls is spread over many tasks before its final merge.
    """
    summary = activity_summary(inbound_full.where(counted_call(rules)), ["agent_id", "agent_name"], "call_started_at", "call_id")
    per_agent = summary.select(
        "agent_id",
        "agent_name",
        F.col("first_seen").alias("first_working_date"),
        F.col("last_seen").alias("last_working_date"),
        "active_days",
        F.col("events").alias("call_received"),
    )
    return finish_agent_activity(per_agent, as_of, rules)


def build_agent_activity(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Replace the ``agent_summary`` table and return it."""
    return publish(agent_activity(read_source(spark, root, "inbound_full"), as_of), root, "agent_summary")


AGENT_ACTIVITY_SQL = f"""
SELECT agent_id, agent_name,
       CASE WHEN count(DISTINCT CAST(call_started_at AS DATE)) >= 30 THEN 'Old Agent' ELSE 'New Agent' END AS agent_type,
       min(call_started_at) AS first_working_date, max(call_started_at) AS last_working_date,
       count(DISTINCT CAST(call_started_at AS DATE)) AS active_days, count(DISTINCT call_id) AS call_received,
       CAST(date_diff('day', CAST(max(call_started_at) AS DATE), CAST({sql_as_of()} AS DATE) - 1) AS INTEGER) AS intactive_days,
       CASE WHEN date_diff('day', CAST(max(call_started_at) AS DATE), CAST({sql_as_of()} AS DATE) - 1) > 7 THEN 'Iactive > 7 Days'
            WHEN date_diff('day', CAST(max(call_started_at) AS DATE), CAST({sql_as_of()} AS DATE) - 1) > 2 THEN 'Iactive > 2 Days'
            ELSE 'Active Agent' END AS Agent_Status
FROM inbound_full
WHERE agent_id LIKE '10%' OR (agent_id LIKE '20%' AND business_name IS NOT NULL AND lower(business_name) <> 'test')
GROUP BY agent_id, agent_name
"""


def agent_daily_calls(inbound_full: DataFrame) -> DataFrame:
    """Calls per agent and day, every row counted (test calls and the queue account included)."""
    return (
        inbound_full.where(F.col("agent_id").isNotNull() & F.col("call_started_at").isNotNull())
        .groupBy("agent_id", F.to_date("call_started_at").alias("call_date"))
        .agg(
            F.count(F.lit(1)).alias("call_rows"),
            F.count_distinct("call_id").alias("calls"),
            F.min("call_started_at").alias("first_call"),
            F.max("call_started_at").alias("last_call"),
        )
    )


def build_agent_daily_calls(spark: SparkSession, root: str) -> DataFrame:
    return agent_daily_calls(read_source(spark, root, "inbound_full"))


AGENT_DAILY_CALLS_SQL = """
SELECT agent_id, CAST(call_started_at AS DATE) AS call_date, count(*) AS call_rows, count(DISTINCT call_id) AS calls,
       min(call_started_at) AS first_call, max(call_started_at) AS last_call
FROM inbound_full
WHERE agent_id IS NOT NULL AND call_started_at IS NOT NULL
GROUP BY 1, 2
"""


def hourly_call_volume(inbound_full: DataFrame) -> DataFrame:
    """Calls, distinct calls, staffed agents and business-line calls per clock hour."""
    business = F.col("business_name").isNotNull() & (F.lower("business_name") != "test")
    return (
        inbound_full.where(F.col("call_started_at").isNotNull())
        .groupBy(hour_start(F.col("call_started_at")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("call_rows"),
            F.count_distinct("call_id").alias("calls"),
            F.count_distinct("agent_id").alias("agents"),
            F.count(F.when(business, F.lit(1))).alias("business_calls"),
        )
    )


def build_hourly_call_volume(spark: SparkSession, root: str) -> DataFrame:
    return hourly_call_volume(read_source(spark, root, "inbound_full"))


HOURLY_CALL_VOLUME_SQL = """
SELECT date_trunc('hour', call_started_at) AS hour_start, count(*) AS call_rows, count(DISTINCT call_id) AS calls,
       count(DISTINCT agent_id) AS agents,
       count(*) FILTER (WHERE business_name IS NOT NULL AND lower(business_name) <> 'test') AS business_calls
FROM inbound_full
WHERE call_started_at IS NOT NULL
GROUP BY 1
"""


def call_volume_anomalies(inbound_full: DataFrame, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Daily call counts against the mean and population deviation of the previous ``days`` dates.

    Dates without calls count 0.  Each date's count is spread to the ``days``
    dates it precedes (one exploded row per offset) and aggregated per target
    date, so no window runs over the whole calendar in one task.
    """
    per_day = (
        inbound_full.where(F.col("call_started_at").isNotNull())
        .groupBy(F.to_date("call_started_at").alias("call_date"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    bounds = per_day.agg(F.min("call_date").alias("_first"), F.max("call_date").alias("_last"))
    calendar = bounds.select("_first", F.explode(F.sequence("_first", "_last")).alias("call_date"))
    daily = calendar.join(per_day, "call_date", "left").select(
        "call_date", "_first", F.coalesce(F.col("calls"), F.lit(0)).cast("bigint").alias("calls")
    )
    spread = daily.select("call_date", "calls", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_k")).select(
        F.date_add("call_date", F.col("_k")).alias("_target"), "calls"
    )
    trailing = spread.groupBy("_target").agg(
        F.avg(F.col("calls").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("calls").cast("double")).alias("_std"),
    )
    full = daily.join(trailing, daily["call_date"] == trailing["_target"], "left")
    enough = F.date_sub(F.col("call_date"), days) >= F.col("_first")
    mean = F.when(enough, F.col("_mean"))
    std = F.when(enough, F.col("_std"))
    z = F.when(std.isNotNull() & (std != 0), (F.col("calls") - mean) / std)
    return full.select(
        "call_date",
        "calls",
        mean.alias("trailing_mean"),
        std.alias("trailing_std"),
        z.alias("z"),
        F.when(z.isNotNull(), F.abs(z) > threshold).alias("is_anomaly"),
    )


def build_call_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return call_volume_anomalies(read_source(spark, root, "inbound_full"))


CALL_VOLUME_ANOMALIES_SQL = """
WITH per_day AS (
    SELECT CAST(call_started_at AS DATE) AS d, count(*) AS calls FROM inbound_full
    WHERE call_started_at IS NOT NULL GROUP BY 1
), cal AS (
    SELECT CAST(g.d AS DATE) AS d FROM (SELECT min(d) AS lo, max(d) AS hi FROM per_day) b,
    LATERAL generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
), daily AS (
    SELECT cal.d, COALESCE(per_day.calls, 0) AS calls FROM cal LEFT JOIN per_day USING (d)
), stats AS (
    SELECT d, calls,
        avg(calls) OVER w AS m, stddev_pop(calls) OVER w AS s, count(*) OVER w AS n
    FROM daily
    WINDOW w AS (ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT d AS call_date, calls,
       CASE WHEN n = 28 THEN m END AS trailing_mean,
       CASE WHEN n = 28 THEN s END AS trailing_std,
       CASE WHEN n = 28 AND s <> 0 THEN (calls - m) / s END AS z,
       CASE WHEN n = 28 AND s <> 0 THEN abs((calls - m) / s) > 3 END AS is_anomaly
FROM stats
"""


def agent_work_sessions(inbound_full: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Each agent's calls cut into work sessions at breaks longer than ``max_gap_minutes``."""
    sessions = sessionize(inbound_full.select("agent_id", "call_started_at"), "agent_id", "call_started_at", max_gap_minutes * 60)
    return (
        sessions.groupBy("agent_id", "session_start")
        .agg(F.max("call_started_at").alias("session_end"), F.count(F.lit(1)).alias("call_rows"))
        .select(
            "agent_id",
            "session_start",
            "session_end",
            "call_rows",
            (F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / F.lit(60_000_000.0)).alias(
                "minutes"
            ),
        )
    )


def build_agent_work_sessions(spark: SparkSession, root: str) -> DataFrame:
    return agent_work_sessions(read_source(spark, root, "inbound_full"))


AGENT_WORK_SESSIONS_SQL = """
WITH c AS (
    SELECT agent_id, call_started_at AS t,
           lag(call_started_at) OVER (PARTITION BY agent_id ORDER BY call_started_at) AS prev
    FROM inbound_full WHERE agent_id IS NOT NULL AND call_started_at IS NOT NULL
), s AS (
    SELECT agent_id, t,
           sum(CASE WHEN prev IS NULL OR t - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY agent_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
    FROM c
)
SELECT agent_id, min(t) AS session_start, max(t) AS session_end, count(*) AS call_rows,
       date_diff('microsecond', min(t), max(t)) / 60000000.0 AS minutes
FROM s GROUP BY agent_id, sid
"""


def agent_login_hours(agent_report: DataFrame) -> DataFrame:
    """Logged-in span per agent and day, over distinct login records."""
    return (
        agent_report.distinct()
        .groupBy("agent_id", "login_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("first_login_time").alias("first_login"),
            F.max("last_logout_time").alias("last_logout"),
            F.coalesce(F.sum("break_minutes"), F.lit(0)).cast("bigint").alias("break_minutes"),
        )
        .select(
            "agent_id",
            "login_date",
            "records",
            "first_login",
            "last_logout",
            F.timestamp_diff("MINUTE", F.col("first_login"), F.col("last_logout")).cast("bigint").alias("span_minutes"),
            "break_minutes",
        )
    )


def build_agent_login_hours(spark: SparkSession, root: str) -> DataFrame:
    return agent_login_hours(read_source(spark, root, "agent_report"))


AGENT_LOGIN_HOURS_SQL = """
SELECT agent_id, login_date, count(*) AS records, min(first_login_time) AS first_login,
       max(last_logout_time) AS last_logout,
       date_sub('minute', min(first_login_time), max(last_logout_time)) AS span_minutes,
       CAST(COALESCE(sum(break_minutes), 0) AS BIGINT) AS break_minutes
FROM (SELECT DISTINCT * FROM agent_report) r
GROUP BY 1, 2
"""


def agent_calls_per_hour(agent_report: DataFrame, inbound_full: DataFrame) -> DataFrame:
    """Distinct calls per logged-in hour for each agent and day present in both logs."""
    logins = agent_login_hours(agent_report).select("agent_id", F.col("login_date").alias("work_date"), "span_minutes")
    calls = agent_daily_calls(inbound_full).select("agent_id", F.col("call_date").alias("work_date"), "calls")
    per_hour = F.when(F.col("span_minutes") > 0, F.col("calls") / (F.col("span_minutes") / F.lit(60.0)))
    return logins.join(calls, ["agent_id", "work_date"], "inner").select(
        "agent_id", "work_date", "calls", "span_minutes", per_hour.alias("calls_per_hour")
    )


def build_agent_calls_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return agent_calls_per_hour(read_source(spark, root, "agent_report"), read_source(spark, root, "inbound_full"))


AGENT_CALLS_PER_HOUR_SQL = f"""
SELECT l.agent_id, l.login_date AS work_date, c.calls, l.span_minutes,
       CASE WHEN l.span_minutes > 0 THEN c.calls / (l.span_minutes / 60.0) END AS calls_per_hour
FROM ({AGENT_LOGIN_HOURS_SQL}) l JOIN ({AGENT_DAILY_CALLS_SQL}) c
  ON l.agent_id = c.agent_id AND l.login_date = c.call_date
"""


def transferred_calls(inbound_full: DataFrame) -> DataFrame:
    """Calls handled by two or more agents, with the agents, time span and number of legs.

    The agent list per call is bounded by the number of agents, and
    ``collect_set`` merges partial sets map-side.
    """
    return (
        inbound_full.where(F.col("call_id").isNotNull())
        .groupBy("call_id")
        .agg(
            F.sort_array(F.collect_set("agent_id")).alias("agents"),
            F.min("call_started_at").alias("first_time"),
            F.max("call_started_at").alias("last_time"),
            F.count(F.lit(1)).alias("legs"),
        )
        .where(F.size("agents") >= 2)
    )


def build_transferred_calls(spark: SparkSession, root: str) -> DataFrame:
    return transferred_calls(read_source(spark, root, "inbound_full"))


TRANSFERRED_CALLS_SQL = """
SELECT call_id, list_sort(list_distinct(list(agent_id) FILTER (WHERE agent_id IS NOT NULL))) AS agents,
       min(call_started_at) AS first_time, max(call_started_at) AS last_time, count(*) AS legs
FROM inbound_full WHERE call_id IS NOT NULL
GROUP BY call_id HAVING count(DISTINCT agent_id) >= 2
"""


def agent_rename_audit(inbound_full: DataFrame) -> DataFrame:
    """Agent ids seen under two or more names, with the names and when the latest name first appeared."""
    per_name = inbound_full.where(F.col("agent_id").isNotNull()).groupBy("agent_id", "agent_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("call_started_at").alias("_first"), F.max("call_started_at").alias("_last")
    )
    named = per_name.where(F.col("agent_name").isNotNull())
    latest = Window.partitionBy("agent_id").orderBy(F.col("_last").desc_nulls_last(), F.col("agent_name").asc())
    last_name = named.withColumn("_r", F.row_number().over(latest)).where("_r = 1").select(
        "agent_id", F.col("_first").alias("first_seen_last_name")
    )
    summary = per_name.groupBy("agent_id").agg(
        F.sort_array(F.collect_list("agent_name")).alias("names"),
        F.sum("_rows").cast("bigint").alias("call_rows"),
        F.count("agent_name").alias("_names"),
    )
    return (
        summary.where(F.col("_names") >= 2)
        .join(last_name, "agent_id", "left")
        .select("agent_id", "names", "call_rows", "first_seen_last_name")
    )


def build_agent_rename_audit(spark: SparkSession, root: str) -> DataFrame:
    return agent_rename_audit(read_source(spark, root, "inbound_full"))


AGENT_RENAME_AUDIT_SQL = """
WITH per_name AS (
    SELECT agent_id, agent_name, count(*) AS n, min(call_started_at) AS f, max(call_started_at) AS l
    FROM inbound_full WHERE agent_id IS NOT NULL GROUP BY 1, 2
), last_name AS (
    SELECT agent_id, f FROM (
        SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY l DESC NULLS LAST, agent_name) AS r
        FROM per_name WHERE agent_name IS NOT NULL) x WHERE r = 1
)
SELECT p.agent_id, list_sort(list(p.agent_name) FILTER (WHERE p.agent_name IS NOT NULL)) AS names,
       sum(p.n) AS call_rows, max(ln.f) AS first_seen_last_name
FROM per_name p LEFT JOIN last_name ln USING (agent_id)
GROUP BY p.agent_id HAVING count(p.agent_name) >= 2
"""


def agent_login_call_gaps(agent_report: DataFrame, inbound_full: DataFrame) -> DataFrame:
    """Agent-days where the login records and the call log disagree.

    'login_without_calls': the agent logged in that day but took no call;
    'calls_without_login': the agent took calls on a day with no login record.
    Both sides are aggregated per (agent, day) first, so the full outer join
    meets one row per side and key.
    """
    logins = agent_report.groupBy("agent_id", F.col("login_date").alias("work_date")).agg(
        F.count(F.lit(1)).alias("login_records")
    )
    calls = agent_daily_calls(inbound_full).select("agent_id", F.col("call_date").alias("work_date"), "calls", "call_rows")
    both = logins.join(calls, ["agent_id", "work_date"], "full_outer")
    gap = (
        F.when(F.col("login_records").isNull(), F.lit("calls_without_login"))
        .when(F.col("call_rows").isNull(), F.lit("login_without_calls"))
    )
    return both.select(
        "agent_id",
        "work_date",
        F.coalesce(F.col("login_records"), F.lit(0)).cast("bigint").alias("login_records"),
        F.coalesce(F.col("calls"), F.lit(0)).cast("bigint").alias("calls"),
        gap.alias("gap"),
    ).where(F.col("gap").isNotNull())


def build_agent_login_call_gaps(spark: SparkSession, root: str) -> DataFrame:
    return agent_login_call_gaps(read_source(spark, root, "agent_report"), read_source(spark, root, "inbound_full"))


AGENT_LOGIN_CALL_GAPS_SQL = f"""
WITH l AS (SELECT agent_id, login_date AS work_date, count(*) AS login_records FROM agent_report GROUP BY 1, 2),
c AS (SELECT agent_id, call_date AS work_date, calls FROM ({AGENT_DAILY_CALLS_SQL}) d)
SELECT COALESCE(l.agent_id, c.agent_id) AS agent_id, COALESCE(l.work_date, c.work_date) AS work_date,
       COALESCE(l.login_records, 0) AS login_records, COALESCE(c.calls, 0) AS calls,
       CASE WHEN l.agent_id IS NULL THEN 'calls_without_login' ELSE 'login_without_calls' END AS gap
FROM l FULL OUTER JOIN c ON l.agent_id = c.agent_id AND l.work_date = c.work_date
WHERE l.agent_id IS NULL OR c.agent_id IS NULL
"""

"""How sources, agents and merchants change over time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlens.functions import first_of_month
from courierlens.operators import union_all
from courierlens.plans.calls import counted_call
from courierlens.plans.common import as_of_literal, sql_as_of
from courierlens.plans.issues import CURRENT_ENRICHED_ISSUES_SQL, current_issue_table, issue_projection
from courierlens.plans.refresh import FULL_FRESHNESS_ROWS, REPORT_TABLES
from courierlens.rules import AGENT_RULES, DEFAULT_AS_OF, ISSUE_RULES, AgentRules
from courierlens.sources import read_source

# Days that say what is normal.
BASELINE_DAYS = 28
# In standard deviations: the most that one day counts, what is ignored each day, and the sum that tells a lasting change.
LARGEST, SLACK, ALARM = 3.0, 0.5, 5.0


def volume_shifts(rows: np.ndarray) -> Iterator[tuple[int, int, str, float]]:
    """Lasting changes in a series of daily counts: first day, day of detection, direction and the mean before.

    Deviations from the baseline are summed up in both directions; a sum that
    falls to 0 is forgotten, so single odd days raise no alarm.  After a change,
    its first day begins a new baseline.
    """
    start = 0
    while start is not None:
        baseline, first, start = rows[start : start + BASELINE_DAYS], start + BASELINE_DAYS, None
        mean, spread = baseline.mean(), max(1.0, baseline.std())
        sums, since = {"up": 0.0, "down": 0.0}, {}
        for day, z in enumerate(np.clip((rows[first:] - mean) / spread, -LARGEST, LARGEST).tolist(), first):
            for direction, above in (("up", z), ("down", -z)):
                if not sums[direction]:
                    since[direction] = day
                sums[direction] = max(0.0, sums[direction] + above - SLACK)
                if sums[direction] > ALARM:
                    start = since[direction]
                    yield start, day, direction, float(mean)
            if start is not None:
                break


def source_volume_shifts(sources: dict[str, tuple[DataFrame, str]], as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Days from which on a source delivered lastingly more or fewer rows, or none, up to the day before ``as_of``.

    ``sources`` gives each name its table and time column.  Spark counts the rows
    of each day; a task then searches one source's days, a number for each.
    """
    end = F.unix_date(F.to_date(as_of_literal(as_of)))
    daily = union_all([
        table.groupBy(F.unix_date(F.to_date(column)).alias("day")).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "day", "rows")
        for name, (table, column) in sources.items()
    ])

    def search(days: pd.DataFrame) -> pd.DataFrame:
        first = days["day"].min()
        rows = np.zeros(days["end"].iloc[0] - first)
        rows[days["day"] - first] = days["rows"]
        found = [(days["table_name"].iloc[0], first + start, first + day, way, mean) for start, day, way, mean in volume_shifts(rows)]
        return pd.DataFrame(found, columns=["table_name", "start", "detected", "direction", "baseline_mean"])

    found = daily.withColumn("end", end).where("day < end").groupBy("table_name").applyInPandas(
        search, "table_name string, start int, detected int, direction string, baseline_mean double"
    )
    return found.select(
        "table_name", F.date_from_unix_date("start").alias("shift_start"), F.date_from_unix_date("detected").alias("detected_on"),
        "direction", "baseline_mean",
    )


def build_source_volume_shifts(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Shifts in the volume of every source that the full freshness report covers."""
    rows = [row for row in FULL_FRESHNESS_ROWS if row[1] not in REPORT_TABLES]
    return source_volume_shifts({name: (read_source(spark, root, table), column) for name, table, column in rows}, as_of)


def agent_status_trend(inbound_full: DataFrame, as_of: str | None = DEFAULT_AS_OF, rules: AgentRules = AGENT_RULES) -> DataFrame:
    """Agents by tenure and activity as the agent report would have shown them on every past day.

    An agent's state only changes on the day after a call and when the idle days
    pass a limit.  These changes are added up per day, so no day reads the calls again.
    """
    today = F.to_date(as_of_literal(as_of))
    agent = ["agent_id", "agent_name"]
    called = inbound_full.where(counted_call(rules)).select(*agent, F.to_date("call_started_at").alias("called_on")).where(F.col("called_on") < today).distinct()
    in_order = Window.partitionBy(*agent).orderBy("called_on")
    stays = called.select(
        "called_on",
        F.when(F.row_number().over(in_order) >= rules.old_agent_min_days, F.lit(rules.old_agent)).otherwise(F.lit(rules.new_agent)).alias("agent_type"),
        F.date_add(F.coalesce(F.lead("called_on").over(in_order), today), 1).alias("until"),
    )
    # Days after the call on which each status begins, in order of time; it ends when the next one begins.
    begins = [(1, rules.active_status), *sorted((days + 2, label) for days, label in rules.idle_tiers)]
    changes = []
    for (days, label), following in zip(begins, [*begins[1:], None], strict=True):
        start = F.least(F.date_add("called_on", days), "until")
        stop = F.least(F.date_add("called_on", following[0]), "until") if following else F.col("until")
        changes += [F.struct(F.lit(label).alias("Agent_Status"), day.alias("day"), F.lit(n).alias("n")) for day, n in ((start, 1), (stop, -1))]
    kind = ["agent_type", "Agent_Status"]
    daily = stays.select("agent_type", F.explode(F.array(*changes)).alias("c")).select("agent_type", "c.*").groupBy(*kind, "day").agg(F.sum("n").alias("n"))
    by_day = Window.partitionBy(*kind).orderBy("day")
    spans = daily.select(*kind, "day", F.sum("n").over(by_day).alias("agents"), F.lead("day").over(by_day).alias("next")).where("agents > 0")
    return spans.select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), *kind, "agents")


def build_agent_status_trend(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    return agent_status_trend(read_source(spark, root, "inbound_full"), as_of)


AGENT_STATUS_TREND_SQL = f"""
WITH c AS (
    SELECT DISTINCT agent_id, agent_name, CAST(call_started_at AS DATE) AS d FROM inbound_full
    WHERE (agent_id LIKE '10%' OR (agent_id LIKE '20%' AND business_name IS NOT NULL AND lower(business_name) <> 'test'))
      AND call_started_at < CAST({sql_as_of()} AS DATE)),
days AS (SELECT CAST(unnest(generate_series((SELECT min(d) + 1 FROM c), CAST({sql_as_of()} AS DATE), INTERVAL 1 DAY)) AS DATE) AS day),
a AS (SELECT day, agent_id, agent_name, count(*) AS dates, date_diff('day', max(d), day) - 1 AS idle FROM days JOIN c ON d < day GROUP BY 1, 2, 3)
SELECT day, CASE WHEN dates >= 30 THEN 'Old Agent' ELSE 'New Agent' END AS agent_type,
       CASE WHEN idle > 7 THEN 'Iactive > 7 Days' WHEN idle > 2 THEN 'Iactive > 2 Days' ELSE 'Active Agent' END AS Agent_Status, count(*) AS agents
FROM a GROUP BY 1, 2, 3
"""


def merchant_retention(parcel_orders: DataFrame, issues: DataFrame) -> DataFrame:
    """Share of merchants with parcels in a month who also had some in the next, by how their issues of the month went.

    ``issues`` holds each issue once, with its SLA status.  The latest month is
    left out, as what follows it is unknown.
    """
    month = first_of_month(F.col("lm_received_date"))
    active = parcel_orders.where(F.col("shop_id").isNotNull() & (F.col("parcel_count") > 0)).select("shop_id", month.alias("month")).where("month IS NOT NULL")
    # A month with parcels counts for itself and as the month after the one before.
    seen = active.select("shop_id", F.explode(F.array(
        F.struct("month", F.lit(True).alias("active"), F.lit(False).alias("again")),
        F.struct(F.add_months("month", -1).alias("month"), F.lit(False).alias("active"), F.lit(True).alias("again")),
    )).alias("m")).select("shop_id", "m.*")
    troubled = issues.select("shop_id", first_of_month(F.col("issue_created_at")).alias("month"), (F.col("custom_sla_status") == ISSUE_RULES.breached).alias("breached"))
    merchants = seen.unionByName(troubled, allowMissingColumns=True).groupBy("shop_id", "month").agg(*[F.max(c).alias(c) for c in ("active", "again", "breached")])
    experience = F.when(F.col("breached"), "breached").when(F.col("breached").isNotNull(), "issues").otherwise("none")
    latest = active.agg(F.max("month")).scalar()
    return (
        merchants.where(F.col("active") & (F.col("month") < latest))
        .groupBy("month", experience.alias("experience"))
        .agg(F.count(F.lit(1)).alias("merchants"), F.count_if("again").alias("retained"))
        .withColumn("retention", F.col("retained") / F.col("merchants"))
    )


def build_merchant_retention(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    return merchant_retention(read_source(spark, root, "parcel_orders"), issue_projection(current_issue_table(spark, root), as_of))


MERCHANT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT shop_id, CAST(date_trunc('month', lm_received_date) AS DATE) AS month FROM parcel_orders
           WHERE shop_id IS NOT NULL AND parcel_count > 0 AND lm_received_date IS NOT NULL),
i AS (SELECT shop_id, CAST(date_trunc('month', issue_created_at) AS DATE) AS month, bool_or(custom_sla_status = 'SLA Breached') AS breached
      FROM ({CURRENT_ENRICHED_ISSUES_SQL}) e GROUP BY 1, 2)
SELECT a.month, CASE WHEN breached THEN 'breached' WHEN i.shop_id IS NOT NULL THEN 'issues' ELSE 'none' END AS experience,
       count(*) AS merchants, count(n.shop_id) AS retained, count(n.shop_id) / count(*) AS retention
FROM a LEFT JOIN i ON i.shop_id = a.shop_id AND i.month = a.month
       LEFT JOIN a n ON n.shop_id = a.shop_id AND n.month = a.month + INTERVAL 1 MONTH
WHERE a.month < (SELECT max(month) FROM a) GROUP BY 1, 2
"""

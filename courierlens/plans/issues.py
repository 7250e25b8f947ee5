"""Parcel-issue jobs: current issue state, the enriched issue table and issue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlens.functions import (
    assign_owner,
    first_of_month,
    lower_in,
    resolution_status,
    score_band,
    seconds_between,
    sla_status,
    week_year_label,
)
from courierlens.operators import different_rows, latest_per_key, lookup_join, top_n_per_group, union_all
from courierlens.operators.quantiles import nearest_rank_percentiles
from courierlens.plans.common import as_of_literal, publish, sql_as_of, sql_week_year
from courierlens.session import tables_dir
from courierlens.sources.logs import ChangeLog
from courierlens.rules import CSAT_SCALE, DEFAULT_AS_OF, ISSUE_RULES, MERCHANT_NPS_BANDS, IssueRules
from courierlens.sources import read_source, schema_of

ISSUE_COLUMNS = tuple(schema_of("issues").fieldNames())


def issue_current_state(issues: DataFrame) -> DataFrame:
    """One row per issue: its latest status update (greatest ``last_status_updated_at``).

    Rows equal in issue id and update time are copies, so the update time alone
    decides, and a report that needs a few columns reads and shuffles only those.
    """
    return latest_per_key(issues, ["issue_id"], [F.col("last_status_updated_at").desc_nulls_last()]).select(*ISSUE_COLUMNS)


def current_issue_table(spark: SparkSession, root: str) -> DataFrame:
    """Each issue's current state over the sources below ``root``, not stored."""
    return issue_current_state(read_source(spark, root, "issues"))


def upsert_current_issues(updates: DataFrame, log: ChangeLog) -> DataFrame:
    """Merge issue rows into the current-issues table kept in ``log``; return the table after the merge.

    Only issues whose current row changes are written, as one new log batch:
    an older row never replaces a newer one, and merging rows already merged
    writes nothing.
    """
    spark = updates.sparkSession
    if log.is_empty(spark):
        changed = issue_current_state(updates)
    else:
        current = log.read(spark)
        merged = issue_current_state(current.unionByName(updates.select(*ISSUE_COLUMNS)))
        changed = merged.subtract(current)
    log.write(changed, log.next_batch(spark))
    log.compact(spark)
    return log.read(spark)


def build_issue_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the issue feed below ``root`` into the ``current_issues`` table and return it."""
    log = ChangeLog(f"{tables_dir(spark, root)}/current_issues", schema_of("issues"), ["issue_id"])
    return upsert_current_issues(read_source(spark, root, "issues"), log)


ISSUE_CURRENT_STATE_SQL = f"""
SELECT {", ".join(ISSUE_COLUMNS)}
FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY last_status_updated_at DESC) AS rn FROM issues
) ranked
WHERE rn = 1
"""

ENRICHED_ISSUE_COLUMNS = (
    "report_week", "created_on", "zone_name", "area", "final_group",
    "issue_created_at", "tracking_id", "issue_id", "parcel_id", "ir_approval_status", "escalated_by",
    "issue_raised_by", "investigation_started_at", "investigation_started_by", "resolution_date",
    "custom_issue_status", "custom_sla_status", "resolved_by", "approved_by", "approved_at", "issue_status",
    "finance_satus", "compensation_approval_panel_status", "escalation_dashboard_status", "bulk_issue_status",
    "parcel_status", "bulk_status", "bulk_trasfer_id", "bulk_id", "responsible_hub", "pickub_hub", "source_hub",
    "destination_hub", "issue_raised_hub_info", "value", "cash", "shop_id", "shop_name", "is_problematic",
    "compensation_amount", "ir_compensation_amount", "last_status_updated_at", "payment_type",
    "is_adjustment_settled", "logistic_invoice_id", "is_escalated_by_merchant", "issue_group", "issue_type",
    "payment_type_2", "finance_got_this_issue_at", "current_finance_state", "delivery_hub", "combined_invoice_id",
    "is_paid", "merchant_type", "team_name",
)


def issue_projection(issues: DataFrame, as_of: str | None, rules: IssueRules = ISSUE_RULES) -> DataFrame:
    """Issue rows of the groups that count, with status, SLA and responsible hub, before any lookup."""
    clock = as_of_literal(as_of)
    cols = []
    for name in ISSUE_COLUMNS:
        if name == "escalation_tag":
            cols.append(F.coalesce(F.col("escalation_tag"), F.lit(rules.default_raiser)).alias("issue_raised_by"))
        elif name == "resolution_date":
            cols.append(F.col("resolution_date"))
            cols.append(resolution_status(F.col("resolution_date"), rules).alias("custom_issue_status"))
            cols.append(
                sla_status(F.col("issue_created_at"), F.col("resolution_date"), clock, rules).alias("custom_sla_status")
            )
        elif name == "current_or_responsible_hub":
            cols.append(
                assign_owner(F.col("current_or_responsible_hub"), F.col("pickub_hub"), F.col("issue_group"), rules).alias(
                    "responsible_hub"
                )
            )
        else:
            cols.append(F.col(name))
    kept = F.col("issue_group").isNotNull() & ~lower_in(F.col("issue_group"), rules.excluded_groups)
    return issues.where(kept).select(*cols)


def enriched_issues(
    issues: DataFrame,
    zone_info: DataFrame,
    categories: DataFrame,
    as_of: str | None = DEFAULT_AS_OF,
    rules: IssueRules = ISSUE_RULES,
    unique: bool = False,
) -> DataFrame:
    """Issues with status, 48-hour SLA, responsible hub, its zone and area, final category and report week.

    The result is a set.  Rather than a distinct over the wide joined rows, the
    projected issue rows are de-duplicated before the joins and each lookup is
    reduced to distinct (key, value) pairs; the join of two sets on these keys is
    then itself a set.  ``unique`` says that the issue rows are one already (the
    current state of each issue), which saves that step.  Label and key
    comparisons ignore case.
    """
    base = issue_projection(issues, as_of, rules)
    base = base if unique else base.distinct()
    zones = zone_info.select(
        F.lower("hub_name").alias("_hub_key"),
        F.col("op_zone_name").alias("zone_name"),
        F.col("coverage").alias("area"),
    ).distinct()
    finals = categories.select(
        F.lower("issue_group").alias("_group_key"),
        F.lower("issue_type").alias("_type_key"),
        F.col("final_group"),
    ).distinct()
    with_zone = lookup_join(base, zones, F.lower(base["responsible_hub"]) == zones["_hub_key"])
    with_final = lookup_join(
        with_zone,
        finals,
        (F.lower(with_zone["issue_group"]) == finals["_group_key"]) & (F.lower(with_zone["issue_type"]) == finals["_type_key"]),
    )
    return with_final.select(
        week_year_label(F.col("issue_created_at")).alias("report_week"),
        F.to_date("issue_created_at").alias("created_on"),
        *[c for c in ENRICHED_ISSUE_COLUMNS[2:]],
    )


def build_enriched_issues(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Replace the ``custom_issue`` table and return it."""
    table = enriched_issues(
        read_source(spark, root, "issues"),
        read_source(spark, root, "zone_info"),
        read_source(spark, root, "category_wise_issue_escalations"),
        as_of,
    )
    return publish(table, root, "custom_issue")


def build_current_enriched_issues(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """The enriched issue table over each issue's current state only."""
    return enriched_issues(
        current_issue_table(spark, root),
        read_source(spark, root, "zone_info"),
        read_source(spark, root, "category_wise_issue_escalations"),
        as_of,
        unique=True,
    )


def _sql_enriched(source: str) -> str:
    issue_cols = []
    for name in ISSUE_COLUMNS:
        if name == "escalation_tag":
            issue_cols.append("COALESCE(i.escalation_tag, 'operation') AS issue_raised_by")
        elif name == "resolution_date":
            issue_cols.append("i.resolution_date")
            issue_cols.append(
                "CASE WHEN i.resolution_date > TIMESTAMP '2020-01-01 00:00:00' THEN 'Solved' ELSE 'Pending' END "
                "AS custom_issue_status"
            )
            issue_cols.append(
                "CASE WHEN date_sub('hour', i.issue_created_at, COALESCE(i.resolution_date, "
                f"{sql_as_of()})) >= 48 THEN 'SLA Breached' ELSE 'Within SLA' END AS custom_sla_status"
            )
        elif name == "current_or_responsible_hub":
            issue_cols.append(
                "CASE WHEN i.current_or_responsible_hub IS NULL THEN i.pickub_hub "
                "WHEN lower(i.issue_group) IN ('delay in pickup', 'pickup is showing as pending', "
                "'pickup man did not arrive') THEN i.pickub_hub ELSE i.current_or_responsible_hub END AS responsible_hub"
            )
        else:
            issue_cols.append(f"i.{name}")
    return f"""
SELECT DISTINCT {sql_week_year('t.issue_created_at')} AS report_week, CAST(t.issue_created_at AS DATE) AS created_on,
       z.op_zone_name AS zone_name, z.coverage AS area, c.final_group, t.*
FROM (
    SELECT {", ".join(issue_cols)}
    FROM {source} i
    WHERE lower(i.issue_group) NOT IN ('cancel the delivery', 'parcel cancellation by customer',
                                       'delivery/return charge adjustment')
) t
LEFT JOIN zone_info z ON lower(t.responsible_hub) = lower(z.hub_name)
LEFT JOIN category_wise_issue_escalations c
       ON lower(t.issue_group) = lower(c.issue_group) AND lower(t.issue_type) = lower(c.issue_type)
"""


ENRICHED_ISSUES_SQL = _sql_enriched("issues")
CURRENT_ENRICHED_ISSUES_SQL = f"WITH current_issues AS ({ISSUE_CURRENT_STATE_SQL})" + _sql_enriched("current_issues")


# ---------------------------------------------------------------------------------------------------------------
# Issue reports.  "Current" reports read the enriched table built over each issue's latest state.


def issue_sla_by_zone_week(current_enriched: DataFrame) -> DataFrame:
    """Issues, solved issues and SLA breaches per report week, zone and final category."""
    issue = F.col("issue_id")
    agg = current_enriched.groupBy("report_week", "zone_name", "final_group").agg(
        F.count_distinct(issue).alias("issues"),
        F.count_distinct(F.when(F.col("custom_issue_status") == "Solved", issue)).alias("solved"),
        F.count_distinct(F.when(F.col("custom_sla_status") == "SLA Breached", issue)).alias("breached"),
    )
    return agg.withColumn("breach_rate", F.col("breached") / F.col("issues"))


def build_issue_sla_by_zone_week(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    return issue_sla_by_zone_week(build_current_enriched_issues(spark, root, as_of))


ISSUE_SLA_BY_ZONE_WEEK_SQL = f"""
SELECT report_week, zone_name, final_group, count(DISTINCT issue_id) AS issues,
       count(DISTINCT issue_id) FILTER (WHERE custom_issue_status = 'Solved') AS solved,
       count(DISTINCT issue_id) FILTER (WHERE custom_sla_status = 'SLA Breached') AS breached,
       count(DISTINCT issue_id) FILTER (WHERE custom_sla_status = 'SLA Breached') / count(DISTINCT issue_id) AS breach_rate
FROM ({CURRENT_ENRICHED_ISSUES_SQL}) e GROUP BY 1, 2, 3
"""


def pending_issue_backlog(current_enriched: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Open (pending) issues per responsible hub, zone and age in days as of ``as_of``."""
    clock = as_of_literal(as_of)
    issue = F.col("issue_id")
    return (
        current_enriched.where((F.col("custom_issue_status") == "Pending") & (F.col("issue_created_at") <= clock))
        .withColumn("age_days", F.datediff(F.to_date(clock), F.to_date("issue_created_at")))
        .groupBy("responsible_hub", "zone_name", "age_days")
        .agg(
            F.count_distinct(issue).alias("issues"),
            F.count_distinct(F.when(F.col("custom_sla_status") == "SLA Breached", issue)).alias("breached"),
        )
    )


def build_pending_issue_backlog(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    return pending_issue_backlog(build_current_enriched_issues(spark, root, as_of), as_of)


PENDING_ISSUE_BACKLOG_SQL = f"""
SELECT responsible_hub, zone_name,
       CAST(date_diff('day', CAST(issue_created_at AS DATE), CAST({sql_as_of()} AS DATE)) AS INTEGER) AS age_days,
       count(DISTINCT issue_id) AS issues,
       count(DISTINCT issue_id) FILTER (WHERE custom_sla_status = 'SLA Breached') AS breached
FROM ({CURRENT_ENRICHED_ISSUES_SQL}) e
WHERE custom_issue_status = 'Pending' AND issue_created_at <= {sql_as_of()}
GROUP BY 1, 2, 3
"""


def _most_frequent(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per key, the most frequent non-NULL value, ties to the smallest; ranked over (key, value) counts."""
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return top_n_per_group(counts, [key], [F.col("_n").desc(), F.col(value).asc()], 1).select(key, F.col(value).alias(alias))


def top_shops_by_issues(current: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` merchants with most distinct issues, with their usual name and total compensation.

    The global ranking is a top-n: each task keeps its best ``n`` shops and
    only those are merged, so the final ranking handles ``n`` rows per task.
    """
    shops = current.where(F.col("shop_id").isNotNull())
    stats = shops.groupBy("shop_id").agg(
        F.count_distinct("issue_id").alias("issues"),
        F.coalesce(F.sum("compensation_amount"), F.lit(0)).cast("decimal(18,2)").alias("compensation"),
    )
    top = stats.orderBy(F.col("issues").desc(), F.col("shop_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("issues").desc(), F.col("shop_id").asc())))
    names = _most_frequent(shops, "shop_id", "shop_name", "shop_name")
    return ranked.join(names, "shop_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "shop_id", "shop_name", "issues", "compensation"
    )


def build_top_shops_by_issues(spark: SparkSession, root: str) -> DataFrame:
    return top_shops_by_issues(current_issue_table(spark, root))


TOP_SHOPS_BY_ISSUES_SQL = f"""
WITH c AS ({ISSUE_CURRENT_STATE_SQL}),
s AS (SELECT shop_id, count(DISTINCT issue_id) AS issues, CAST(COALESCE(sum(compensation_amount), 0) AS DECIMAL(18,2)) AS compensation
      FROM c WHERE shop_id IS NOT NULL GROUP BY 1),
nm AS (SELECT shop_id, shop_name FROM (
        SELECT shop_id, shop_name, row_number() OVER (PARTITION BY shop_id ORDER BY count(*) DESC, shop_name) AS r
        FROM c WHERE shop_id IS NOT NULL AND shop_name IS NOT NULL GROUP BY 1, 2) x WHERE r = 1)
SELECT CAST(row_number() OVER (ORDER BY issues DESC, s.shop_id) AS INTEGER) AS rank, s.shop_id, nm.shop_name, issues, compensation
FROM s LEFT JOIN nm USING (shop_id)
ORDER BY issues DESC, s.shop_id LIMIT 100
"""


def repeat_issue_parcels(issues: DataFrame) -> DataFrame:
    """Parcels with two or more distinct issues, with their time span and issue groups (lower-cased)."""
    return (
        issues.where(F.col("parcel_id").isNotNull())
        .groupBy("parcel_id")
        .agg(
            F.count_distinct("issue_id").alias("issues"),
            F.min("issue_created_at").alias("first_created"),
            F.max("issue_created_at").alias("last_created"),
            F.sort_array(F.collect_set(F.lower("issue_group"))).alias("groups"),
        )
        .where(F.col("issues") >= 2)
    )


def build_repeat_issue_parcels(spark: SparkSession, root: str) -> DataFrame:
    return repeat_issue_parcels(read_source(spark, root, "issues"))


REPEAT_ISSUE_PARCELS_SQL = """
SELECT parcel_id, count(DISTINCT issue_id) AS issues, min(issue_created_at) AS first_created,
       max(issue_created_at) AS last_created,
       list_sort(list_distinct(list(lower(issue_group)) FILTER (WHERE issue_group IS NOT NULL))) AS groups
FROM issues WHERE parcel_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT issue_id) >= 2
"""


def _per_issue_category(current_enriched: DataFrame) -> DataFrame:
    """One row per (issue, final category), so repeated lookups never double an amount."""
    return current_enriched.dropDuplicates(["issue_id", "final_group"])


def compensation_by_group_month(current_enriched: DataFrame) -> DataFrame:
    """Compensation, investigation compensation and parcel value per final category and month."""
    def money(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")

    return (
        _per_issue_category(current_enriched)
        .groupBy("final_group", first_of_month(F.col("issue_created_at")).alias("month"))
        .agg(
            F.count_distinct("issue_id").alias("issues"),
            money("compensation_amount").alias("compensation"),
            money("ir_compensation_amount").alias("ir_compensation"),
            money("value").alias("value"),
        )
    )


def build_compensation_by_group_month(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    return compensation_by_group_month(build_current_enriched_issues(spark, root, as_of))


COMPENSATION_BY_GROUP_MONTH_SQL = f"""
SELECT final_group, CAST(date_trunc('month', issue_created_at) AS DATE) AS month, count(DISTINCT issue_id) AS issues,
       CAST(COALESCE(sum(compensation_amount), 0) AS DECIMAL(18,2)) AS compensation,
       CAST(COALESCE(sum(ir_compensation_amount), 0) AS DECIMAL(18,2)) AS ir_compensation,
       CAST(COALESCE(sum(value), 0) AS DECIMAL(18,2)) AS value
FROM (SELECT DISTINCT ON (issue_id, final_group) * FROM ({CURRENT_ENRICHED_ISSUES_SQL}) e) d
GROUP BY 1, 2
"""


def zone_top_hubs(current_enriched: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` responsible hubs with most issues in each zone, with their pending issues."""
    issue = F.col("issue_id")
    per_hub = current_enriched.groupBy("zone_name", "responsible_hub").agg(
        F.count_distinct(issue).alias("issues"),
        F.count_distinct(F.when(F.col("custom_issue_status") == "Pending", issue)).alias("pending"),
    )
    order = [F.col("issues").desc(), F.col("responsible_hub").asc_nulls_last()]
    return top_n_per_group(per_hub, ["zone_name"], order, n, rank_col="rank").select(
        "zone_name", F.col("rank").cast("int").alias("rank"), "responsible_hub", "issues", "pending"
    )


def build_zone_top_hubs(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    return zone_top_hubs(build_current_enriched_issues(spark, root, as_of))


ZONE_TOP_HUBS_SQL = f"""
SELECT zone_name, CAST(r AS INTEGER) AS rank, responsible_hub, issues, pending FROM (
    SELECT zone_name, responsible_hub, count(DISTINCT issue_id) AS issues,
           count(DISTINCT issue_id) FILTER (WHERE custom_issue_status = 'Pending') AS pending,
           row_number() OVER (PARTITION BY zone_name ORDER BY count(DISTINCT issue_id) DESC, responsible_hub NULLS LAST) AS r
    FROM ({CURRENT_ENRICHED_ISSUES_SQL}) e GROUP BY 1, 2) x
WHERE r <= 5
"""


def resolution_hours_by_group(current_enriched: DataFrame) -> DataFrame:
    """Hours to resolve solved issues per final category: count, mean, nearest-rank median and p90."""
    solved = _per_issue_category(current_enriched).where(
        (F.col("custom_issue_status") == "Solved") & (F.col("resolution_date") >= F.col("issue_created_at"))
    )
    hours = seconds_between(F.col("issue_created_at"), F.col("resolution_date")) / 3600.0
    stats = solved.groupBy("final_group").agg(F.count(F.lit(1)).alias("solved"), F.avg(hours).alias("mean_hours"))
    pct = nearest_rank_percentiles(solved, ["final_group"], hours, {"p50_hours": 0.5, "p90_hours": 0.9})
    return stats.join(pct, stats["final_group"].eqNullSafe(pct["final_group"]), "left").select(
        stats["final_group"], "solved", "mean_hours", "p50_hours", "p90_hours"
    )


def build_resolution_hours_by_group(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    return resolution_hours_by_group(build_current_enriched_issues(spark, root, as_of))


RESOLUTION_HOURS_BY_GROUP_SQL = f"""
WITH s AS (
    SELECT final_group, date_diff('microsecond', issue_created_at, resolution_date) / 3600000000.0 AS h
    FROM (SELECT DISTINCT ON (issue_id, final_group) * FROM ({CURRENT_ENRICHED_ISSUES_SQL}) e) d
    WHERE custom_issue_status = 'Solved' AND resolution_date >= issue_created_at
), r AS (
    SELECT final_group, h, row_number() OVER (PARTITION BY final_group ORDER BY h) AS rn,
           count(*) OVER (PARTITION BY final_group) AS n FROM s
)
SELECT final_group, count(*) AS solved, avg(h) AS mean_hours,
       max(h) FILTER (WHERE rn = (n + 1) // 2) AS p50_hours,
       max(h) FILTER (WHERE rn = (9 * n + 9) // 10) AS p90_hours
FROM r GROUP BY 1
"""


def parcel_service_history(issues: DataFrame, customer_nps: DataFrame) -> DataFrame:
    """One row per parcel with its issues and distinct customer survey answers side by side."""
    per_issue = (
        issues.where(F.col("parcel_id").isNotNull())
        .groupBy("parcel_id")
        .agg(
            F.count_distinct("issue_id").alias("issues"),
            F.max("issue_created_at").alias("last_issue_at"),
            F.min("issue_created_at").alias("_first_issue_at"),
        )
    )
    sat = F.col("csat_score")
    per_response = (
        different_rows(customer_nps.where(F.col("parcel_id").isNotNull()), ["parcel_id", "csat_score", "response_created_at"])
        .groupBy("parcel_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.avg(F.when(sat.between(*CSAT_SCALE), sat.cast("double"))).alias("mean_csat"),
            F.max("response_created_at").alias("last_response_at"),
        )
    )
    both = per_issue.join(per_response, "parcel_id", "full_outer")
    both_sides = F.col("issues").isNotNull() & F.col("responses").isNotNull()
    return both.select(
        "parcel_id",
        F.coalesce(F.col("issues"), F.lit(0)).cast("bigint").alias("issues"),
        "last_issue_at",
        F.coalesce(F.col("responses"), F.lit(0)).cast("bigint").alias("responses"),
        "mean_csat",
        "last_response_at",
        F.when(both_sides, F.coalesce(F.col("_first_issue_at") < F.col("last_response_at"), F.lit(False))).alias(
            "issue_before_response"
        ),
    )


def build_parcel_service_history(spark: SparkSession, root: str) -> DataFrame:
    return parcel_service_history(read_source(spark, root, "issues"), read_source(spark, root, "customer_nps"))


PARCEL_SERVICE_HISTORY_SQL = """
WITH i AS (SELECT parcel_id, count(DISTINCT issue_id) AS issues, max(issue_created_at) AS last_issue_at,
                  min(issue_created_at) AS first_issue_at
           FROM issues WHERE parcel_id IS NOT NULL GROUP BY 1),
r AS (SELECT parcel_id, count(*) AS responses, avg(csat_score) FILTER (WHERE csat_score BETWEEN 1 AND 5) AS mean_csat,
             max(response_created_at) AS last_response_at
      FROM (SELECT DISTINCT * FROM customer_nps) c WHERE parcel_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(i.parcel_id, r.parcel_id) AS parcel_id, COALESCE(i.issues, 0) AS issues, i.last_issue_at,
       COALESCE(r.responses, 0) AS responses, r.mean_csat, r.last_response_at,
       CASE WHEN i.parcel_id IS NOT NULL AND r.parcel_id IS NOT NULL
            THEN COALESCE(i.first_issue_at < r.last_response_at, false) END AS issue_before_response
FROM i FULL OUTER JOIN r ON i.parcel_id = r.parcel_id
"""


def merchant_health(merchant_nps: DataFrame, current: DataFrame, parcel_orders: DataFrame) -> DataFrame:
    """Per merchant: survey satisfaction and NPS, issues and compensation, and snapshot parcel volume."""
    sat = F.col("msat_score")
    band = score_band(F.col("nps_score"), MERCHANT_NPS_BANDS, echo_out_of_range=False)
    surveys = (
        merchant_nps.dropDuplicates(["campaign_answer_id"])
        .where(F.col("shop_id").isNotNull())
        .groupBy("shop_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.avg(F.when(sat.between(*CSAT_SCALE), sat.cast("double"))).alias("mean_msat"),
            F.count(band).alias("_banded"),
            F.count(F.when(band == "promoter", 1)).alias("_promoters"),
            F.count(F.when(band == "detractor", 1)).alias("_detractors"),
        )
    )
    issue_stats = (
        current.where(F.col("shop_id").isNotNull())
        .groupBy("shop_id")
        .agg(F.count_distinct("issue_id").alias("issues"), F.sum("compensation_amount").alias("_comp"))
    )
    snapshots = (
        parcel_orders.dropDuplicates(["id"])
        .where(F.col("shop_id").isNotNull())
        .groupBy("shop_id")
        .agg(F.sum("parcel_count").alias("_parcels"))
    )
    joined = surveys.join(issue_stats, "shop_id", "full_outer").join(snapshots, "shop_id", "full_outer")
    return joined.select(
        "shop_id",
        F.coalesce(F.col("responses"), F.lit(0)).cast("bigint").alias("responses"),
        "mean_msat",
        F.when(F.col("_banded") > 0, F.lit(100.0) * (F.col("_promoters") - F.col("_detractors")) / F.col("_banded")).alias("nps"),
        F.coalesce(F.col("issues"), F.lit(0)).cast("bigint").alias("issues"),
        F.coalesce(F.col("_comp"), F.lit(0)).cast("decimal(18,2)").alias("compensation"),
        F.coalesce(F.col("_parcels"), F.lit(0)).cast("bigint").alias("snapshot_parcels"),
    )


def build_merchant_health(spark: SparkSession, root: str) -> DataFrame:
    return merchant_health(
        read_source(spark, root, "merchant_nps"), current_issue_table(spark, root), read_source(spark, root, "parcel_orders")
    )


MERCHANT_HEALTH_SQL = f"""
WITH s AS (
    SELECT shop_id, count(*) AS responses, avg(msat_score) FILTER (WHERE msat_score BETWEEN 1 AND 5) AS mean_msat,
           count(*) FILTER (WHERE nps_score BETWEEN 0 AND 10) AS banded,
           count(*) FILTER (WHERE nps_score BETWEEN 9 AND 10) AS promoters,
           count(*) FILTER (WHERE nps_score BETWEEN 0 AND 6) AS detractors
    FROM (SELECT DISTINCT * FROM merchant_nps) m WHERE shop_id IS NOT NULL GROUP BY 1
), i AS (
    SELECT shop_id, count(DISTINCT issue_id) AS issues, sum(compensation_amount) AS comp
    FROM ({ISSUE_CURRENT_STATE_SQL}) c WHERE shop_id IS NOT NULL GROUP BY 1
), p AS (
    SELECT shop_id, sum(parcel_count) AS parcels FROM (SELECT DISTINCT * FROM parcel_orders) o
    WHERE shop_id IS NOT NULL GROUP BY 1
), k AS (SELECT shop_id FROM s UNION SELECT shop_id FROM i UNION SELECT shop_id FROM p)
SELECT k.shop_id, COALESCE(s.responses, 0) AS responses, s.mean_msat,
       CASE WHEN s.banded > 0 THEN 100.0 * (s.promoters - s.detractors) / s.banded END AS nps,
       COALESCE(i.issues, 0) AS issues, CAST(COALESCE(i.comp, 0) AS DECIMAL(18,2)) AS compensation,
       CAST(COALESCE(p.parcels, 0) AS BIGINT) AS snapshot_parcels
FROM k LEFT JOIN s USING (shop_id) LEFT JOIN i USING (shop_id) LEFT JOIN p USING (shop_id)
"""


def csat_by_issue_outcome(customer_nps: DataFrame, current_enriched: DataFrame) -> DataFrame:
    """Customer satisfaction by what happened to the parcel's issues: none, within SLA, or breached."""
    outcomes = current_enriched.where(F.col("parcel_id").isNotNull()).groupBy(F.col("parcel_id").alias("_parcel")).agg(
        F.max(F.col("custom_sla_status") == "SLA Breached").alias("_breached")
    )
    responses = different_rows(customer_nps.where(F.col("parcel_id").isNotNull()), ["parcel_id", "csat_score", "nps_score"])
    joined = responses.join(outcomes, responses["parcel_id"] == outcomes["_parcel"], "left")
    outcome = (
        F.when(F.col("_parcel").isNull(), F.lit("no_issue"))
        .when(F.col("_breached"), F.lit("breached"))
        .otherwise(F.lit("within_sla"))
    )
    sat = F.col("csat_score")
    return joined.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(sat.between(*CSAT_SCALE), 1)).alias("scored"),
        F.avg(F.when(sat.between(*CSAT_SCALE), sat.cast("double"))).alias("mean_csat"),
        F.count(F.when(F.col("nps_score").between(1, 3), 1)).alias("detractors"),
    )


def build_csat_by_issue_outcome(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    return csat_by_issue_outcome(read_source(spark, root, "customer_nps"), build_current_enriched_issues(spark, root, as_of))


CSAT_BY_ISSUE_OUTCOME_SQL = f"""
WITH o AS (SELECT parcel_id, bool_or(custom_sla_status = 'SLA Breached') AS breached
           FROM ({CURRENT_ENRICHED_ISSUES_SQL}) e WHERE parcel_id IS NOT NULL GROUP BY 1)
SELECT CASE WHEN o.parcel_id IS NULL THEN 'no_issue' WHEN o.breached THEN 'breached' ELSE 'within_sla' END AS outcome,
       count(*) AS responses, count(*) FILTER (WHERE csat_score BETWEEN 1 AND 5) AS scored,
       avg(csat_score) FILTER (WHERE csat_score BETWEEN 1 AND 5) AS mean_csat,
       count(*) FILTER (WHERE nps_score BETWEEN 1 AND 3) AS detractors
FROM (SELECT DISTINCT * FROM customer_nps) c LEFT JOIN o USING (parcel_id)
WHERE c.parcel_id IS NOT NULL GROUP BY 1
"""


def issue_date_anomalies(issues: DataFrame, rules: IssueRules = ISSUE_RULES) -> DataFrame:
    """Issue rows whose resolution date is a placeholder or precedes the issue's creation."""
    res = F.col("resolution_date")
    anomaly = (
        F.when(res <= F.lit(rules.solved_after).cast("timestamp_ntz"), F.lit("placeholder"))
        .when(res < F.col("issue_created_at"), F.lit("before_created"))
    )
    return (
        issues.where(res.isNotNull())
        .select("issue_id", "last_status_updated_at", "issue_created_at", "resolution_date", anomaly.alias("anomaly"))
        .where(F.col("anomaly").isNotNull())
        .distinct()
    )


def build_issue_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return issue_date_anomalies(read_source(spark, root, "issues"))


ISSUE_DATE_ANOMALIES_SQL = """
SELECT DISTINCT issue_id, last_status_updated_at, issue_created_at, resolution_date,
       CASE WHEN resolution_date <= TIMESTAMP '2020-01-01 00:00:00' THEN 'placeholder' ELSE 'before_created' END AS anomaly
FROM issues
WHERE resolution_date IS NOT NULL
  AND (resolution_date <= TIMESTAMP '2020-01-01 00:00:00' OR resolution_date < issue_created_at)
"""


def unmatched_hubs(issues: DataFrame, customer_nps: DataFrame, merchant_nps: DataFrame, zone_info: DataFrame) -> DataFrame:
    """Hub names used by issues and surveys that the zone lookup does not know (case ignored)."""
    refs = union_all(
        [
            issues.select(F.lit("issues.current_or_responsible_hub").alias("source_column"), F.col("current_or_responsible_hub").alias("hub")),
            issues.select(F.lit("issues.pickub_hub").alias("source_column"), F.col("pickub_hub").alias("hub")),
            customer_nps.select(F.lit("customer_nps.delivery_hub").alias("source_column"), F.col("delivery_hub").alias("hub")),
            merchant_nps.select(F.lit("merchant_nps.pickup_hub").alias("source_column"), F.col("pickup_hub").alias("hub")),
        ]
    ).where(F.col("hub").isNotNull())
    counts = refs.groupBy("source_column", "hub").agg(F.count(F.lit(1)).alias("rows"))
    known = zone_info.where(F.col("hub_name").isNotNull()).select(F.lower("hub_name").alias("_known")).distinct()
    return lookup_join(counts, known, F.lower(counts["hub"]) == known["_known"], how="left_anti")


def build_unmatched_hubs(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_hubs(
        read_source(spark, root, "issues"),
        read_source(spark, root, "customer_nps"),
        read_source(spark, root, "merchant_nps"),
        read_source(spark, root, "zone_info"),
    )


UNMATCHED_HUBS_SQL = """
SELECT source_column, hub, count(*) AS rows FROM (
    SELECT 'issues.current_or_responsible_hub' AS source_column, current_or_responsible_hub AS hub FROM issues
    UNION ALL SELECT 'issues.pickub_hub', pickub_hub FROM issues
    UNION ALL SELECT 'customer_nps.delivery_hub', delivery_hub FROM customer_nps
    UNION ALL SELECT 'merchant_nps.pickup_hub', pickup_hub FROM merchant_nps
) r
WHERE hub IS NOT NULL AND lower(hub) NOT IN (SELECT lower(hub_name) FROM zone_info WHERE hub_name IS NOT NULL)
GROUP BY 1, 2
"""


def approx_distinct_parcels_by_hub(issues: DataFrame, rsd: float = 0.01, rules: IssueRules = ISSUE_RULES) -> DataFrame:
    """Estimated distinct parcels with issues per responsible hub (HyperLogLog++), with exact row counts."""
    hub = assign_owner(F.col("current_or_responsible_hub"), F.col("pickub_hub"), F.col("issue_group"), rules)
    return issues.groupBy(hub.alias("hub")).agg(
        F.approx_count_distinct("parcel_id", rsd).cast("double").alias("parcels_estimate"),
        F.count(F.lit(1)).alias("issue_rows"),
    )


def build_approx_distinct_parcels_by_hub(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_parcels_by_hub(read_source(spark, root, "issues"))


def approx_resolution_quantiles(current: DataFrame, accuracy: int = 10_000, rules: IssueRules = ISSUE_RULES) -> DataFrame:
    """Approximate median, p90 and p99 resolution hours per issue group, from mergeable quantile sketches."""
    res = F.col("resolution_date")
    kept = current.where((res > F.lit(rules.solved_after).cast("timestamp_ntz")) & (res >= F.col("issue_created_at")))
    hours = seconds_between(F.col("issue_created_at"), res) / 3600.0
    return (
        kept.groupBy(F.lower("issue_group").alias("issue_group"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(hours, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy).alias("_q"),
        )
        .select("issue_group", "n", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"))
    )


def build_approx_resolution_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_resolution_quantiles(current_issue_table(spark, root))


def heavy_hitter_shops(issues: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants with at least ``share`` of all issue rows.

    Counts come from one aggregation pass with map-side combining, so a shop
    holding a large share costs one partial row per task.  The total row count
    is a separate scalar (answered from file footers for plain scans).
    """
    total = issues.count()
    counts = issues.where(F.col("shop_id").isNotNull()).groupBy("shop_id").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= F.lit(share * total)).select(
        "shop_id",
        F.col("_rows").cast("double").alias("rows_estimate"),
        (F.col("_rows") / F.lit(float(max(total, 1)))).alias("share_estimate"),
    )


def build_heavy_hitter_shops(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_shops(read_source(spark, root, "issues"))


def issue_status_history(issues: DataFrame) -> DataFrame:
    """Each status an issue passed through, when it entered and left it, and the hours it stayed.

    The update feed adds a row per update; updates that leave the status as it was
    belong to the same stay, and a stay lasts until the status changes.  The window
    is keyed by issue, and an issue has a handful of updates, so no key is large.
    The latest status has no end and ``is_current`` set.
    """
    updates = issues.select("issue_id", "last_status_updated_at", "issue_status").distinct()
    per_issue = Window.partitionBy("issue_id").orderBy(F.col("last_status_updated_at"), F.col("issue_status").asc_nulls_first())
    before = F.lag(F.struct("issue_status")).over(per_issue)
    updates = updates.withColumn("_before", before).where("_before IS NULL OR NOT _before.issue_status <=> issue_status")
    nxt = F.lead("last_status_updated_at").over(per_issue)
    return updates.select(
        "issue_id",
        "issue_status",
        F.col("last_status_updated_at").alias("entered_at"),
        nxt.alias("left_at"),
    ).select(
        "issue_id",
        "issue_status",
        "entered_at",
        "left_at",
        (seconds_between(F.col("entered_at"), F.col("left_at")) / 3600.0).alias("hours"),
        F.col("left_at").isNull().alias("is_current"),
    )


def build_issue_status_history(spark: SparkSession, root: str) -> DataFrame:
    return issue_status_history(read_source(spark, root, "issues"))


ISSUE_STATUS_HISTORY_SQL = """
SELECT issue_id, issue_status, last_status_updated_at AS entered_at,
       lead(last_status_updated_at) OVER w AS left_at,
       date_diff('microsecond', last_status_updated_at, lead(last_status_updated_at) OVER w) / 3600000000.0 AS hours,
       lead(last_status_updated_at) OVER w IS NULL AS is_current
FROM (SELECT * FROM (SELECT *, lag(issue_status) OVER v AS before, row_number() OVER v AS number
                     FROM (SELECT DISTINCT issue_id, last_status_updated_at, issue_status FROM issues)
                     WINDOW v AS (PARTITION BY issue_id ORDER BY last_status_updated_at, issue_status NULLS FIRST))
      WHERE number = 1 OR before IS DISTINCT FROM issue_status) u
WINDOW w AS (PARTITION BY issue_id ORDER BY last_status_updated_at, issue_status NULLS FIRST)
"""

"""Helpdesk ticket jobs: first wrap-ups, classified tickets and ticket reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlens.functions import brand_of, first_of_month, is_digits, parse_id, seconds_between, week_year_label
from courierlens.functions.columns import override_or_route
from courierlens.operators.lookups import join_on_numeric_text
from courierlens.operators import first_per_key
from courierlens.operators.quantiles import nearest_rank_percentiles
from courierlens.operators.sessions import sessionize
from courierlens.plans.common import as_of_literal, publish, sql_as_of, sql_week_year
from courierlens.rules import DEFAULT_AS_OF, WRAPUP_RULES, WrapupRules
from courierlens.sources import read_source, schema_of

EMAIL_COLUMNS = tuple(schema_of("email").fieldNames())


def _classified_schema():
    from pyspark.sql.types import StringType, StructField, StructType

    fields = []
    for f in schema_of("email").fields:
        if f.name == "full_name":
            fields += [StructField(n, StringType()) for n in ("sr_reason", "sr_type", "sr_subtype")]
        fields.append(f)
    return StructType(fields)


CLASSIFIED_COLUMNS = _classified_schema()


def first_email_wrapup(wrapup: DataFrame, rules: WrapupRules = WRAPUP_RULES) -> DataFrame:
    """Earliest eligible email wrap-up per identifier string.

    Eligible: on or after the cut-off, source 'Email' in any case (white space
    counts) and an all-digit identifier.  The filter runs before ranking, so an
    earlier ineligible row never wins.  Ties on the time are broken on the
    classification values so that every run picks the same row.
    """
    eligible = (
        (F.col("date") >= F.lit(rules.not_before).cast("timestamp_ntz"))
        & (F.lower(F.col("source")) == rules.email_source)
        & is_digits(F.col("identifier"))
    )
    order = [
        F.col("date").asc(),
        F.col("sr_reason").asc_nulls_first(),
        F.col("type").asc_nulls_first(),
        F.col("sub_type").asc_nulls_first(),
    ]
    first = first_per_key(wrapup, ["identifier"], order, where=eligible)
    return first.select(
        "identifier",
        parse_id(F.col("identifier")).alias("ticket_id"),
        "date",
        "sr_reason",
        "type",
        "sub_type",
    )


def build_first_email_wrapup(spark: SparkSession, root: str) -> DataFrame:
    return first_email_wrapup(read_source(spark, root, "wrapup"))


FIRST_EMAIL_WRAPUP_SQL = """
SELECT identifier, TRY_CAST(identifier AS BIGINT) AS ticket_id, date, sr_reason, type, sub_type
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY identifier
        ORDER BY date, sr_reason NULLS FIRST, type NULLS FIRST, sub_type NULLS FIRST) AS rn
    FROM wrapup
    WHERE date >= TIMESTAMP '2022-09-18 00:00:00'
      AND lower(source) = 'email'
      AND regexp_full_match(identifier, '[0-9]+')
) ranked
WHERE rn = 1
"""


def _route(wrapup_col: str, redx_col: str, mokam_col: str, shopup_col: str):
    """The wrap-up value when present, else the brand column the raw mail group selects."""
    routes = {"RedX": F.col(redx_col), "Mokam Support": F.col(mokam_col)}
    return override_or_route(F.col(wrapup_col), F.col("mail_group"), routes, F.col(shopup_col))


def classified_tickets(email: DataFrame, first_wrapups: DataFrame, keep_wrapup_reason: bool = False) -> DataFrame:
    """Every ticket with its brand and service reason, type and subtype.

    A ticket joins every first wrap-up whose identifier reads as its id ('7' and
    '007' both match ticket 7) and is kept when none does.  Each classification
    value falls back on its own to the ticket's brand column, chosen by the raw
    mail group; an empty string is a value and wins.
    """
    wu = first_wrapups.select(
        F.col("identifier").alias("_wu_identifier"),
        F.col("sr_reason").alias("_wu_reason"),
        F.col("type").alias("_wu_type"),
        F.col("sub_type").alias("_wu_subtype"),
    )
    joined = join_on_numeric_text(email, wu, "ticket_id", "_wu_identifier")
    out = []
    for name in EMAIL_COLUMNS:
        if name == "mail_group":
            out.append(brand_of(F.col("mail_group")).alias("mail_group"))
        elif name == "full_name":
            out.append(_route("_wu_reason", "redx_sr_reason", "mokam_sr_reason", "shopup_sr_reason").alias("sr_reason"))
            out.append(_route("_wu_type", "redx_type", "mokam_type", "shopup_type").alias("sr_type"))
            out.append(_route("_wu_subtype", "redx_subtype", "mokam_subtype", "shopup_subtype").alias("sr_subtype"))
            out.append(F.col(name))
        else:
            out.append(F.col(name))
    if keep_wrapup_reason:
        out.append(F.col("_wu_reason").alias("wrapup_sr_reason"))
    return joined.select(*out)


def classified_table(spark: SparkSession, root: str) -> DataFrame:
    """The classified ticket table over the sources below ``root``, not stored."""
    return classified_tickets(read_source(spark, root, "email"), build_first_email_wrapup(spark, root))


def build_classified_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ``custom_email`` table and return it."""
    return publish(classified_table(spark, root), root, "custom_email")


_ROUTED = """
    COALESCE(wu.{wu}, CASE WHEN lower(e.mail_group) = 'redx' THEN e.redx_{col}
                          WHEN lower(e.mail_group) = 'mokam support' THEN e.mokam_{col}
                          ELSE e.shopup_{col} END) AS {out}"""

CLASSIFIED_TICKETS_SQL = f"""
WITH wu AS ({FIRST_EMAIL_WRAPUP_SQL})
SELECT e.ticket_id, e.mail_subject, e.mail_body_500, e.mail_status, e.priority, e.source, e.type, e.agent,
    CASE WHEN lower(e.mail_group) = 'redx' THEN 'RedX'
         WHEN lower(e.mail_group) = 'mokam support' THEN 'Mokam'
         ELSE 'ShopUp' END AS mail_group,
    e.created_time, e.due_by_time, e.resolved_time, e.closed_time, e.last_update_time, e.initial_response_time,
    e.agent_interactions, e.customer_interactions, e.resolution_status, e.first_response_status, e.tags,
    e.redx_sr_reason, e.redx_type, e.redx_subtype, e.mokam_sr_reason, e.mokam_type, e.mokam_subtype,
    e.shopup_sr_reason, e.shopup_type, e.shopup_subtype,
    {_ROUTED.format(wu="sr_reason", col="sr_reason", out="sr_reason")},
    {_ROUTED.format(wu="type", col="type", out="sr_type")},
    {_ROUTED.format(wu="sub_type", col="subtype", out="sr_subtype")},
    e.full_name, e.contact_id, e.remarks_500
FROM email e LEFT JOIN wu ON e.ticket_id = wu.ticket_id
"""


# ---------------------------------------------------------------------------------------------------------------
# Ticket reports.

# Unicode White_Space characters as a Java regular-expression class.
WHITE_SPACE = r"(?U)\s"
# The same class for DuckDB's regular expressions.
SQL_WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_white_space(col):
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def _tickets(email: DataFrame) -> DataFrame:
    """One row per ticket with brand and Sunday week (year of the Sunday, 'W', week).

    Rows equal in ticket id are copies, so only the id is compared and unused columns are never read.
    """
    return email.dropDuplicates(["ticket_id"]).withColumns(
        {"brand": brand_of(F.col("mail_group")), "week": week_year_label(F.col("created_time"))}
    )


def ticket_volume_weekly(classified: DataFrame) -> DataFrame:
    """Distinct tickets per Sunday week, brand and service reason."""
    return (
        classified.select(
            week_year_label(F.col("created_time")).alias("week"),
            F.col("mail_group").alias("brand"),
            "sr_reason",
            "ticket_id",
        )
        .groupBy("week", "brand", "sr_reason")
        .agg(F.count_distinct("ticket_id").alias("tickets"))
    )


def build_ticket_volume_weekly(spark: SparkSession, root: str) -> DataFrame:
    return ticket_volume_weekly(classified_table(spark, root))


TICKET_VOLUME_WEEKLY_SQL = f"""
SELECT {sql_week_year('created_time')} AS week, mail_group AS brand, sr_reason, count(DISTINCT ticket_id) AS tickets
FROM ({CLASSIFIED_TICKETS_SQL}) c GROUP BY 1, 2, 3
"""


def ticket_first_response(email: DataFrame) -> DataFrame:
    """First-response minutes per brand and week: counts, lower median and mean of responded tickets."""
    t = _tickets(email)
    responded = F.col("initial_response_time").isNotNull() & (F.col("initial_response_time") >= F.col("created_time"))
    minutes = seconds_between(F.col("created_time"), F.col("initial_response_time")) / 60.0
    counts = t.groupBy("brand", "week").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(responded, 1)).alias("responded"),
        F.count(F.when(F.col("initial_response_time") < F.col("created_time"), 1)).alias("negative"),
        F.avg(F.when(responded, minutes)).alias("mean_minutes"),
    )
    medians = nearest_rank_percentiles(t.where(responded), ["brand", "week"], minutes, {"median_minutes": 0.5})
    return counts.join(medians, ["brand", "week"], "left").select(
        "brand", "week", "tickets", "responded", "negative", "median_minutes", "mean_minutes"
    )


def build_ticket_first_response(spark: SparkSession, root: str) -> DataFrame:
    return ticket_first_response(read_source(spark, root, "email"))


def _sql_tickets() -> str:
    return f"""SELECT *, CASE WHEN lower(mail_group) = 'redx' THEN 'RedX' WHEN lower(mail_group) = 'mokam support'
        THEN 'Mokam' ELSE 'ShopUp' END AS brand, {sql_week_year('created_time')} AS week
        FROM (SELECT DISTINCT * FROM email) d"""


def _sql_nearest_rank(source: str, keys: str, value: str, p_num: int, p_den: int, out: str) -> str:
    """Value at position ceil(p n) per group, with integer arithmetic for the position."""
    return f"""SELECT {keys}, max(v) AS {out} FROM (
        SELECT {keys}, {value} AS v, row_number() OVER (PARTITION BY {keys} ORDER BY {value}) AS rn,
               count(*) OVER (PARTITION BY {keys}) AS n
        FROM {source}) r
    WHERE rn = (n * {p_num} + {p_den - 1}) // {p_den} GROUP BY {keys}"""


TICKET_FIRST_RESPONSE_SQL = f"""
WITH t AS ({_sql_tickets()}),
r AS (SELECT *, date_diff('microsecond', created_time, initial_response_time) / 60000000.0 AS m
      FROM t WHERE initial_response_time >= created_time),
med AS ({_sql_nearest_rank('r', 'brand, week', 'm', 1, 2, 'median_minutes')})
SELECT t.brand, t.week, count(*) AS tickets,
       count(*) FILTER (WHERE initial_response_time >= created_time) AS responded,
       count(*) FILTER (WHERE initial_response_time < created_time) AS negative,
       max(med.median_minutes) AS median_minutes,
       avg(date_diff('microsecond', created_time, initial_response_time) / 60000000.0)
           FILTER (WHERE initial_response_time >= created_time) AS mean_minutes
FROM t LEFT JOIN med ON t.brand = med.brand AND t.week IS NOT DISTINCT FROM med.week
GROUP BY 1, 2
"""


def ticket_resolution_hours(email: DataFrame) -> DataFrame:
    """Resolution hours of resolved tickets per brand and type: count, mean and nearest-rank p90."""
    t = _tickets(email)
    resolved = t.where(F.col("resolved_time").isNotNull() & (F.col("resolved_time") >= F.col("created_time")))
    hours = seconds_between(F.col("created_time"), F.col("resolved_time")) / 3600.0
    stats = resolved.groupBy("brand", "type").agg(F.count(F.lit(1)).alias("resolved"), F.avg(hours).alias("mean_hours"))
    p90 = nearest_rank_percentiles(resolved, ["brand", "type"], hours, {"p90_hours": 0.9})
    return stats.join(p90, (stats["brand"] == p90["brand"]) & stats["type"].eqNullSafe(p90["type"]), "left").select(
        stats["brand"], stats["type"], "resolved", "mean_hours", "p90_hours"
    )


def build_ticket_resolution_hours(spark: SparkSession, root: str) -> DataFrame:
    return ticket_resolution_hours(read_source(spark, root, "email"))


TICKET_RESOLUTION_HOURS_SQL = f"""
WITH r AS (SELECT *, date_diff('microsecond', created_time, resolved_time) / 3600000000.0 AS h
           FROM ({_sql_tickets()}) t WHERE resolved_time >= created_time),
p AS ({_sql_nearest_rank('r', 'brand, type', 'h', 9, 10, 'p90_hours')})
SELECT r.brand, r.type, count(*) AS resolved, avg(h) AS mean_hours, max(p.p90_hours) AS p90_hours
FROM r LEFT JOIN p ON r.brand = p.brand AND r.type IS NOT DISTINCT FROM p.type
GROUP BY 1, 2
"""


def open_ticket_backlog(email: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Open tickets as of ``as_of`` by brand, status and age in days."""
    clock = as_of_literal(as_of)
    t = _tickets(email).where(F.col("resolved_time").isNull() & (F.col("created_time") <= clock))
    return (
        t.withColumn("age_days", F.datediff(F.to_date(clock), F.to_date("created_time")))
        .groupBy("brand", "mail_status", "age_days")
        .agg(F.count_distinct("ticket_id").alias("tickets"))
    )


def build_open_ticket_backlog(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    return open_ticket_backlog(read_source(spark, root, "email"), as_of)


OPEN_TICKET_BACKLOG_SQL = f"""
SELECT brand, mail_status, CAST(date_diff('day', CAST(created_time AS DATE), CAST({sql_as_of()} AS DATE)) AS INTEGER) AS age_days,
       count(DISTINCT ticket_id) AS tickets
FROM ({_sql_tickets()}) t WHERE resolved_time IS NULL AND created_time <= {sql_as_of()}
GROUP BY 1, 2, 3
"""


def ticket_due_breaches(email: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Tickets that missed their due time per brand and week: resolved late, or still open past it."""
    clock = as_of_literal(as_of)
    t = _tickets(email)
    due = F.col("due_by_time")
    late = due.isNotNull() & F.coalesce(
        F.when(F.col("resolved_time").isNotNull(), F.col("resolved_time") > due).otherwise(clock > due), F.lit(False)
    )
    agg = t.groupBy("brand", "week").agg(
        F.count(F.when(due.isNotNull(), 1)).alias("with_due"), F.count(F.when(late, 1)).alias("breached")
    )
    return agg.withColumn("breach_rate", F.when(F.col("with_due") > 0, F.col("breached") / F.col("with_due")))


def build_ticket_due_breaches(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    return ticket_due_breaches(read_source(spark, root, "email"), as_of)


TICKET_DUE_BREACHES_SQL = f"""
SELECT brand, week, count(due_by_time) AS with_due,
       count(*) FILTER (WHERE due_by_time IS NOT NULL AND ((resolved_time IS NOT NULL AND resolved_time > due_by_time)
                        OR (resolved_time IS NULL AND {sql_as_of()} > due_by_time))) AS breached,
       CASE WHEN count(due_by_time) > 0 THEN count(*) FILTER (WHERE due_by_time IS NOT NULL AND
            ((resolved_time IS NOT NULL AND resolved_time > due_by_time) OR (resolved_time IS NULL AND {sql_as_of()} > due_by_time)))
            / count(due_by_time) END AS breach_rate
FROM ({_sql_tickets()}) t GROUP BY 1, 2
"""


def email_agent_load(email: DataFrame) -> DataFrame:
    """Tickets, interactions and resolutions per email agent and week (NULL agent: unassigned)."""
    return (
        _tickets(email)
        .groupBy("agent", "week")
        .agg(
            F.count_distinct("ticket_id").alias("tickets"),
            F.coalesce(F.sum("agent_interactions"), F.lit(0)).cast("bigint").alias("agent_interactions"),
            F.coalesce(F.sum("customer_interactions"), F.lit(0)).cast("bigint").alias("customer_interactions"),
            F.count("resolved_time").alias("resolved"),
        )
    )


def build_email_agent_load(spark: SparkSession, root: str) -> DataFrame:
    return email_agent_load(read_source(spark, root, "email"))


EMAIL_AGENT_LOAD_SQL = f"""
SELECT agent, week, count(DISTINCT ticket_id) AS tickets, COALESCE(sum(agent_interactions), 0) AS agent_interactions,
       COALESCE(sum(customer_interactions), 0) AS customer_interactions, count(resolved_time) AS resolved
FROM ({_sql_tickets()}) t GROUP BY 1, 2
"""


def repeat_contacts(email: DataFrame) -> DataFrame:
    """Contacts with two or more distinct tickets, their time span and brands."""
    contact = F.col("contact_id")
    return (
        email.where(contact.isNotNull() & (contact != ""))
        .groupBy("contact_id")
        .agg(
            F.count_distinct("ticket_id").alias("tickets"),
            F.min("created_time").alias("first_created"),
            F.max("created_time").alias("last_created"),
            F.sort_array(F.collect_set(brand_of(F.col("mail_group")))).alias("brands"),
        )
        .where(F.col("tickets") >= 2)
    )


def build_repeat_contacts(spark: SparkSession, root: str) -> DataFrame:
    return repeat_contacts(read_source(spark, root, "email"))


REPEAT_CONTACTS_SQL = f"""
SELECT contact_id, count(DISTINCT ticket_id) AS tickets, min(created_time) AS first_created,
       max(created_time) AS last_created, list_sort(list_distinct(list(brand))) AS brands
FROM ({_sql_tickets()}) t WHERE contact_id IS NOT NULL AND contact_id <> ''
GROUP BY 1 HAVING count(DISTINCT ticket_id) >= 2
"""


def ticket_tag_counts(email: DataFrame) -> DataFrame:
    """Distinct tickets per tag; tags are comma separated, trimmed and lower-cased, empty ones dropped."""
    tags = email.select("ticket_id", F.explode(F.split(F.col("tags"), ",")).alias("_raw"))
    tag = F.lower(strip_white_space(F.col("_raw")))
    return (
        tags.select("ticket_id", tag.alias("tag"))
        .where(F.col("tag") != "")
        .groupBy("tag")
        .agg(F.count_distinct("ticket_id").alias("tickets"))
    )


def build_ticket_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    return ticket_tag_counts(read_source(spark, root, "email"))


TICKET_TAG_COUNTS_SQL = f"""
SELECT tag, count(DISTINCT ticket_id) AS tickets FROM (
    SELECT ticket_id, lower(regexp_replace(unnest(string_split(tags, ',')), '^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g')) AS tag
    FROM email WHERE tags IS NOT NULL) t
WHERE tag <> '' GROUP BY 1
"""


def wrapup_reason_mix(wrapup: DataFrame) -> DataFrame:
    """Monthly mix of wrap-up reasons per channel, with each reason's share of the channel's month.

    The share's denominator is a window over the aggregated rows, a few per
    channel and month, never over the raw wrap-ups.
    """
    counts = (
        wrapup.select(
            F.lower(strip_white_space(F.col("source"))).alias("channel"),
            first_of_month(F.col("date")).alias("month"),
            "sr_reason",
        )
        .groupBy("channel", "month", "sr_reason")
        .agg(F.count(F.lit(1)).alias("wrapups"))
    )
    return counts.withColumn("share", F.col("wrapups") / F.sum("wrapups").over(Window.partitionBy("channel", "month")))


def build_wrapup_reason_mix(spark: SparkSession, root: str) -> DataFrame:
    return wrapup_reason_mix(read_source(spark, root, "wrapup"))


WRAPUP_REASON_MIX_SQL = f"""
SELECT channel, month, sr_reason, count(*) AS wrapups,
       count(*) / sum(count(*)) OVER (PARTITION BY channel, month) AS share
FROM (SELECT lower(regexp_replace(source, '^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g')) AS channel,
             CAST(date_trunc('month', date) AS DATE) AS month, sr_reason FROM wrapup) w
GROUP BY 1, 2, 3
"""


def reason_source_audit(classified_with_wrapup: DataFrame) -> DataFrame:
    """Per brand: where the service reason came from (first wrap-up, the ticket's own fields, or nowhere)."""
    from_wrapup = F.col("wrapup_sr_reason").isNotNull()
    reason = F.col("sr_reason")
    return classified_with_wrapup.groupBy(F.col("mail_group").alias("brand")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(from_wrapup, 1)).alias("from_wrapup"),
        F.count(F.when(~from_wrapup & reason.isNotNull(), 1)).alias("from_ticket"),
        F.count(F.when(reason.isNull(), 1)).alias("missing"),
        F.count(F.when(reason == "", 1)).alias("empty"),
    )


def build_reason_source_audit(spark: SparkSession, root: str) -> DataFrame:
    email = read_source(spark, root, "email")
    return reason_source_audit(classified_tickets(email, build_first_email_wrapup(spark, root), keep_wrapup_reason=True))


REASON_SOURCE_AUDIT_SQL = f"""
WITH wu AS ({FIRST_EMAIL_WRAPUP_SQL}),
c AS (
    SELECT CASE WHEN lower(e.mail_group) = 'redx' THEN 'RedX' WHEN lower(e.mail_group) = 'mokam support' THEN 'Mokam'
                ELSE 'ShopUp' END AS brand,
           wu.sr_reason AS w,
           COALESCE(wu.sr_reason, CASE WHEN lower(e.mail_group) = 'redx' THEN e.redx_sr_reason
                                       WHEN lower(e.mail_group) = 'mokam support' THEN e.mokam_sr_reason
                                       ELSE e.shopup_sr_reason END) AS r
    FROM email e LEFT JOIN wu ON e.ticket_id = wu.ticket_id
)
SELECT brand, count(*) AS rows, count(w) AS from_wrapup, count(*) FILTER (WHERE w IS NULL AND r IS NOT NULL) AS from_ticket,
       count(*) FILTER (WHERE r IS NULL) AS missing, count(*) FILTER (WHERE r = '') AS empty
FROM c GROUP BY 1
"""


def orphan_wrapups(first_wrapups: DataFrame, email: DataFrame) -> DataFrame:
    """First email wrap-ups whose identifier matches no ticket (or reads as no 64-bit number)."""
    tickets = email.select(F.col("ticket_id").alias("_ticket")).distinct()
    return first_wrapups.join(tickets, first_wrapups["ticket_id"] == tickets["_ticket"], "left_anti").select(
        "identifier", "ticket_id", "date"
    )


def build_orphan_wrapups(spark: SparkSession, root: str) -> DataFrame:
    return orphan_wrapups(build_first_email_wrapup(spark, root), read_source(spark, root, "email"))


ORPHAN_WRAPUPS_SQL = f"""
SELECT identifier, ticket_id, date FROM ({FIRST_EMAIL_WRAPUP_SQL}) w
WHERE ticket_id IS NULL OR ticket_id NOT IN (SELECT ticket_id FROM email WHERE ticket_id IS NOT NULL)
"""


def wrapup_identifier_quarantine(wrapup: DataFrame, rules: WrapupRules = WRAPUP_RULES) -> DataFrame:
    """Email wrap-ups whose identifier can never name a ticket, with the reason, repeats kept."""
    ident = F.col("identifier")
    problem = (
        F.when(ident.isNull() | (ident == ""), F.lit("missing"))
        .when(~is_digits(ident), F.lit("not_digits"))
        .when(parse_id(ident).isNull(), F.lit("too_long"))
    )
    return (
        wrapup.where(F.lower(F.col("source")) == rules.email_source)
        .select("date", "identifier", "source", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def build_wrapup_identifier_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantined wrap-ups to their own table and return it."""
    return publish(wrapup_identifier_quarantine(read_source(spark, root, "wrapup")), root, "wrapup_identifier_quarantine")


WRAPUP_IDENTIFIER_QUARANTINE_SQL = """
SELECT date, identifier, source,
       CASE WHEN identifier IS NULL OR identifier = '' THEN 'missing'
            WHEN NOT regexp_full_match(identifier, '[0-9]+') THEN 'not_digits'
            ELSE 'too_long' END AS problem
FROM wrapup
WHERE lower(source) = 'email'
  AND (identifier IS NULL OR identifier = '' OR NOT regexp_full_match(identifier, '[0-9]+')
       OR TRY_CAST(identifier AS BIGINT) IS NULL)
"""


def approx_first_response_quantiles(email: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile first-response minutes per brand and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large brand
    is summarised map-side; rank error is at most 1 / ``accuracy`` of the group.
    """
    responded = F.col("initial_response_time").isNotNull() & (F.col("initial_response_time") >= F.col("created_time"))
    minutes = seconds_between(F.col("created_time"), F.col("initial_response_time")) / 60.0
    rows = email.where(responded).select(
        brand_of(F.col("mail_group")).alias("brand"), first_of_month(F.col("created_time")).alias("month"), minutes.alias("_m")
    )
    return rows.groupBy("brand", "month").agg(
        F.count(F.lit(1)).alias("responded"),
        F.percentile_approx("_m", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("_q"),
    ).select("brand", "month", "responded", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes"))


def build_approx_first_response_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_first_response_quantiles(read_source(spark, root, "email"))


def approx_weekly_contacts(email: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct contacts (HyperLogLog++) and exact distinct tickets per brand and week."""
    contact = F.col("contact_id")
    rows = email.select(
        brand_of(F.col("mail_group")).alias("brand"),
        week_year_label(F.col("created_time")).alias("week"),
        F.when(contact != "", contact).alias("_contact"),
        "ticket_id",
    )
    # Two aggregates: beside an exact distinct count, Spark would keep a sketch per ticket.
    sketches = rows.groupBy("brand", "week").agg(F.approx_count_distinct("_contact", rsd).cast("double").alias("contacts_estimate"))
    exact = rows.groupBy("brand", "week").agg(F.count_distinct("ticket_id").alias("tickets"))
    exact = exact.withColumnsRenamed({"brand": "_brand", "week": "_week"})
    same = sketches["brand"].eqNullSafe(exact["_brand"]) & sketches["week"].eqNullSafe(exact["_week"])
    return sketches.join(exact, same).select("brand", "week", "contacts_estimate", "tickets")


def build_approx_weekly_contacts(spark: SparkSession, root: str) -> DataFrame:
    return approx_weekly_contacts(read_source(spark, root, "email"))


def first_contact_resolution(email: DataFrame, days: int = 7) -> DataFrame:
    """Share of tickets not followed by another ticket from the same contact within ``days`` days.

    Per brand and Sunday week of creation: tickets with a contact, the ones
    repeated (the contact opened another ticket later, at most ``days`` days
    after), and the first-contact resolution rate.  A ticket is repeated exactly
    when it is not the last of its contact's session of tickets separated by at
    most ``days`` days, so the sliced sessioniser does the work and a contact
    with very many tickets is still spread over many tasks.
    """
    contact = F.col("contact_id")
    tickets = (
        email.where(contact.isNotNull() & (contact != "") & F.col("created_time").isNotNull())
        .select("contact_id", "ticket_id", "created_time", "mail_group")
        .distinct()
    )
    sessions = sessionize(tickets, "contact_id", "created_time", days * 86_400, bucket=F.to_date("created_time"))
    ends = sessions.groupBy("contact_id", "session_start").agg(F.max("created_time").alias("_end"))
    marked = sessions.join(ends, ["contact_id", "session_start"]).select(
        brand_of(F.col("mail_group")).alias("brand"),
        week_year_label(F.col("created_time")).alias("week"),
        "ticket_id",
        (F.col("created_time") < F.col("_end")).alias("_repeated"),
    )
    agg = marked.groupBy("brand", "week").agg(
        F.count_distinct("ticket_id").alias("tickets"),
        F.count_distinct(F.when(F.col("_repeated"), F.col("ticket_id"))).alias("repeated"),
    )
    return agg.withColumn("fcr_rate", F.lit(1.0) - F.col("repeated") / F.col("tickets"))


def build_first_contact_resolution(spark: SparkSession, root: str) -> DataFrame:
    return first_contact_resolution(read_source(spark, root, "email"))


FIRST_CONTACT_RESOLUTION_SQL = f"""
WITH t AS (
    SELECT DISTINCT contact_id, ticket_id, created_time, mail_group FROM email
    WHERE contact_id IS NOT NULL AND contact_id <> '' AND created_time IS NOT NULL
), m AS (
    SELECT CASE WHEN lower(mail_group) = 'redx' THEN 'RedX' WHEN lower(mail_group) = 'mokam support' THEN 'Mokam'
                ELSE 'ShopUp' END AS brand,
           {sql_week_year('created_time')} AS week, ticket_id,
           EXISTS (SELECT 1 FROM t AS later WHERE later.contact_id = t.contact_id AND later.created_time > t.created_time
                   AND later.created_time <= t.created_time + INTERVAL 7 DAY) AS repeated
    FROM t
)
SELECT brand, week, count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT CASE WHEN repeated THEN ticket_id END) AS repeated,
       1.0 - count(DISTINCT CASE WHEN repeated THEN ticket_id END) / count(DISTINCT ticket_id) AS fcr_rate
FROM m GROUP BY 1, 2
"""

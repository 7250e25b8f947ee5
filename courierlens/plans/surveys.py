"""Survey jobs: satisfaction and NPS reasons, the unified response table and survey reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlens.functions import (
    calendar_week_label,
    score_band,
    sunday_of,
    sunday_week_number,
    week_year_label,
)
from courierlens.operators import conform, different_rows, top_n_per_group, union_all, unpivot_flags
from courierlens.rules import (
    CSAT_NO_REASON,
    CSAT_SCALE,
    CUSTOMER_CSAT_REASONS,
    CUSTOMER_NPS_BANDS,
    CUSTOMER_NPS_FLAGS,
    MERCHANT_CSAT_REASONS,
    MERCHANT_NPS_BANDS,
    MERCHANT_NPS_FLAGS,
    NPS_NO_REASON,
    nps_label,
)
from courierlens.sources import read_source
from courierlens.functions.columns import no_reason_branch
from courierlens.plans.common import publish, sql_calendar_week

# How each audience's columns map onto the shared survey columns.
CUSTOMER = {
    "report_for": "Customer",
    "id": "campaign_id",
    "type": "type",
    "subject": "parcel_id",
    "sat_score": "csat_score",
    "sat_reason": "reason_csat",
    "sat_remarks": "additoinal_csat_remarks_500",
    "hub": "delivery_hub",
    "zone": "delivery_zone_name",
    "sat_reasons": CUSTOMER_CSAT_REASONS,
    "nps_flags": CUSTOMER_NPS_FLAGS,
    "bands": CUSTOMER_NPS_BANDS,
}
MERCHANT = {
    "report_for": "Merchant",
    "id": "campaign_answer_id",
    "type": "msat_type",
    "subject": "shop_id",
    "sat_score": "msat_score",
    "sat_reason": "reason_msat",
    "sat_remarks": "additoinal_msat_remarks_500",
    "hub": "pickup_hub",
    "zone": "pickup_zone",
    "sat_reasons": MERCHANT_CSAT_REASONS,
    "nps_flags": MERCHANT_NPS_FLAGS,
    "bands": MERCHANT_NPS_BANDS,
}


def _agent_columns(audience: dict) -> list[Column]:
    if audience is CUSTOMER:
        return [F.col("agent_id").cast("string").alias("agent_id"), F.col("agent_name").cast("string").alias("agent_name")]
    return [F.lit("N/A").alias("agent_id"), F.lit("N/A").alias("agent_name")]


def csat_reason_rows(df: DataFrame, a: dict) -> DataFrame:
    """One audience's satisfaction reason rows (before the set is formed), from one scan; works on streams too."""
    branches = [(CSAT_NO_REASON, no_reason_branch(F.col(a["sat_score"]), F.col(a["sat_reason"])))]
    branches += [(label, F.col(flag) == 1) for flag, label in a["sat_reasons"]]
    keep = [
        F.lit(a["report_for"]).alias("report_for"),
        F.col(a["id"]).cast("bigint").alias("campaign_id"),
        F.col("response_created_at"),
        F.col(a["type"]).alias("type"),
        F.col(a["subject"]).cast("bigint").alias("parcel_or_shop_id"),
        F.col(a["sat_score"]).cast("int").alias("csat_response_type"),
        F.col(a["sat_remarks"]).alias("additoinal_csat_remarks_500"),
        F.col(a["hub"]).alias("delivery_or_pickup_hub"),
        F.col(a["zone"]).alias("delivery_or_pickup_zone_name"),
        *_agent_columns(a),
    ]
    return unpivot_flags(df, keep, branches, "csat_reason")


CSAT_REASON_COLUMNS = (
    "report_for", "csat_reason", "campaign_id", "response_created_at", "type", "parcel_or_shop_id",
    "csat_response_type", "additoinal_csat_remarks_500", "delivery_or_pickup_hub",
    "delivery_or_pickup_zone_name", "agent_id", "agent_name",
)


def _reason_set(
    customer_nps: DataFrame, merchant_nps: DataFrame, reason_rows: Callable[[DataFrame, dict], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """The different reason rows of both audiences.

    Responses are dealt out by their id before they become a row for each reason, so
    their texts are shuffled once.  No row of one audience equals one of the other.
    """
    return union_all([
        reason_rows(responses.repartition(a["id"], "response_created_at"), a).select(*columns).distinct()
        for responses, a in ((customer_nps, CUSTOMER), (merchant_nps, MERCHANT))
    ])


def csat_reasons(customer_nps: DataFrame, merchant_nps: DataFrame) -> DataFrame:
    """One row per satisfaction response and reason, both audiences, as a set.

    A reason flag equal to 1 emits its reason whatever the score; a scored
    response with blank reason text also emits 'No reason selected'.  Each input
    is scanned once.
    """
    return _reason_set(customer_nps, merchant_nps, csat_reason_rows, CSAT_REASON_COLUMNS)


def csat_reason_table(spark: SparkSession, root: str) -> DataFrame:
    """The ``csat_response_temp`` table over the sources below ``root``, not stored."""
    return csat_reasons(read_source(spark, root, "customer_nps"), read_source(spark, root, "merchant_nps"))


def build_csat_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ``csat_response_temp`` table and return it."""
    return publish(csat_reason_table(spark, root), root, "csat_response_temp")


def nps_reason_rows(df: DataFrame, a: dict) -> DataFrame:
    """One audience's NPS reason rows with bands (before the set is formed), from one scan; works on streams too."""
    bands = a["bands"]
    no_reason = no_reason_branch(F.col("nps_score"), F.col("reasons_of_nps_score"), bands.no_reason_min)
    branches = [(NPS_NO_REASON, no_reason)] + [(nps_label(flag), F.col(flag) == 1) for flag in a["nps_flags"]]
    keep = [
        F.lit(a["report_for"]).alias("report_for"),
        F.col(a["id"]).cast("bigint").alias("campaign_id"),
        F.col("response_created_at"),
        F.col(a["type"]).alias("type"),
        F.col(a["subject"]).cast("bigint").alias("parcel_or_shop_id"),
        F.col("nps_score").cast("int").alias("nps_score"),
        score_band(F.col("nps_score"), bands, echo_out_of_range=True).alias("nps_response_type"),
        F.col("additoinal_nps_remarks_500"),
        F.col(a["hub"]).alias("delivery_or_pickup_hub"),
        F.col(a["zone"]).alias("delivery_or_pickup_zone_name"),
        *_agent_columns(a),
    ]
    return unpivot_flags(df, keep, branches, "nps_reason")


NPS_REASON_COLUMNS = (
    "report_for", "nps_reason", "campaign_id", "response_created_at", "type", "parcel_or_shop_id", "nps_score",
    "nps_response_type", "additoinal_nps_remarks_500", "delivery_or_pickup_hub", "delivery_or_pickup_zone_name",
    "agent_id", "agent_name",
)


def nps_reasons(customer_nps: DataFrame, merchant_nps: DataFrame) -> DataFrame:
    """One row per NPS response and reason, with its band, both audiences, as a set.

    Customer scores run 1-5 and merchant scores 0-10; a score outside its
    scale is echoed as text in the band column and NULL stays NULL.
    """
    return _reason_set(customer_nps, merchant_nps, nps_reason_rows, NPS_REASON_COLUMNS)


def nps_reason_table(spark: SparkSession, root: str) -> DataFrame:
    """The ``nps_response_temp`` table over the sources below ``root``, not stored."""
    return nps_reasons(read_source(spark, root, "customer_nps"), read_source(spark, root, "merchant_nps"))


def build_nps_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ``nps_response_temp`` table and return it."""
    return publish(nps_reason_table(spark, root), root, "nps_response_temp")


def response_rows(df: DataFrame, a: dict) -> DataFrame:
    """One audience's responses on the shared survey schema."""
    ts = F.col("response_created_at")
    return conform(
        df,
        [
            ("report_date", F.to_date(ts), "date"),
            ("report_week", calendar_week_label(ts), "string"),
            ("response_created_at", ts, "timestamp_ntz"),
            ("report_for", F.lit(a["report_for"]), "string"),
            ("campaign_answer_id", F.col(a["id"]), "bigint"),
            ("type", F.col(a["type"]), "string"),
            ("parcel_or_shop_id", F.col(a["subject"]), "bigint"),
            ("nps_score", F.col("nps_score"), "int"),
            ("nps_point", score_band(F.col("nps_score"), a["bands"], echo_out_of_range=False), "string"),
            ("csat_score", F.col(a["sat_score"]), "int"),
            ("reasons_of_nps_score", F.col("reasons_of_nps_score"), "string"),
            ("additoinal_nps_remarks_500", F.col("additoinal_nps_remarks_500"), "string"),
        ],
    )


def survey_responses(customer_nps: DataFrame, merchant_nps: DataFrame) -> DataFrame:
    """Every response of both audiences on one schema, with report date, Sunday week and NPS band.

    No filter and no de-duplication: the row count is the sum of the inputs.
    """
    return union_all([response_rows(customer_nps, CUSTOMER), response_rows(merchant_nps, MERCHANT)])


def responses_table(spark: SparkSession, root: str) -> DataFrame:
    """The ``nps_temp`` table over the sources below ``root``, not stored."""
    return survey_responses(read_source(spark, root, "customer_nps"), read_source(spark, root, "merchant_nps"))


def build_survey_responses(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ``nps_temp`` table and return it."""
    return publish(responses_table(spark, root), root, "nps_temp")


# ---------------------------------------------------------------------------------------------------------------
# DuckDB statements of the same results, written branch by branch as plain SQL.

def _sql_csat_branches(a: dict, agent_sql: str) -> list[str]:
    base = (
        f"'{a['report_for']}' AS report_for, {{label}} AS csat_reason, {a['id']} AS campaign_id, response_created_at, "
        f"{a['type']} AS type, {a['subject']} AS parcel_or_shop_id, {a['sat_score']} AS csat_response_type, "
        f"{a['sat_remarks']} AS additoinal_csat_remarks_500, {a['hub']} AS delivery_or_pickup_hub, "
        f"{a['zone']} AS delivery_or_pickup_zone_name, {agent_sql}"
    )
    table = "customer_nps" if a is CUSTOMER else "merchant_nps"
    out = [
        f"SELECT {base.format(label=repr(CSAT_NO_REASON))} FROM {table} "
        f"WHERE {a['sat_score']} IS NOT NULL AND ({a['sat_reason']} IS NULL OR {a['sat_reason']} = '')"
    ]
    for flag, label in a["sat_reasons"]:
        out.append(f"SELECT {base.format(label=repr(label))} FROM {table} WHERE {flag} = 1")
    return out


CSAT_REASONS_SQL = "\nUNION\n".join(
    _sql_csat_branches(CUSTOMER, "CAST(agent_id AS VARCHAR) AS agent_id, agent_name")
    + _sql_csat_branches(MERCHANT, "'N/A' AS agent_id, 'N/A' AS agent_name")
)


def _sql_band(bands, otherwise: str) -> str:
    return (
        f"CASE WHEN nps_score BETWEEN {bands.detractor[0]} AND {bands.detractor[1]} THEN 'detractor' "
        f"WHEN nps_score BETWEEN {bands.passive[0]} AND {bands.passive[1]} THEN 'passive' "
        f"WHEN nps_score BETWEEN {bands.promoter[0]} AND {bands.promoter[1]} THEN 'promoter' ELSE {otherwise} END"
    )


def _sql_nps_branches(a: dict, agent_sql: str) -> list[str]:
    base = (
        f"'{a['report_for']}' AS report_for, {{label}} AS nps_reason, {a['id']} AS campaign_id, response_created_at, "
        f"{a['type']} AS type, {a['subject']} AS parcel_or_shop_id, nps_score, "
        f"{_sql_band(a['bands'], 'CAST(nps_score AS VARCHAR)')} AS nps_response_type, additoinal_nps_remarks_500, "
        f"{a['hub']} AS delivery_or_pickup_hub, {a['zone']} AS delivery_or_pickup_zone_name, {agent_sql}"
    )
    table = "customer_nps" if a is CUSTOMER else "merchant_nps"
    op = ">" if a is CUSTOMER else ">="
    out = [
        f"SELECT {base.format(label=repr(NPS_NO_REASON))} FROM {table} "
        f"WHERE nps_score {op} 0 AND (reasons_of_nps_score IS NULL OR reasons_of_nps_score = '')"
    ]
    for flag in a["nps_flags"]:
        out.append(f"SELECT {base.format(label=repr(nps_label(flag)))} FROM {table} WHERE {flag} = 1")
    return out


NPS_REASONS_SQL = "\nUNION\n".join(
    _sql_nps_branches(CUSTOMER, "CAST(agent_id AS VARCHAR) AS agent_id, agent_name")
    + _sql_nps_branches(MERCHANT, "'N/A' AS agent_id, 'N/A' AS agent_name")
)

SURVEY_RESPONSES_SQL = f"""
SELECT CAST(response_created_at AS DATE) AS report_date,
       {sql_calendar_week('response_created_at')} AS report_week,
       response_created_at, 'Customer' AS report_for, campaign_id AS campaign_answer_id, type,
       parcel_id AS parcel_or_shop_id, nps_score, {_sql_band(CUSTOMER_NPS_BANDS, 'NULL')} AS nps_point,
       csat_score, reasons_of_nps_score, additoinal_nps_remarks_500
FROM customer_nps
UNION ALL
SELECT CAST(response_created_at AS DATE),
       {sql_calendar_week('response_created_at')},
       response_created_at, 'Merchant', campaign_answer_id, msat_type, shop_id, nps_score,
       {_sql_band(MERCHANT_NPS_BANDS, 'NULL')}, msat_score, reasons_of_nps_score, additoinal_nps_remarks_500
FROM merchant_nps
"""


# ---------------------------------------------------------------------------------------------------------------
# Survey reports built on the tables above.


def weekly_nps(responses: DataFrame) -> DataFrame:
    """Net promoter score per audience and report week; out-of-scale and NULL scores count in responses only."""
    point = F.col("nps_point")
    agg = responses.groupBy("report_for", "report_week").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(point).alias("banded"),
        F.count(F.when(point == "promoter", 1)).alias("promoters"),
        F.count(F.when(point == "passive", 1)).alias("passives"),
        F.count(F.when(point == "detractor", 1)).alias("detractors"),
    )
    return agg.withColumn(
        "nps",
        F.when(F.col("banded") > 0, F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("banded")),
    )


def build_weekly_nps(spark: SparkSession, root: str) -> DataFrame:
    return weekly_nps(responses_table(spark, root))


WEEKLY_NPS_SQL = f"""
SELECT report_for, report_week, count(*) AS responses, count(nps_point) AS banded,
       count(*) FILTER (WHERE nps_point = 'promoter') AS promoters,
       count(*) FILTER (WHERE nps_point = 'passive') AS passives,
       count(*) FILTER (WHERE nps_point = 'detractor') AS detractors,
       CASE WHEN count(nps_point) > 0 THEN 100.0 * (count(*) FILTER (WHERE nps_point = 'promoter')
            - count(*) FILTER (WHERE nps_point = 'detractor')) / count(nps_point) END AS nps
FROM ({SURVEY_RESPONSES_SQL}) r
GROUP BY 1, 2
"""


def weekly_csat(responses: DataFrame) -> DataFrame:
    """Mean satisfaction per audience and report week over in-scale scores, with the out-of-scale count."""
    score = F.col("csat_score")
    in_scale = score.between(*CSAT_SCALE)
    return responses.groupBy("report_for", "report_week").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(in_scale, 1)).alias("scored"),
        F.avg(F.when(in_scale, score.cast("double"))).alias("mean_csat"),
        F.count(F.when(score.isNotNull() & ~in_scale, 1)).alias("out_of_scale"),
    )


def build_weekly_csat(spark: SparkSession, root: str) -> DataFrame:
    return weekly_csat(responses_table(spark, root))


WEEKLY_CSAT_SQL = f"""
SELECT report_for, report_week, count(*) AS responses,
       count(*) FILTER (WHERE csat_score BETWEEN 1 AND 5) AS scored,
       avg(csat_score) FILTER (WHERE csat_score BETWEEN 1 AND 5) AS mean_csat,
       count(*) FILTER (WHERE csat_score IS NOT NULL AND csat_score NOT BETWEEN 1 AND 5) AS out_of_scale
FROM ({SURVEY_RESPONSES_SQL}) r
GROUP BY 1, 2
"""


def csat_reason_weekly(reasons: DataFrame) -> DataFrame:
    """Satisfaction reason mentions and distinct responses per audience, calendar week and reason."""
    return (
        reasons.withColumn("report_week", calendar_week_label(F.col("response_created_at")))
        .groupBy("report_for", "report_week", "csat_reason")
        .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("campaign_id").alias("responses"))
    )


def build_csat_reason_weekly(spark: SparkSession, root: str) -> DataFrame:
    return csat_reason_weekly(csat_reason_table(spark, root))


CSAT_REASON_WEEKLY_SQL = f"""
SELECT report_for, {sql_calendar_week('response_created_at')} AS report_week, csat_reason,
       count(*) AS mentions, count(DISTINCT campaign_id) AS responses
FROM ({CSAT_REASONS_SQL}) r
GROUP BY 1, 2, 3
"""


def nps_reason_band_counts(reasons: DataFrame) -> DataFrame:
    """Mentions of each NPS reason per audience and band, and its share within the band.

    The share's denominator is a window over the aggregated rows (reasons x
    bands per audience), which stay small whatever the input size.
    """
    counts = reasons.groupBy("report_for", "nps_reason", "nps_response_type").agg(F.count(F.lit(1)).alias("mentions"))
    band = Window.partitionBy("report_for", "nps_response_type")
    return counts.withColumn("share", F.col("mentions") / F.sum("mentions").over(band))


def build_nps_reason_band_counts(spark: SparkSession, root: str) -> DataFrame:
    return nps_reason_band_counts(nps_reason_table(spark, root))


NPS_REASON_BAND_COUNTS_SQL = f"""
SELECT report_for, nps_reason, nps_response_type, count(*) AS mentions,
       count(*) / sum(count(*)) OVER (PARTITION BY report_for, nps_response_type) AS share
FROM ({NPS_REASONS_SQL}) r
GROUP BY 1, 2, 3
"""


def _scorecard_rows(df: DataFrame, a: dict) -> DataFrame:
    sat = F.col(a["sat_score"])
    return different_rows(df, [a["hub"], "response_created_at", a["sat_score"], "nps_score"]).select(
        F.lit(a["report_for"]).alias("report_for"),
        F.col(a["hub"]).alias("hub"),
        F.trunc(F.to_date("response_created_at"), "month").alias("month"),
        F.when(sat.between(*CSAT_SCALE), sat.cast("double")).alias("_sat"),
        score_band(F.col("nps_score"), a["bands"], echo_out_of_range=False).alias("_band"),
    )


def hub_survey_scorecard(customer_nps: DataFrame, merchant_nps: DataFrame) -> DataFrame:
    """Monthly responses, mean satisfaction and NPS per delivery (customer) or pickup (merchant) hub."""
    rows = union_all([_scorecard_rows(customer_nps, CUSTOMER), _scorecard_rows(merchant_nps, MERCHANT)])
    band = F.col("_band")
    agg = rows.groupBy("report_for", "hub", "month").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("_sat").alias("mean_csat"),
        F.count(band).alias("banded"),
        F.count(F.when(band == "promoter", 1)).alias("promoters"),
        F.count(F.when(band == "detractor", 1)).alias("detractors"),
    )
    return agg.withColumn(
        "nps",
        F.when(F.col("banded") > 0, F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("banded")),
    )


def build_hub_survey_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return hub_survey_scorecard(read_source(spark, root, "customer_nps"), read_source(spark, root, "merchant_nps"))


HUB_SURVEY_SCORECARD_SQL = f"""
WITH r AS (
    SELECT 'Customer' AS report_for, delivery_hub AS hub, date_trunc('month', CAST(response_created_at AS DATE)) AS month,
           CASE WHEN csat_score BETWEEN 1 AND 5 THEN csat_score END AS sat,
           {_sql_band(CUSTOMER_NPS_BANDS, 'NULL')} AS band
    FROM (SELECT DISTINCT * FROM customer_nps) c
    UNION ALL
    SELECT 'Merchant', pickup_hub, date_trunc('month', CAST(response_created_at AS DATE)),
           CASE WHEN msat_score BETWEEN 1 AND 5 THEN msat_score END,
           {_sql_band(MERCHANT_NPS_BANDS, 'NULL')}
    FROM (SELECT DISTINCT * FROM merchant_nps) m
)
SELECT report_for, hub, CAST(month AS DATE) AS month, count(*) AS responses, avg(sat) AS mean_csat,
       count(band) AS banded, count(*) FILTER (WHERE band = 'promoter') AS promoters,
       count(*) FILTER (WHERE band = 'detractor') AS detractors,
       CASE WHEN count(band) > 0 THEN 100.0 * (count(*) FILTER (WHERE band = 'promoter')
            - count(*) FILTER (WHERE band = 'detractor')) / count(band) END AS nps
FROM r GROUP BY 1, 2, 3
"""

# Delivery-agent behaviour complaints on the customer questionnaire: (report column, flag).
AGENT_COMPLAINTS = (
    ("rude", "csat_agent_rude_unprofessional"),
    ("refused_door", "csat_agent_refused_door_attempt"),
    ("did_not_call", "csat_agent_didnot_call"),
    ("asked_tips", "csat_agent_asked_tips"),
    ("no_change", "csat_agent_didnt_give_change_after_payment"),
    ("forced_cancel", "csat_agent_forcefully_cancelled"),
)


def delivery_agent_scorecard(customer_nps: DataFrame) -> DataFrame:
    """Per delivery agent: responses, mean satisfaction and behaviour-complaint counts, over distinct responses."""
    columns = ["agent_id", "agent_name", "csat_score", *[flag for _, flag in AGENT_COMPLAINTS]]
    rows = different_rows(customer_nps.where(F.col("agent_id").isNotNull()), columns)
    sat = F.col("csat_score")
    any_complaint = F.lit(False)
    for _, flag in AGENT_COMPLAINTS:
        any_complaint = any_complaint | F.coalesce(F.col(flag) == 1, F.lit(False))
    stats = rows.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg(F.when(sat.between(*CSAT_SCALE), sat.cast("double"))).alias("mean_csat"),
        *[F.count(F.when(F.col(flag) == 1, 1)).alias(name) for name, flag in AGENT_COMPLAINTS],
        F.count(F.when(any_complaint, 1)).alias("complaints"),
    )
    names = rows.where(F.col("agent_name").isNotNull()).groupBy("agent_id", "agent_name").agg(F.count(F.lit(1)).alias("_n"))
    top = Window.partitionBy("agent_id").orderBy(F.col("_n").desc(), F.col("agent_name").asc())
    names = names.withColumn("_r", F.row_number().over(top)).where("_r = 1").select("agent_id", "agent_name")
    return stats.join(names, "agent_id", "left").select(
        "agent_id", "agent_name", "responses", "mean_csat", *[name for name, _ in AGENT_COMPLAINTS], "complaints"
    )


def build_delivery_agent_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return delivery_agent_scorecard(read_source(spark, root, "customer_nps"))


DELIVERY_AGENT_SCORECARD_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM customer_nps WHERE agent_id IS NOT NULL),
names AS (
    SELECT agent_id, agent_name FROM (
        SELECT agent_id, agent_name, row_number() OVER (PARTITION BY agent_id ORDER BY count(*) DESC, agent_name) AS r
        FROM c WHERE agent_name IS NOT NULL GROUP BY 1, 2) x WHERE r = 1
)
SELECT c.agent_id, max(names.agent_name) AS agent_name, count(*) AS responses,
       avg(csat_score) FILTER (WHERE csat_score BETWEEN 1 AND 5) AS mean_csat,
       {", ".join(f"count(*) FILTER (WHERE {flag} = 1) AS {name}" for name, flag in AGENT_COMPLAINTS)},
       count(*) FILTER (WHERE {" OR ".join(f"{flag} = 1" for _, flag in AGENT_COMPLAINTS)}) AS complaints
FROM c LEFT JOIN names USING (agent_id)
GROUP BY c.agent_id
"""


def _pair_counts(df: DataFrame, report_for: str, flags: list[str]) -> DataFrame:
    """One global aggregate per audience: its rows, each flag's count and each pair's count, then unpivoted."""
    pairs = [(a, b) for i, a in enumerate(flags) for b in flags[i + 1:]]
    given = {f: F.col(f) == 1 for f in flags}
    sums = [F.count(F.lit(1)).alias("_n")]
    sums += [F.count(F.when(given[f], 1)).alias(f"_c_{f}") for f in flags]
    sums += [F.count(F.when(given[a] & given[b], 1)).alias(f"_p_{i}") for i, (a, b) in enumerate(pairs)]
    totals = different_rows(df, flags).agg(*sums)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("flag_a"),
                    F.lit(b).alias("flag_b"),
                    F.col(f"_p_{i}").alias("responses"),
                    F.try_divide(
                        F.col(f"_p_{i}").cast("double") * F.col("_n"), F.col(f"_c_{a}").cast("double") * F.col(f"_c_{b}")
                    ).alias("lift"),
                )
                for i, (a, b) in enumerate(pairs)
            ]
        )
    ).alias("_pair")
    return (
        totals.select(rows)
        .select(F.lit(report_for).alias("report_for"), "_pair.*")
        .where(F.col("responses") > 0)
    )


def csat_flag_cooccurrence(customer_nps: DataFrame, merchant_nps: DataFrame) -> DataFrame:
    """Pairs of satisfaction complaint flags given together, with their lift, per audience.

    Every pair count is one conditional count in a single global aggregate,
    so the data is scanned once and each task ships one partial row.
    """
    c_flags = sorted(flag for flag, _ in CUSTOMER_CSAT_REASONS)
    m_flags = sorted(flag for flag, _ in MERCHANT_CSAT_REASONS)
    return union_all([_pair_counts(customer_nps, "Customer", c_flags), _pair_counts(merchant_nps, "Merchant", m_flags)])


def build_csat_flag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return csat_flag_cooccurrence(read_source(spark, root, "customer_nps"), read_source(spark, root, "merchant_nps"))


def survey_score_quarantine(customer_nps: DataFrame, merchant_nps: DataFrame) -> DataFrame:
    """Responses with a score outside its scale, one row per offending score, for review."""

    def offending(df: DataFrame, report_for: str, id_col: str, scales: list[tuple[str, int, int]]) -> DataFrame:
        checks = F.array(
            *[
                F.when(F.col(name).isNotNull() & ~F.col(name).between(lo, hi), F.struct(F.lit(name).alias("n"), F.col(name).cast("int").alias("v")))
                for name, lo, hi in scales
            ]
        )
        return (
            df.select(F.col(id_col).cast("bigint").alias("response_id"), F.explode(checks).alias("_s"))
            .where(F.col("_s").isNotNull())
            .select(F.lit(report_for).alias("report_for"), "response_id", F.col("_s.n").alias("score_name"), F.col("_s.v").alias("score_value"))
        )

    c = offending(customer_nps, "Customer", "campaign_id", [("csat_score", *CSAT_SCALE), ("nps_score", CUSTOMER_NPS_BANDS.low, CUSTOMER_NPS_BANDS.high)])
    m = offending(merchant_nps, "Merchant", "campaign_answer_id", [("msat_score", *CSAT_SCALE), ("nps_score", MERCHANT_NPS_BANDS.low, MERCHANT_NPS_BANDS.high)])
    return union_all([c, m]).distinct()


def build_survey_score_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantined responses to their own table and return it."""
    quarantined = survey_score_quarantine(read_source(spark, root, "customer_nps"), read_source(spark, root, "merchant_nps"))
    return publish(quarantined, root, "survey_score_quarantine")


SURVEY_SCORE_QUARANTINE_SQL = """
SELECT DISTINCT * FROM (
    SELECT 'Customer' AS report_for, campaign_id AS response_id, 'csat_score' AS score_name, csat_score AS score_value
    FROM customer_nps WHERE csat_score NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'Customer', campaign_id, 'nps_score', nps_score FROM customer_nps WHERE nps_score NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'Merchant', campaign_answer_id, 'msat_score', msat_score FROM merchant_nps WHERE msat_score NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'Merchant', campaign_answer_id, 'nps_score', nps_score FROM merchant_nps WHERE nps_score NOT BETWEEN 0 AND 10
) q
"""


def resubmitted_responses(customer_nps: DataFrame, merchant_nps: DataFrame) -> DataFrame:
    """Response ids that occur in two or more differing rows, with the NPS scores they carry."""

    def variants(df: DataFrame, report_for: str, id_col: str) -> DataFrame:
        return (
            df.distinct()
            .groupBy(F.col(id_col).alias("response_id"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sort_array(F.collect_set("nps_score")).alias("nps_scores"))
            .where(F.col("variants") >= 2)
            .select(F.lit(report_for).alias("report_for"), "response_id", "variants", "nps_scores")
        )

    return union_all([variants(customer_nps, "Customer", "campaign_id"), variants(merchant_nps, "Merchant", "campaign_answer_id")])


def build_resubmitted_responses(spark: SparkSession, root: str) -> DataFrame:
    return resubmitted_responses(read_source(spark, root, "customer_nps"), read_source(spark, root, "merchant_nps"))


RESUBMITTED_RESPONSES_SQL = """
SELECT 'Customer' AS report_for, campaign_id AS response_id, count(*) AS variants,
       list_sort(list_distinct(list(nps_score) FILTER (WHERE nps_score IS NOT NULL))) AS nps_scores
FROM (SELECT DISTINCT * FROM customer_nps) c GROUP BY campaign_id HAVING count(*) >= 2
UNION ALL
SELECT 'Merchant', campaign_answer_id, count(*),
       list_sort(list_distinct(list(nps_score) FILTER (WHERE nps_score IS NOT NULL)))
FROM (SELECT DISTINCT * FROM merchant_nps) m GROUP BY campaign_answer_id HAVING count(*) >= 2
"""


def remarks_word_counts(responses: DataFrame) -> DataFrame:
    """Word frequencies in NPS remarks per audience and band.

    Words are runs of non-white-space characters (Unicode white space),
    lower-cased, with ASCII punctuation trimmed from both ends.  One explode
    emits each word once per occurrence (counting occurrences) and once more
    per distinct word of the row (counting responses); a single aggregate sums
    both, so the work is linear in the text.
    """
    words = F.filter(
        F.transform(
            F.split(F.lower(F.col("additoinal_nps_remarks_500")), r"(?U)\s+"),
            lambda w: F.regexp_replace(w, r"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$", ""),
        ),
        lambda w: w != "",
    )
    marks = F.concat(
        F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(1).alias("occ"), F.lit(0).alias("resp"))),
        F.transform(F.array_distinct(words), lambda w: F.struct(w.alias("word"), F.lit(0).alias("occ"), F.lit(1).alias("resp"))),
    )
    return (
        responses.select("report_for", "nps_point", F.explode(marks).alias("_m"))
        .groupBy("report_for", "nps_point", F.col("_m.word").alias("word"))
        .agg(F.sum("_m.occ").cast("bigint").alias("occurrences"), F.sum("_m.resp").cast("bigint").alias("responses"))
    )


def build_remarks_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return remarks_word_counts(responses_table(spark, root))


def responses_with_hub(df: DataFrame, a: dict) -> DataFrame:
    """One audience's responses with their hub and calendar week, the strata of the quality-review sample."""
    return df.select(
        F.lit(a["report_for"]).alias("report_for"),
        F.col(a["hub"]).alias("hub"),
        calendar_week_label(F.col("response_created_at")).alias("report_week"),
        F.col(a["id"]).cast("bigint").alias("campaign_answer_id"),
        F.col("response_created_at"),
        F.col("nps_score").cast("int").alias("nps_score"),
        F.col(a["sat_score"]).cast("int").alias("csat_score"),
    )


def survey_qa_sample(customer_nps: DataFrame, merchant_nps: DataFrame, per_stratum: int = 5, seed: int = 17) -> DataFrame:
    """Up to ``per_stratum`` distinct responses per (audience, hub, week), drawn uniformly at random.

    The draw orders rows by a seeded hash of their content, so a retried task
    draws the same rows, and the rank filter becomes a partial top-n before the
    shuffle: a hub with a large share of responses ships only n rows per task.
    """
    rows = union_all([responses_with_hub(customer_nps, CUSTOMER), responses_with_hub(merchant_nps, MERCHANT)]).distinct()
    draw = F.xxhash64(F.lit(seed), *rows.columns)
    strata = ["report_for", "hub", "report_week"]
    return top_n_per_group(rows, strata, [draw.asc()] + [F.col(c).asc_nulls_first() for c in rows.columns], per_stratum)


def build_survey_qa_sample(spark: SparkSession, root: str) -> DataFrame:
    return survey_qa_sample(read_source(spark, root, "customer_nps"), read_source(spark, root, "merchant_nps"))


def _sql_cooccurrence(table: str, report_for: str, flags: list[str]) -> str:
    flags = sorted(flags)
    pairs = [(a, b) for i, a in enumerate(flags) for b in flags[i + 1:]]
    parts = [
        f"SELECT '{report_for}' AS report_for, '{a}' AS flag_a, '{b}' AS flag_b, "
        f"count(*) FILTER (WHERE {a} = 1 AND {b} = 1) AS responses, "
        f"count(*) FILTER (WHERE {a} = 1 AND {b} = 1) * count(*) / "
        f"(count(*) FILTER (WHERE {a} = 1) * count(*) FILTER (WHERE {b} = 1)) AS lift "
        f"FROM (SELECT DISTINCT * FROM {table}) t"
        for a, b in pairs
    ]
    return "\nUNION ALL\n".join(parts)


CSAT_FLAG_COOCCURRENCE_SQL = (
    "SELECT * FROM (\n"
    + _sql_cooccurrence("customer_nps", "Customer", [f for f, _ in CUSTOMER_CSAT_REASONS])
    + "\nUNION ALL\n"
    + _sql_cooccurrence("merchant_nps", "Merchant", [f for f, _ in MERCHANT_CSAT_REASONS])
    + "\n) pairs WHERE responses > 0"
)

# Unicode White_Space characters, as a regular-expression class for DuckDB.
_SQL_WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

REMARKS_WORD_COUNTS_SQL = f"""
WITH r AS (
    SELECT row_number() OVER () AS rid, report_for, nps_point, additoinal_nps_remarks_500 AS t
    FROM ({SURVEY_RESPONSES_SQL}) s
), w AS (
    SELECT rid, report_for, nps_point,
           regexp_replace(lower(unnest(regexp_split_to_array(t, '{_SQL_WHITE_SPACE}'))),
                          '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS word
    FROM r WHERE t IS NOT NULL
)
SELECT report_for, nps_point, word, count(*) AS occurrences, count(DISTINCT rid) AS responses
FROM w WHERE word <> '' GROUP BY 1, 2, 3
"""


def report_calendar(customer_nps: DataFrame, merchant_nps: DataFrame, issues: DataFrame) -> DataFrame:
    """Every day from the first to the last survey or issue date, with both Sunday-week labels.

    The bounds are one global aggregate; the calendar has one row per day.
    """
    times = union_all(
        [
            customer_nps.select(F.col("response_created_at").alias("_t")),
            merchant_nps.select(F.col("response_created_at").alias("_t")),
            issues.select(F.col("issue_created_at").alias("_t")),
        ]
    )
    bounds = times.agg(F.min(F.to_date("_t")).alias("_lo"), F.max(F.to_date("_t")).alias("_hi")).where(F.col("_lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("calendar_date"))
    d = F.col("calendar_date")
    return days.select(
        "calendar_date",
        sunday_of(d).alias("week_start"),
        sunday_week_number(d).alias("week_number"),
        calendar_week_label(d).alias("calendar_week"),
        week_year_label(d).alias("week_year_week"),
    )


def build_report_calendar(spark: SparkSession, root: str) -> DataFrame:
    return report_calendar(*[read_source(spark, root, t) for t in ("customer_nps", "merchant_nps", "issues")])


REPORT_CALENDAR_SQL = f"""
WITH b AS (SELECT min(CAST(t AS DATE)) AS lo, max(CAST(t AS DATE)) AS hi FROM (
    SELECT response_created_at AS t FROM customer_nps UNION ALL SELECT response_created_at FROM merchant_nps
    UNION ALL SELECT issue_created_at FROM issues) x),
d AS (SELECT CAST(g.d AS DATE) AS calendar_date FROM b, LATERAL generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
      WHERE b.lo IS NOT NULL)
SELECT calendar_date, calendar_date - CAST(dayofweek(calendar_date) AS INTEGER) AS week_start,
       CAST(strftime(calendar_date - CAST(dayofweek(calendar_date) AS INTEGER), '%U') AS INTEGER) AS week_number,
       {sql_calendar_week('calendar_date')} AS calendar_week,
       strftime(calendar_date - CAST(dayofweek(calendar_date) AS INTEGER), '%YW%U') AS week_year_week
FROM d
"""

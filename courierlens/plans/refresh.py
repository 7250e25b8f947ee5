"""The daily refresh: rebuild the seven reporting tables, then report data freshness."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.operators import table_freshness, union_all
from courierlens.operators.audit import compare_keys
from courierlens.plans.calls import AGENT_ACTIVITY_SQL, agent_activity, counted_call
from courierlens.plans.issues import ENRICHED_ISSUES_SQL, enriched_issues, issue_projection
from courierlens.plans.orders import LATEST_ORDER_SNAPSHOT_SQL, latest_order_snapshot
from courierlens.plans.surveys import (
    CSAT_REASONS_SQL,
    NPS_REASONS_SQL,
    CUSTOMER,
    MERCHANT,
    SURVEY_RESPONSES_SQL,
    csat_reason_rows,
    csat_reasons,
    nps_reason_rows,
    nps_reasons,
    survey_responses,
)
from courierlens.plans.tickets import CLASSIFIED_TICKETS_SQL, classified_tickets, first_email_wrapup
from courierlens.plans.common import resolve_as_of
from courierlens.plans.quality import source_schema_check
from courierlens.rules import DEFAULT_AS_OF
from courierlens.session import tables_dir
from courierlens.sources import merge_by_day, read_sources, read_table, replace_table, table_exists

# Reporting tables the refresh writes, in build order.
REPORT_TABLES = (
    "custom_orders",
    "custom_email",
    "csat_response_temp",
    "nps_response_temp",
    "nps_temp",
    "agent_summary",
    "custom_issue",
)

# Freshness report rows: (reported name, table, time column).  parcel_orders is reported under its upstream name.
FRESHNESS_ROWS = (
    ("email", "email", "created_time"),
    ("custom_email", "custom_email", "created_time"),
    ("agent_report", "agent_report", "first_login_time"),
    ("agent_summary", "agent_summary", "last_working_date"),
    ("bot", "bot", "started_at"),
    ("issues", "issues", "issue_created_at"),
    ("custom_issue", "custom_issue", "issue_created_at"),
    ("customer_nps", "customer_nps", "response_created_at"),
    ("merchant_nps", "merchant_nps", "response_created_at"),
    ("nps_temp", "nps_temp", "response_created_at"),
    ("nps_response_temp", "nps_response_temp", "response_created_at"),
    ("csat_response_temp", "csat_response_temp", "response_created_at"),
    ("inbound_full", "inbound_full", "call_started_at"),
    ("sm_activity", "sm_activity", "arrived_at"),
    ("custom_orders", "custom_orders", "record_created_at"),
    ("orders", "parcel_orders", "record_created_at"),
)
# Tables that grow by the day, with the time that gives a row its day; the others have one row for each agent or date.
DAILY_TABLES = {
    "custom_email": "created_time",
    "csat_response_temp": "response_created_at",
    "nps_response_temp": "response_created_at",
    "nps_temp": "response_created_at",
    "custom_issue": "issue_created_at",
}
# Folder beside the tables that tells that a refresh has completed there.
REFRESHED = "_refreshed"
# The same with the follow-ups on social pages and the key-account issues.
FULL_FRESHNESS_ROWS = (
    *FRESHNESS_ROWS,
    ("page_and_group_followup", "page_and_group_followup", "dealing_at"),
    ("kam_issue", "kam_issue", "time_stamp"),
)
FRESHNESS_SOURCES = tuple(sorted({t for _, t, _ in FRESHNESS_ROWS if t not in REPORT_TABLES}))


def report_tables(sources: dict[str, DataFrame], as_of: str | None = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The seven reporting tables as lazy DataFrames over the sources; one clock serves all of them."""
    return {
        "custom_orders": latest_order_snapshot(sources["parcel_orders"]),
        "custom_email": classified_tickets(sources["email"], first_email_wrapup(sources["wrapup"])),
        "csat_response_temp": csat_reasons(sources["customer_nps"], sources["merchant_nps"]),
        "nps_response_temp": nps_reasons(sources["customer_nps"], sources["merchant_nps"]),
        "nps_temp": survey_responses(sources["customer_nps"], sources["merchant_nps"]),
        "agent_summary": agent_activity(sources["inbound_full"], as_of),
        "custom_issue": enriched_issues(
            sources["issues"], sources["zone_info"], sources["category_wise_issue_escalations"], as_of
        ),
    }


def freshness_report(tables: dict[str, DataFrame], audited: tuple = FRESHNESS_ROWS) -> DataFrame:
    """First time, last time and row count of each table, stalest first (empty tables first of all).

    Each table is one global aggregate of a single column, so each scan reads
    one column and ships one partial row per task.
    """
    rows = [table_freshness(tables[table], name, col) for name, table, col in audited]
    return union_all(rows).orderBy(F.col("last_update_at").asc_nulls_first(), F.col("table_name"))


def build_freshness_report(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Freshness of the sources and of the stored reporting tables, however old those are."""
    return freshness_report({**read_sources(spark, root), **stored_tables(spark, root, as_of)})


def build_full_freshness_report(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """The freshness report with the social-page follow-ups and key-account issues as well."""
    more = read_sources(spark, root, ("page_and_group_followup", "kam_issue"))
    return freshness_report({**read_sources(spark, root), **more, **stored_tables(spark, root, as_of)}, FULL_FRESHNESS_ROWS)


def stored_tables(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The reporting tables as they stand; one that was lost since the last refresh is empty.

    Before the first refresh, the tables that are not there yet are built.
    """
    target = tables_dir(spark, root)
    absent = [name for name in REPORT_TABLES if not table_exists(spark, f"{target}/{name}")]
    built = report_tables(read_sources(spark, root), resolve_as_of(spark, as_of)) if absent else {}
    if absent and not table_exists(spark, f"{target}/{REFRESHED}"):
        write_tables(built, target, only=absent)
        absent = []
    return {name: built[name].limit(0) if name in absent else read_table(spark, f"{target}/{name}") for name in REPORT_TABLES}


def refresh_reconciliation(sources: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """Per reporting table, whether it covers exactly the source records it should, by their keys."""

    def both(rows) -> DataFrame:
        return rows(sources["customer_nps"], CUSTOMER).unionByName(rows(sources["merchant_nps"], MERCHANT))

    responses = union_all([
        sources[table].select(F.lit(a["report_for"]).alias("report_for"), F.col(a["id"]).alias("campaign_answer_id"))
        for table, a in (("customer_nps", CUSTOMER), ("merchant_nps", MERCHANT))
    ])
    expected = {
        "custom_orders": (sources["parcel_orders"], ["lm_received_date"]),
        "custom_email": (sources["email"], ["ticket_id"]),
        "csat_response_temp": (both(csat_reason_rows), ["report_for", "campaign_id"]),
        "nps_response_temp": (both(nps_reason_rows), ["report_for", "campaign_id"]),
        "nps_temp": (responses, ["report_for", "campaign_answer_id"]),
        "agent_summary": (sources["inbound_full"].where(counted_call()), ["agent_id", "agent_name"]),
        "custom_issue": (issue_projection(sources["issues"], None), ["issue_id"]),
    }
    return union_all([compare_keys(rows, stored[name], keys, name) for name, (rows, keys) in expected.items()])


def build_refresh_reconciliation(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    return refresh_reconciliation(read_sources(spark, root), stored_tables(spark, root, as_of))


def refresh_all(spark: SparkSession, root: str, target: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the seven reporting tables under ``target`` and return the freshness report.

    Each table is replaced in full, schema included.  The builds read only
    sources, so a rerun after a stop part-way through rewrites every table and
    leaves the same result; nothing from an earlier run survives.  The report
    reads the written tables back, so it audits what was stored.  One clock
    serves every table: ``as_of=None`` reads the session clock once, up front.
    A source that differs from its declared schema stops the run before any table is written.
    """
    source_schema_check(spark, root)
    as_of = resolve_as_of(spark, as_of)
    sources = read_sources(spark, root)
    write_tables(report_tables(sources, as_of), target)
    written = {name: read_table(spark, f"{target.rstrip('/')}/{name}") for name in REPORT_TABLES}
    return freshness_report({**sources, **written})


def write_tables(
    tables: dict[str, DataFrame], target: str, parallel: int = 4, only: Iterable[str] = REPORT_TABLES, merge: bool = False
) -> None:
    """Write the tables named in ``only`` under ``target``, and note there that a refresh was completed.

    Each is replaced in full; with ``merge``, tables that grow by the day get only their changed days rewritten.
    Concurrent jobs let the scheduler fill executors that one table's
    stages would leave idle; a failure in any write is raised after all finish.
    """

    def write(name: str) -> None:
        path = f"{target.rstrip('/')}/{name}"
        if merge and name in DAILY_TABLES:
            merge_by_day(tables[name], path, DAILY_TABLES[name])
        else:
            replace_table(tables[name], path)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write, name) for name in only]
    for future in futures:
        future.result()
    spark = next(iter(tables.values())).sparkSession
    replace_table(spark.range(1), f"{target.rstrip('/')}/{REFRESHED}")


def build_refresh_all(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Run the refresh into the tables folder of ``root`` (see :func:`courierlens.session.tables_dir`)."""
    return refresh_all(spark, root, tables_dir(spark, root), as_of)


def _sql_freshness(derived: dict[str, str], audited: tuple) -> str:
    parts = []
    for name, table, col in audited:
        src = f"({derived[table]})" if table in derived else table
        parts.append(
            f"SELECT '{name}' AS table_name, min({col}) AS data_started_from, max({col}) AS last_update_at, "
            f"count(*) AS numbers_of_row FROM {src} AS t_{name}"
        )
    stacked = "\nUNION ALL\n".join(parts)
    return f"SELECT * FROM ({stacked}) report ORDER BY last_update_at ASC NULLS FIRST, table_name"


_STORED_SQL = {
    "custom_orders": LATEST_ORDER_SNAPSHOT_SQL,
    "custom_email": CLASSIFIED_TICKETS_SQL,
    "csat_response_temp": CSAT_REASONS_SQL,
    "nps_response_temp": NPS_REASONS_SQL,
    "nps_temp": SURVEY_RESPONSES_SQL,
    "agent_summary": AGENT_ACTIVITY_SQL,
    "custom_issue": ENRICHED_ISSUES_SQL,
}
FRESHNESS_REPORT_SQL = _sql_freshness(_STORED_SQL, FRESHNESS_ROWS)
FULL_FRESHNESS_REPORT_SQL = _sql_freshness(_STORED_SQL, FULL_FRESHNESS_ROWS)

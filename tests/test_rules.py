"""Hand-worked edge cases of the core reporting rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courierlens.functions import calendar_week_label, week_year_label
from courierlens.plans.calls import agent_activity
from courierlens.plans.issues import enriched_issues
from courierlens.plans.surveys import csat_reasons, nps_reasons, survey_responses
from courierlens.plans.tickets import classified_tickets, first_email_wrapup
from courierlens.rules import CUSTOMER_CSAT_REASONS
from tests.frames import frame, ts

AS_OF = "2024-01-31 12:00:00"


def test_week_labels_at_year_boundaries(spark):
    dates = ["2022-01-01", "2022-01-02", "2022-09-18", "2023-12-31", "2024-01-01", "2024-01-07"]
    df = spark.createDataFrame([(d,) for d in dates] + [(None,)], "d string").select(F.to_date("d").alias("d"))
    got = {r[0]: (r[1], r[2]) for r in df.select("d", calendar_week_label(F.col("d")), week_year_label(F.col("d"))).collect()}
    assert got == {
        dt.date(2022, 1, 1): ("2022-52", "2021W52"),
        dt.date(2022, 1, 2): ("2022-01", "2022W01"),
        dt.date(2022, 9, 18): ("2022-38", "2022W38"),
        dt.date(2023, 12, 31): ("2023-53", "2023W53"),
        dt.date(2024, 1, 1): ("2024-53", "2023W53"),
        dt.date(2024, 1, 7): ("2024-01", "2024W01"),
        None: (None, None),
    }


def _wrapup(identifier, when, source="Email", reason="r", type_="t", sub="s"):
    return {"date": ts(when), "identifier": identifier, "source": source, "sr_reason": reason, "type": type_, "sub_type": sub}


def test_first_wrapup_eligibility_and_cutoff(spark):
    rows = [
        _wrapup("1", "2022-09-17 23:59:59", reason="too early"),
        _wrapup("1", "2022-09-18 00:00:00", reason="first"),
        _wrapup("1", "2022-09-19 00:00:00", reason="later"),
        _wrapup("12a", "2023-01-01 00:00:00"),
        _wrapup("-12", "2023-01-01 00:00:00"),
        _wrapup("", "2023-01-01 00:00:00"),
        _wrapup(None, "2023-01-01 00:00:00"),
        _wrapup("2", "2023-01-01 00:00:00", source="EMAIL", reason="upper"),
        _wrapup("3", "2023-01-01 00:00:00", source="Email ", reason="trailing space"),
        _wrapup("4", "2023-01-01 00:00:00", source="Call"),
        _wrapup("5\n", "2023-01-01 00:00:00", reason="trailing newline"),
        _wrapup(" 6", "2023-01-01 00:00:00", reason="leading space"),
        _wrapup("12345678901234567890123", "2023-01-01 00:00:00", reason="too long"),
    ]
    got = {r["identifier"]: (r["ticket_id"], r["sr_reason"]) for r in first_email_wrapup(frame(spark, "wrapup", rows)).collect()}
    assert got == {"1": (1, "first"), "2": (2, "upper"), "12345678901234567890123": (None, "too long")}


def test_first_wrapup_tie_is_stable_under_repartitioning(spark):
    rows = [_wrapup("9", "2023-01-01 00:00:00", reason=r) for r in ("b", "a", "c")]
    df = frame(spark, "wrapup", rows)
    winners = {first_email_wrapup(df.repartition(n)).collect()[0]["sr_reason"] for n in (1, 3, 5)}
    assert winners == {"a"}


def _ticket(ticket_id, group, **extra):
    row = {"ticket_id": ticket_id, "mail_group": group, "created_time": ts("2023-01-01 00:00:00")}
    row.update(extra)
    return row


def test_classified_ticket_fallbacks_and_matches(spark):
    email = frame(spark, "email", [
        _ticket(7, "RedX", redx_sr_reason="redx reason"),
        _ticket(8, "Mokam Support", mokam_sr_reason="mk", mokam_type="mk type", mokam_subtype="mk sub"),
        _ticket(9, None, shopup_sr_reason="su", shopup_type="su type", shopup_subtype="su sub"),
        _ticket(10, "mokam support", mokam_sr_reason="lower mk"),
        _ticket(11, "Teka Support", shopup_sr_reason="teka"),
    ])
    wrapups = frame(spark, "wrapup", [
        _wrapup("7", "2023-01-01 00:00:00", reason="w7"),
        _wrapup("007", "2023-01-02 00:00:00", reason="w007"),
        _wrapup("8", "2023-01-01 00:00:00", reason="", type_=None, sub=None),
        _wrapup("12345678901234567890123", "2023-01-01 00:00:00"),
    ])
    got = sorted(
        (r["ticket_id"], r["mail_group"], r["sr_reason"], r["sr_type"], r["sr_subtype"])
        for r in classified_tickets(email, first_email_wrapup(wrapups)).collect()
    )
    assert got == [
        (7, "RedX", "w007", "t", "s"),
        (7, "RedX", "w7", "t", "s"),
        (8, "Mokam", "", "mk type", "mk sub"),
        (9, "ShopUp", "su", "su type", "su sub"),
        (10, "Mokam", "lower mk", None, None),
        (11, "ShopUp", "teka", None, None),
    ]


def _customer(cid, **values):
    row = {"campaign_id": cid, "response_created_at": ts("2024-01-01 10:00:00"), "agent_id": 55}
    row.update(values)
    return row


def _merchant(mid, **values):
    row = {"campaign_answer_id": mid, "response_created_at": ts("2024-01-01 10:00:00")}
    row.update(values)
    return row


def test_csat_reason_branches(spark):
    customers = frame(spark, "customer_nps", [
        _customer(1, csat_score=2, reason_csat="", csat_product_issue=1, csat_agent_asked_tips=1),
        _customer(2, csat_score=2, reason_csat="given", csat_product_issue=0, csat_packaging_issue=2),
        _customer(3, csat_score=None, csat_agent_didnot_call=1),
        _customer(4, csat_score=4, reason_csat=None, nps_score=1),
        _customer(4, csat_score=4, reason_csat=None, nps_score=5),
    ])
    merchants = frame(spark, "merchant_nps", [_merchant(9, msat_score=1, reason_msat="", msat_kam_lack_of_support=1)])
    got = sorted((r["campaign_id"], r["csat_reason"], r["agent_id"]) for r in csat_reasons(customers, merchants).collect())
    assert got == [
        (1, "Agent asked tips", "55"),
        (1, "No reason selected", "55"),
        (1, "Product issue", "55"),
        (3, "Agent did not call", "55"),
        (4, "No reason selected", "55"),
        (9, "KAM lack of support", "N/A"),
        (9, "No reason selected", "N/A"),
    ]


def test_each_response_is_shuffled_once_for_all_its_reasons(spark):
    # Made up for the test: every response gives all twelve reasons.
    flags = {flag: 1 for flag, _ in CUSTOMER_CSAT_REASONS}
    customers = frame(spark, "customer_nps", [_customer(i, **flags) for i in range(50)] * 2)
    reasons = csat_reasons(customers, frame(spark, "merchant_nps", []))
    assert reasons.count() == 50 * len(flags)
    plan = reasons._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("Generate")[0]
    assert plan.count("Exchange") == plan.count("Generate") == 2


def test_nps_bands_and_zero_scores(spark):
    customers = frame(spark, "customer_nps", [
        _customer(1, nps_score=0, reasons_of_nps_score=""),
        _customer(2, nps_score=6, reasons_of_nps_score="support", nps_customer_support=1),
        _customer(3, nps_score=4, reasons_of_nps_score=None),
    ])
    merchants = frame(spark, "merchant_nps", [
        _merchant(5, nps_score=0, reasons_of_nps_score=""),
        _merchant(6, nps_score=-1, nps_return_process=1),
        _merchant(7, nps_score=None, nps_return_process=1),
    ])
    got = sorted(
        (r["report_for"], r["campaign_id"], r["nps_reason"], r["nps_response_type"]) for r in nps_reasons(customers, merchants).collect()
    )
    assert got == [
        ("Customer", 2, "customer_support", "6"),
        ("Customer", 3, "no_reason_selected", "passive"),
        ("Merchant", 5, "no_reason_selected", "detractor"),
        ("Merchant", 6, "return_process", "-1"),
        ("Merchant", 7, "return_process", None),
    ]
    responses = {(r["report_for"], r["campaign_answer_id"]): r["nps_point"] for r in survey_responses(customers, merchants).collect()}
    assert responses[("Customer", 2)] is None and responses[("Customer", 3)] == "passive"
    assert responses[("Merchant", 5)] == "detractor" and responses[("Merchant", 6)] is None


def _call(agent, when, business="Customer Line", call_id="c", name="n"):
    return {"agent_id": agent, "agent_name": name, "call_id": call_id, "call_started_at": ts(when), "business_name": business}


def test_agent_filter_tenure_and_tiers(spark):
    rows = [
        _call("101", "2024-01-31 09:00:00", business="Test"),
        _call("201", "2024-01-28 09:00:00", business="Test"),
        _call("202", "2024-01-28 09:00:00", business=None),
        _call("203", "2024-01-28 09:00:00", business="test"),
        _call("301", "2024-01-28 09:00:00"),
        _call("204", "2024-01-27 09:00:00"),
        _call("205", "2024-01-23 09:00:00"),
        _call("206", "2024-01-22 09:00:00"),
        _call("207", "2024-01-28 09:00:00"),
    ]
    rows += [_call("108", f"2023-12-{d:02d} 10:00:00", call_id=f"x{d}") for d in range(1, 30)]
    rows += [_call("109", f"2023-12-{d:02d} 10:00:00", call_id=f"y{d}") for d in range(1, 31)]
    got = {r["agent_id"]: (r["intactive_days"], r["Agent_Status"], r["agent_type"]) for r in agent_activity(frame(spark, "inbound_full", rows), AS_OF).collect()}
    assert got["101"] == (-1, "Active Agent", "New Agent")
    assert got["207"] == (2, "Active Agent", "New Agent")
    assert got["204"] == (3, "Iactive > 2 Days", "New Agent")
    assert got["205"] == (7, "Iactive > 2 Days", "New Agent")
    assert got["206"] == (8, "Iactive > 7 Days", "New Agent")
    assert got["108"][2] == "New Agent" and got["109"][2] == "Old Agent"
    assert not {"201", "202", "203", "301"} & set(got)


def _issue(issue_id, created, resolved, group="Damage", current="Hub A", pickup="Hub P", type_="Product damaged", tag="x"):
    return {
        "issue_id": issue_id, "issue_created_at": ts(created), "resolution_date": ts(resolved) if resolved else None,
        "issue_group": group, "issue_type": type_, "current_or_responsible_hub": current, "pickub_hub": pickup,
        "escalation_tag": tag, "last_status_updated_at": ts(created),
    }


def test_issue_status_sla_owner_and_lookups(spark):
    issues = frame(spark, "issues", [
        _issue(1, "2024-01-01 00:00:00", "2024-01-02 23:59:59"),
        _issue(2, "2024-01-01 00:00:00", "2024-01-03 00:00:00"),
        _issue(3, "2024-01-28 12:00:00", None),
        _issue(4, "2024-01-28 12:00:00", "2020-01-01 00:00:00"),
        _issue(5, "2024-01-28 12:00:00", None, group=None),
        _issue(6, "2024-01-28 12:00:00", None, group="delay in pickup", current="Hub A", pickup=None),
        _issue(7, "2024-01-28 12:00:00", None, group="Cancel the delivery"),
        _issue(8, "2024-01-28 12:00:00", None, current="Hub Twice", tag=None),
    ])
    zones = frame(spark, "zone_info", [
        {"hub_name": "hub a", "op_zone_name": "Z1", "coverage": "Inside"},
        {"hub_name": "Hub A", "op_zone_name": "Z1", "coverage": "Inside"},
        {"hub_name": "Hub Twice", "op_zone_name": "Z2", "coverage": "Inside"},
        {"hub_name": "Hub Twice", "op_zone_name": "Z3", "coverage": "Outside"},
    ])
    cats = frame(spark, "category_wise_issue_escalations", [
        {"issue_group": "Damage", "issue_type": "Product damaged", "final_group": "Damage and Loss"},
        {"issue_group": "Damage", "issue_type": "Product damaged", "final_group": "Damage and Loss"},
    ])
    out = enriched_issues(issues, zones, cats, AS_OF).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r["issue_id"], []).append(r)
    assert set(by_id) == {1, 2, 3, 4, 6, 8}
    assert (by_id[1][0]["custom_issue_status"], by_id[1][0]["custom_sla_status"]) == ("Solved", "Within SLA")
    assert by_id[2][0]["custom_sla_status"] == "SLA Breached"
    assert (by_id[3][0]["custom_issue_status"], by_id[3][0]["custom_sla_status"]) == ("Pending", "SLA Breached")
    assert (by_id[4][0]["custom_issue_status"], by_id[4][0]["custom_sla_status"]) == ("Pending", "Within SLA")
    assert (by_id[6][0]["responsible_hub"], by_id[6][0]["zone_name"]) == (None, None)
    assert len(by_id[1]) == 1 and by_id[1][0]["zone_name"] == "Z1" and by_id[1][0]["final_group"] == "Damage and Loss"
    assert sorted(r["zone_name"] for r in by_id[8]) == ["Z2", "Z3"]
    assert by_id[8][0]["issue_raised_by"] == "operation"
    assert by_id[1][0]["report_week"] == "2023W53"


def test_first_contact_resolution_edges(spark):
    import random
    from datetime import timedelta

    from courierlens.plans.tickets import first_contact_resolution

    base = ts("2024-01-07 09:00:00")  # a Sunday
    rows = [
        # Made-up contacts and tickets.
        {"ticket_id": 1, "contact_id": "A", "created_time": base, "mail_group": "RedX"},
        {"ticket_id": 2, "contact_id": "A", "created_time": base + timedelta(days=3), "mail_group": "RedX"},
        {"ticket_id": 3, "contact_id": "A", "created_time": base + timedelta(days=20), "mail_group": "RedX"},
        {"ticket_id": 4, "contact_id": "B", "created_time": base, "mail_group": None},
        {"ticket_id": 5, "contact_id": "B", "created_time": base, "mail_group": None},
        {"ticket_id": 6, "contact_id": "B", "created_time": base + timedelta(days=7), "mail_group": None},
        {"ticket_id": 7, "contact_id": "", "created_time": base, "mail_group": None},
    ]
    rnd = random.Random(4)
    t = base
    for i in range(200):  # one busy contact over many daily slices
        t += timedelta(hours=rnd.choice([1, 30, 100, 170, 200]))
        rows.append({"ticket_id": 100 + i, "contact_id": "HOT", "created_time": t, "mail_group": "Mokam Support"})
    email = frame(spark, "email", rows)
    got = {(r["brand"], r["week"]): (r["tickets"], r["repeated"]) for r in first_contact_resolution(email).collect()}

    want: dict = {}
    valid = [r for r in rows if r["contact_id"]]
    for r in valid:
        later = [o for o in valid if o["contact_id"] == r["contact_id"] and r["created_time"] < o["created_time"] <= r["created_time"] + timedelta(days=7)]
        brand = {"RedX": "RedX", "Mokam Support": "Mokam"}.get(r["mail_group"], "ShopUp")
        key = (brand, spark.range(1).select(week_year_label(F.lit(r["created_time"]).cast("timestamp_ntz"))).first()[0])
        tickets, repeated = want.get(key, (0, 0))
        want[key] = (tickets + 1, repeated + (1 if later else 0))
    assert got == want
    assert got[("RedX", "2024W01")] == (2, 1) and got[("ShopUp", "2024W01")] == (2, 2)

"""Approximate and sampled reports obey their error bounds and laws against exact computations."""

from __future__ import annotations

from pyspark.sql import functions as F

from courierlens.functions import assign_owner, brand_of, first_of_month, seconds_between, week_year_label
from courierlens.plans import issues, surveys, tickets
from courierlens.sources import read_source
from tests.conftest import data_dir


def _within(estimates: dict, exact: dict, most: float = 0.05, every: float = 0.10) -> bool:
    errors = [abs(estimates[k] - exact[k]) / max(exact[k], 1) for k in exact]
    good = sum(e <= most for e in errors)
    return all(e <= every for e in errors) and good >= 0.95 * len(errors)


def test_distinct_parcels_by_hub(spark):
    df = read_source(spark, data_dir("sf0.01"), "issues")
    got = {r["hub"]: r["parcels_estimate"] for r in issues.approx_distinct_parcels_by_hub(df).collect()}
    hub = assign_owner(F.col("current_or_responsible_hub"), F.col("pickub_hub"), F.col("issue_group"))
    exact = {r[0]: r[1] for r in df.groupBy(hub).agg(F.count_distinct("parcel_id")).collect()}
    assert set(got) == set(exact) and _within(got, exact)


def test_weekly_contacts(spark):
    df = read_source(spark, data_dir("sf0.01"), "email")
    got = {(r["brand"], r["week"]): r["contacts_estimate"] for r in tickets.approx_weekly_contacts(df).collect()}
    contact = F.when(F.col("contact_id") != "", F.col("contact_id"))
    exact = {
        (r[0], r[1]): r[2]
        for r in df.groupBy(brand_of(F.col("mail_group")), week_year_label(F.col("created_time"))).agg(F.count_distinct(contact)).collect()
    }
    assert set(got) == set(exact) and _within(got, exact)


def _rank_ok(values: list[float], q: float, got: float, slack: float = 0.01) -> bool:
    values = sorted(values)
    n = len(values)
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    target = q * n
    return lo - slack * n - 1 <= target <= hi + slack * n + 1


def test_first_response_quantiles(spark):
    df = read_source(spark, data_dir("sf0.01"), "email")
    out = tickets.approx_first_response_quantiles(df).collect()
    ok = F.col("initial_response_time") >= F.col("created_time")
    minutes = seconds_between(F.col("created_time"), F.col("initial_response_time")) / 60.0
    groups = df.where(ok).groupBy(brand_of(F.col("mail_group")).alias("b"), first_of_month(F.col("created_time")).alias("m")).agg(
        F.collect_list(minutes).alias("v")
    )
    exact = {(r["b"], r["m"]): r["v"] for r in groups.collect()}
    assert len(out) == len(exact)
    for r in out:
        values = exact[(r["brand"], r["month"])]
        assert r["responded"] == len(values)
        assert _rank_ok(values, 0.5, r["p50_minutes"]) and _rank_ok(values, 0.9, r["p90_minutes"])


def test_heavy_hitters(spark):
    df = read_source(spark, data_dir("sf0.01"), "issues")
    n = df.count()
    counts = {r[0]: r[1] for r in df.where(F.col("shop_id").isNotNull()).groupBy("shop_id").count().collect()}
    got = {r["shop_id"]: r["rows_estimate"] for r in issues.heavy_hitter_shops(df).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.009 * n for s in got)
    assert all(abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_qa_sample_laws(spark):
    root = data_dir("odd")
    c, m = read_source(spark, root, "customer_nps"), read_source(spark, root, "merchant_nps")
    sample = surveys.survey_qa_sample(c, m)
    rows = [tuple(r) for r in sample.collect()]
    assert len(rows) == len(set(rows))
    population = surveys.union_all([surveys.responses_with_hub(c, surveys.CUSTOMER), surveys.responses_with_hub(m, surveys.MERCHANT)]).distinct()
    pop_rows = {tuple(r) for r in population.collect()}
    assert set(rows) <= pop_rows
    strata = ["report_for", "hub", "report_week"]
    sizes = {tuple(r[:3]): r[3] for r in population.groupBy(*strata).count().collect()}
    taken = {tuple(r[:3]): r[3] for r in sample.groupBy(*strata).count().collect()}
    assert all(taken.get(k, 0) == min(5, n) for k, n in sizes.items())


def test_resolution_quantiles(spark):
    current = issues.current_issue_table(spark, data_dir("sf0.01"))
    solved = current.where("resolution_date > TIMESTAMP_NTZ '2020-01-01 00:00:00' AND resolution_date >= issue_created_at")
    hours = seconds_between(F.col("issue_created_at"), F.col("resolution_date")) / 3600.0
    exact = {r[0]: r[1] for r in solved.groupBy(F.lower("issue_group")).agg(F.collect_list(hours)).collect()}
    found = {r["issue_group"]: r for r in issues.approx_resolution_quantiles(current).collect()}
    assert exact and set(found) == set(exact)
    for group, r in found.items():
        assert r["n"] == len(exact[group])
        assert all(_rank_ok(exact[group], q, r[f"p{round(100 * q)}_hours"]) for q in (0.5, 0.9, 0.99))

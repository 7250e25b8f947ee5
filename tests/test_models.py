"""Model reports against brute-force computations, held-out accuracy and output laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from courierlens.plans import models
from courierlens.plans.issues import build_current_enriched_issues
from courierlens.plans.tickets import first_email_wrapup
from courierlens.rules import CUSTOMER_CSAT_REASONS, MERCHANT_NPS_FLAGS
from courierlens.sources import read_source
from tests.conftest import data_dir


def _lstsq(pdf: pd.DataFrame, flags: list[str], target: str, lo: int, hi: int):
    pdf = pdf.drop_duplicates()
    ok = pdf[target].between(lo, hi)
    for f in flags:
        ok &= pdf[f].isin([0, 1])
    pdf = pdf[ok]
    x = np.column_stack([np.ones(len(pdf))] + [pdf[f].astype(float) for f in flags])
    coef, *_ = np.linalg.lstsq(x, pdf[target].astype(float).to_numpy(), rcond=None)
    return dict(zip(["intercept", *flags], coef)), len(pdf)


def test_regressions_match_numpy(spark):
    for source, flags, target, lo, hi, job in [
        ("customer_nps", [f for f, _ in CUSTOMER_CSAT_REASONS], "csat_score", 1, 5, models.csat_driver_regression),
        ("merchant_nps", list(MERCHANT_NPS_FLAGS), "nps_score", 0, 10, models.merchant_nps_driver_regression),
    ]:
        df = read_source(spark, data_dir("sf0.01"), source)
        want, n = _lstsq(df.toPandas(), flags, target, lo, hi)
        got = {r["term"]: (r["coefficient"], r["rows_used"]) for r in job(df).collect()}
        assert set(got) == set(want)
        for term, value in want.items():
            assert abs(got[term][0] - value) < 1e-8 and got[term][1] == n


def test_regression_is_minimum_norm_when_rank_deficient(spark):
    # Made-up answers where two flags are always equal, so only their sum is identified.
    rows = [(s, a, a) for s, a in [(5, 0), (3, 1), (4, 0), (2, 1), (5, 0)]]
    df = spark.createDataFrame(rows, "y int, f1 int, f2 int")
    got = {r["term"]: r["coefficient"] for r in models.flag_regression(df, ["f1", "f2"], "y", 0, 10).collect()}
    assert abs(got["f1"] - got["f2"]) < 1e-9
    distinct = sorted(set(rows))
    x = np.array([[1, a, a] for _, a, _ in distinct], dtype=float)
    want = np.linalg.pinv(x) @ np.array([s for s, _, _ in distinct], dtype=float)
    assert abs(got["intercept"] - want[0]) < 1e-9 and abs(got["f1"] - want[1]) < 1e-9


def test_reason_classifier_held_out_accuracy(spark):
    # Made-up tickets: each reason has its own words, mixed with shared noise words and some Bengali text.
    import random

    rnd = random.Random(5)
    vocab = {
        "Payment Query": ["payment", "cod", "amount", "টাকা"],
        "Damaged Product": ["damaged", "broken", "crushed", "ভাঙা"],
        "Tracking Query": ["where", "track", "status", "কোথায়"],
    }
    noise = ["please", "today", "help", "urgent", "hello"]
    rows = []
    for i in range(900):
        label = rnd.choice(list(vocab))
        words = rnd.sample(vocab[label], 2) + rnd.sample(noise, 3)
        rnd.shuffle(words)
        rows.append((i, " ".join(words), label))
    rows.append((900, "", "Payment Query"))  # an empty text still gets a prediction
    df = spark.createDataFrame(rows, "ticket_id long, text string, label string")
    train, test = df.where(F.col("ticket_id") % 5 != 0), df.where(F.col("ticket_id") % 5 == 0)
    model = models.fit_reason_classifier(train)
    scored = model.transform(test).select("_label", "prediction").toPandas()
    assert (scored["_label"] == scored["prediction"]).mean() > 0.9


def test_reason_classifier_scores_every_unclassified_ticket(spark):
    root = data_dir("sf0.01")
    email, wrapup = read_source(spark, root, "email"), read_source(spark, root, "wrapup")
    out = models.ticket_reason_classifier(email, first_email_wrapup(wrapup))
    _, unlabelled = models.labelled_tickets(email, first_email_wrapup(wrapup))
    rows = out.collect()
    assert len(rows) == unlabelled.count() == len({r["ticket_id"] for r in rows})
    assert all(0.0 <= r["probability"] <= 1.0 and r["predicted_sr_reason"] for r in rows)


def test_sla_predictor_scores_open_issues(spark):
    root = data_dir("sf0.001")
    out = models.build_sla_breach_predictor(spark, root).collect()
    pending = build_current_enriched_issues(spark, root).where("custom_issue_status = 'Pending'").select("issue_id").distinct()
    assert {r["issue_id"] for r in out} == {r["issue_id"] for r in pending.collect()} != set()
    assert all(0.0 <= r["breach_probability"] <= 1.0 for r in out)
    assert len({r["issue_id"] for r in out}) == len(out)


def test_topics_cover_every_text_once(spark):
    root = data_dir("sf0.001")
    texts = models.topic_texts(*[read_source(spark, root, t) for t in ("email", "customer_nps", "merchant_nps")])
    out = models.ticket_topic_clusters(texts, k=5)
    assert out.count() == texts.count()
    assert out.select("source", "doc_id").distinct().count() == texts.count()
    assert {r["topic"] for r in out.select("topic").distinct().collect()} <= set(range(5))


def test_texts_are_spread_over_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(models, "TEXTS_PER_TASK", 100)
    texts = spark.range(1000).selectExpr("'ticket' AS source", "CAST(id AS STRING) AS doc_id", "concat('text ', id) AS text").coalesce(1)
    spread = models.spread_texts(texts)
    sizes = spread.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) < 200
    assert sorted(spread.collect()) == sorted(texts.collect())

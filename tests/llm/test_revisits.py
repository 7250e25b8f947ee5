"""Revisit resolution against a search through the earlier records, and hand-worked headers."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from courierlens.llm import revisits

SCHEMA = "record_id bigint, url string, captured_at timestamp, kind string, headers map<string,string>"
START = datetime(2024, 1, 1)


def test_latest_earlier_response(spark):
    rng = random.Random(3)
    rows = [
        (i, f"http://a.example/{rng.choice('xxxxyz')}", START + timedelta(minutes=rng.randint(0, 600)), rng.choice(["response", "revisit", "revisit", "metadata"]), {"ETag": rng.choice("ab")})
        for i in range(300)
    ]
    found = {r.record_id: (r.outcome, r.response_id) for r in revisits.resolve(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {}
    for i, url, at, kind, headers in rows:
        if kind == "revisit":
            earlier = [r for r in rows if r[3] == "response" and r[1] == url and (r[2], r[0]) < (at, i)]
            latest = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            expected[i] = ("missing", None) if not latest else ("resolved", latest[0]) if latest[4] == headers else ("changed", None)
    assert found == expected


def test_headers_and_odd_records(spark):
    day = timedelta(days=1)
    rows = [
        (1, "https://www.A.example:443/p/?b=2&a=1#top", START, "response", {"ETag": "x", "Content-Length": "9", "Date": "old", "Server": "s"}),
        (2, "http://a.example/p?a=1&b=2", START + day, "revisit", {"etag": "x", "ETag": "y", "Content-Length": "0", "Date": "new"}),
        (3, "http://a.example/p?a=1&b=2", START + day, "revisit", None),
        (4, None, START + day, "revisit", {"etag": "x"}), (5, "http://a.example/p", None, "revisit", {"etag": "x"}),
    ]
    found = {r.record_id: r for r in revisits.resolve(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[2].headers == {"etag": "x", "content-length": "9", "date": "new", "server": "s"} and found[2].response_id == 1
    assert [found[i].outcome for i in (2, 3, 4, 5)] == ["resolved", "unverified", "missing", "missing"]
    assert revisits.resolve(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("url", ["http://x.example", "HTTPS://www.X.example:443/", " http://x.example/#a"])
def test_canonical_url(spark, url):
    assert spark.range(1).select(revisits.canonical_url(F.lit(url))).first()[0] == "x.example"


def test_weak_tags_repeated_revisits_and_further_columns(spark):
    rows = [(1, "http://a.example/", START, "response", {"ETag": '"x"'})]
    rows += [(i, "http://a.example", START + timedelta(hours=30), "revisit", {"etag": tag}) for i, tag in ((2, 'W/"x"'), (2, 'W/"x"'), (3, 'W/"y"'))]
    records = spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA + ", slice string, near int")
    found = revisits.resolve(records).collect()
    assert sorted((r.record_id, r.outcome, r.response_id) for r in found) == [(2, "resolved", 1), (2, "resolved", 1), (3, "changed", None)]

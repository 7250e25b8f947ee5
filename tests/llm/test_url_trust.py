"""Page verdicts: rules against a plain search, host ranks against a direct linear solve."""

from __future__ import annotations

import numpy as np
import pytest

from courierlens.llm import url_trust

RULES = url_trust.RULES


def ruled(url):
    if not url or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, None)


URLS = [
    "https://Example.com/en/1", "http://www.example.com/en/1?x=/", "http://a.www.example.com/en/", "http://m.example.com/de/", "http://com/",
    "http://example.com", "http://xexample.com/en/?q", "ftp://b.net/es/x", "http://b.net/es", "http://b.net/fr/#/en/", "http://b.net?/es/",
    "http://b.org/a://c.com/", "no address", "", None, "://", "http:///en/", "http://b.net//es/", "http://notcom/", "http://b.org/\nx",
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, None, "x", 1) for i, u in enumerate(URLS)], "page_id bigint, url string, html string, rule string, n int")
    found = {r.page_id: r for r in url_trust.judge_by_default_rules(pages).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = ruled(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule), url
        assert found[i].verdict in ([verdict] if verdict else ["allow", "block"])
    assert found[URLS.index("no address")].verdict == "allow"
    assert url_trust.judge_by_default_rules(pages.where("false")).collect() == []


def test_ranks_equal_a_direct_solve(spark, monkeypatch):
    monkeypatch.setattr(url_trust, "PRECISION", 1e-9)
    rng = np.random.default_rng(5)
    n = 12
    weight = rng.integers(0, 4, (n, n)) * (rng.random((n, n)) < 0.4)
    np.fill_diagonal(weight, 0)
    weight[3] = 0  # a host without links
    links = [("k", f"h{a}", f"h{b}", int(weight[a, b])) for a in range(n) for b in range(n) if weight[a, b]]
    seeds = np.zeros(n)
    seeds[[0, 5]] = 3, 1
    found = url_trust.host_ranks(
        spark.createDataFrame(links, "kind string, source string, target string, n bigint"),
        spark.createDataFrame([("k", "h0", 3), ("k", "h5", 1)], "kind string, host string, n bigint"),
    )
    ranks = {r.host: r["rank"] for r in found.collect()}
    step = weight / np.maximum(weight.sum(axis=1, keepdims=True), 1)
    expected = np.linalg.solve(np.eye(n) - 0.85 * step.T, 0.15 * seeds / seeds.sum())
    for i in range(n):
        assert ranks.get(f"h{i}", 0.0) == pytest.approx(expected[i], abs=1e-7)


def test_links_decide_where_no_rule_does(spark):
    link = lambda *hosts: "".join(f'<a class=x HREF = "//{h}/x">' for h in hosts)
    rows = [
        (1, "http://good.com/", link("Friend.org", "good.com")), (2, "http://friend.org/", link("nobody.org")),
        (3, "http://spam.net/es/", None), (4, "http://farm.org/", link("spam.net")), (5, "http://farm2.org/", '<a href="https://farm.org">'),
        (6, "http://nobody.org/", '<a href="/spam.net">'), (6, "http://nobody.org/", '<a href="/spam.net">'), (None, "http://alone.org/", ""),
    ]
    found = url_trust.judge_by_default_rules(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(found) == len(rows)
    assert {r.host for r in found if r.verdict == "block"} == {"spam.net", "farm.org", "farm2.org"}

"""Credential scan against Python's regular expressions and a plain entropy count.  All credentials here are made up."""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from courierlens.llm import credentials

PATTERNS = {
    "assign": (re.compile(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
TEXTS = [
    None, "", "nothing here", "é𝄞 Password = 'hunter22', then TOKEN:abc and api_key=\"x-y.z/1\"", "secret=token :abcdefgh token==abcdef",
    "AKIA" + "Q7" * 8 + " AKIAshort " + "AKIA" + "Z" * 15, "0123456789abcdef" * 3 + "G" + "a" * 23, "token=abcdef " * 3000,
    "id 123e4567-e89b-12d3-a456-426614174000 key Zx9kQ2mV7tR4pL8sW1bN5cJ end", "passwordpassword: secretsecret", "a" * 200_000,
]


def plain(text):
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_named_patterns(documents):
    rows = {r.doc_id: r.spans for r in credentials.scan(documents(list(enumerate(TEXTS)))).collect()}
    assert {i: [f"{s.kind}:{s.start}:{s.end}" for s in spans if s.kind != "entropy"] for i, spans in rows.items()} == {i: plain(t) for i, t in enumerate(TEXTS)}
    assert [TEXTS[8][s.start : s.end] for s in rows[8] if s.kind == "entropy"] == ["Zx9kQ2mV7tR4pL8sW1bN5cJ"]


def test_window_entropy(spark):
    values = ["abcdefghijklmnopqrstuvwxyz", "a" * 40, "abababababababababababab", "short", "aaaaaaaaaaaaaaaaaaaaZx9kQ2mV7tR4pL8sW1bNaaaaaaaaaaaaaa", "+/=_-" * 9]
    frame = spark.createDataFrame([(v,) for v in values], "v string").select("v", credentials.window_entropy(F.col("v")).alias("e"))

    def slow(value, w=credentials.WINDOW):
        spread = [-sum(n / w * log2(n / w) for n in Counter(value[i : i + w]).values()) for i in range(len(value) - w + 1)]
        return max(spread, default=0.0)

    for row in frame.collect():
        assert row.e == pytest.approx(slow(row.v), abs=1e-9)


def test_masking(documents):
    rows = credentials.mask_texts(documents([(1, "é token=abcdef, ok"), (2, None), (3, "plain"), (4, "token=abcdef" + "0" * 30)]))
    assert rows.columns == ["doc_id", "text", "id", "n", "component"]
    assert {r.doc_id: r.text for r in rows.collect()} == {1: "é [REDACTED], ok", 2: None, 3: "plain", 4: "[REDACTED]"}
    assert credentials.scan(documents([])).collect() == []

"""Ranked search against scores computed with whole numbers, document by document."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from courierlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def brute(documents, items, top):
    docs = [(i, Counter(terms(t))) for i, t in documents if i is not None and terms(t)]
    n_docs, total = len(docs), sum(sum(d.values()) for _, d in docs)
    df = Counter(t for _, d in docs for t in d)
    out = set()
    for item, text in set(items):
        scored = []
        for i, d in docs:
            m = 75 + 25 * sum(d.values()) * n_docs // total
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 12 * m)) for t in terms(text) if d[t]
            )
            if score > 0:
                scored.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)}
    return out


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["É", "ß9", "the", "The"]) if rng.random() < 0.3 else "".join(rng.choice("abcdE") for _ in range(rng.randint(1, 3)))
    text = lambda n: "".join(word() + rng.choice([" ", "-", "\n", "_"]) for _ in range(n))
    documents = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(150)]
    documents += [(200 + i, documents[3][1]) for i in range(40)] + [(300, None), (301, ""), (302, "-- !"), (303, text(30_000))]
    items = [(i, text(rng.randint(1, 40))) for i in range(20)] + [(30, None), (31, "?!"), (32, "neverseen"), (33, documents[3][1])]
    return documents, items


@pytest.mark.parametrize("small", [False, True])
def test_matches_whole_number_scores(spark, documents, monkeypatch, small):
    if small:  # many blocks and tiles
        for name, value in (("BLOCK_TERMS", 300), ("TILE_TERMS", 50), ("TILE_ITEMS", 5), ("MAX_IMPACT", 10**10)):
            monkeypatch.setattr(lexical_search, name, value)
    docs, items = made_up(1)
    rng = random.Random(2)
    rng.shuffle(docs)
    queries = spark.createDataFrame([(*i, 1, "x") for i in [*items, items[0]]], "item_id bigint, text string, n int, term string")
    found = lexical_search.search(documents([*docs, (None, "the")]), queries, top=7)
    assert {tuple(r) for r in found.collect()} == brute(docs, items, 7)
    assert found.schema["item_id"].dataType.typeName() == "long"


def test_empty_tables(spark, documents):
    queries = spark.createDataFrame([(1, "the")], "item_id bigint, text string")
    assert lexical_search.search(documents([]), queries).collect() == []
    assert lexical_search.search(documents([(1, "the end")]), queries.where("false")).collect() == []


def test_repeated_documents_are_ranked_one_by_one(spark, documents):
    queries = spark.createDataFrame([(1, "end")], "item_id bigint, text string")
    found = lexical_search.search(documents([(4, "the end"), (4, "the end"), (2, "the end"), (9, "on"), (8, "on"), (7, "on"), (6, "on")]), queries).collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 2), (2, 4), (3, 4)]

"""Benchmark passages against a search of every window at every place."""

from __future__ import annotations

import random

from courierlens.llm import contamination
from courierlens.llm.shared import alnum_words


def brute(text, items, window=10):
    words = alnum_words(text.encode() if text else None)
    hit, found = set(), set()
    for item, content in items:
        own = alnum_words(content.encode() if content else None)
        size = min(window, len(own))
        passages = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in passages:
                hit.update(range(at, at + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_brute_force(spark, documents):
    rng = random.Random(5)
    vocabulary = ["the", "of", "and", "é", "b2", "cat", "dog", "sun"]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, prose(rng.choice([1, 4, 7, 10, 14, 30]) if i > 3 else 25)) for i in range(12) if i != 4] + [(90, None), (91, "..."), (92, "cat dog zebra")]
    items = [(i, t) for i, t in items if t is None or len(t.split()) != 1]
    rows = [(i, prose(rng.randint(1, 60))) for i in range(60)]
    rows += [(100 + i, f"{prose(9)} {t}! {prose(3)} {t}") for i, t in items if t]
    rows += [(200, None), (201, ""), (202, "Cat, dog ZEBRA"), (203, " ".join([items[0][1]] * 300))]
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination.find(documents(rows), spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert found == {i: brute(t, items) for i, t in rows}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert contamination.find(documents([]), none).collect() == []
    assert contamination.find(documents([(1, "a b")]), none).first().n_hit == 0


def test_rows_without_an_id_and_repeated_rows(spark, documents):
    items = spark.createDataFrame([(1, "cat dog zebra")], "item_id bigint, text string")
    rows = [(None, "a cat dog zebra"), (None, "clean"), (3, "cat dog zebra"), (3, "cat dog zebra"), (4, "clean")]
    found = {r.doc_id: (r.n_words, r.n_hit) for r in contamination.find(documents(rows), items).collect()}
    assert found == {None: (4, 3), 3: (3, 3), 4: (1, 0)}

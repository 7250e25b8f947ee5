"""Filter interactions against a walk over every document and order."""

from __future__ import annotations

from itertools import permutations

from courierlens.llm import filter_audit


def fails(text):
    text = text or ""
    words = [w for w in text.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\v", " ").replace("\f", " ").split(" ") if w]
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text),
    }


def brute(rows, labels):
    out = {}
    good, toxic = ({i for i, *values in labels if values[at] == 1} for at in (0, 1))
    for doc, text, source in rows:
        failed = {f for f, bad in fails(text).items() if bad}
        if doc is not None and any(i is not None and i < doc and (t or "") == (text or "") for i, t, _ in rows):
            failed.add("E")
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, f in enumerate(order, 1):
                n = out.setdefault((source or "", order, step), [0] * 6)
                n[0] += not gone and f not in failed
                n[1] += not gone and f in failed
                n[2] += gone and f in failed
                n[3] += failed == {f}
                n[4] += not gone and f in failed and doc in good
                n[5] += not gone and f in failed and doc in toxic
                gone |= f in failed
    total = {}
    for (part, order, step), n in out.items():
        total[part, order[step - 1]] = total.get((part, order[step - 1]), 0) + n[1]
    return {k: (*n, total[k[0], k[1][k[2] - 1]]) for k, n in out.items()}


def test_matches_every_document_in_every_order(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long + " #", "A" + long, "AAAAAAAA " + long, " ".join(["same"] * 300), "same\x0bsame\x1csame É", "", None, "\u00a0 x", long, long, "x|y", "x|y"]
    rows = [(i, t, ("web", "wiki", "", None)[i % 4]) for i, t in enumerate(texts)]
    rows += [(3, texts[3], "web"), (None, long, "web"), (50, long, "only")]
    labels = [(0, 1, 0), (1, 0, 1), (4, 1, 1), (9, 1, None), (9, None, 1), (12, None, None), (None, 1, 1), (99, 1, 1)]
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id bigint, text string, source string, mask int, part string")
    known = spark.createDataFrame([(*r, "y") for r in labels], "doc_id bigint, quality int, toxic int, part string")
    found = filter_audit.audit(filter_audit.failures(docs, known)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == brute(rows, labels)
    assert len(found) == 4 * 600
    assert filter_audit.audit(filter_audit.failures(docs.where("false"), known)).collect() == []
    assert filter_audit.audit(filter_audit.failures(docs, known.where("false"))).count() == 4 * 600
